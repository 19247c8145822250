import inspect
import os

import pytest
from riskframe.plans import evaluation


def test_evaluation_report_files(spark, small, tmp_path):
    out = str(tmp_path / "report")
    m = evaluation.evaluation_report(spark, small, "stack", out).collect()
    assert len(m) == 1
    for f in ("metrics.csv", "threshold_analysis.csv", "evaluation_report.md"):
        assert os.path.exists(os.path.join(out, f))
    text = "".join(open(os.path.join(out, "evaluation_report.md", p)).read()
                   for p in os.listdir(os.path.join(out, "evaluation_report.md")) if p.startswith("part"))
    assert "Threshold analysis" in text and "weighted avg" in text
