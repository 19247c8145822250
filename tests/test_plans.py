"""Plan checks: feature and evaluation jobs stay in JVM expressions and avoid cartesian products."""

import pytest

from riskframe.plans import evaluation, features, profiling

JOBS = [features.provider_rolling_counts, features.provider_rolling_amount, features.patient_claim_activity,
        features.shared_patients, features.feature_crosses, features.provider_amount_stats,
        evaluation.classification_metrics, evaluation.roc_curve, evaluation.top_risk_claims,
        profiling.correlation_matrix, profiling.box_stats]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_udf_or_cartesian(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_scan_prunes_columns(spark, small):
    plan = features.provider_claim_gaps(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("diagnosis_code" not in s for s in scans)
