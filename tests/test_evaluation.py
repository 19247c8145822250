import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.plans import evaluation as ev
from tests.conftest import assert_frames_match

CASES = [
    ("classification_metrics", ev.classification_metrics, ev.CLASSIFICATION_METRICS_SQL, ["model_name"]),
    ("classification_report", ev.classification_report, ev.CLASSIFICATION_REPORT_SQL, ["model_name", "label"]),
    ("roc_curve", ev.roc_curve, ev.ROC_CURVE_SQL, ["model_name", "point"]),
    ("pr_curve", ev.pr_curve, ev.PR_CURVE_SQL, ["model_name", "point"]),
    ("precision_at_recall", ev.precision_at_recall, ev.PRECISION_AT_RECALL_SQL, ["model_name"]),
    ("confusion_matrix", ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL, ["model_name", "actual", "predicted"]),
    ("threshold_analysis", ev.threshold_analysis, ev.THRESHOLD_ANALYSIS_SQL, ["model_name", "threshold"]),
    ("risk_bands", ev.risk_bands, ev.RISK_BANDS_SQL, ["claim_id", "model_name"]),
    ("top_risk_claims", ev.top_risk_claims, ev.TOP_RISK_CLAIMS_SQL, ["model_name", "rank"]),
    ("scoring_summary", ev.scoring_summary, ev.SCORING_SUMMARY_SQL, ["model_name"]),
    ("provider_risk_ranking", ev.provider_risk_ranking, ev.PROVIDER_RISK_RANKING_SQL, ["provider_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_evaluation_job_matches_sql(spark, request, folder, name, job, sql, keys):
    path = request.getfixturevalue(folder)
    assert_frames_match(job(spark, path), sql, path, keys, rel=1e-9, abs_tol=1e-9)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model_name string, claim_id string, score double, is_fraud int")


def test_ranking_areas_hand_example(spark):
    df = _scored(spark, [("m", "a", 0.1, 0), ("m", "b", 0.4, 0), ("m", "c", 0.35, 1), ("m", "d", 0.8, 1)])
    r = metrics.classification_metrics(df).collect()[0]
    assert r.auc_roc == pytest.approx(0.75)
    assert r.auc_pr == pytest.approx(0.833333, abs=1e-6)


def test_single_class_gives_null_areas(spark):
    df = _scored(spark, [("m", "a", 0.1, 0), ("m", "b", 0.4, 0)])
    r = metrics.classification_metrics(df).collect()[0]
    assert r.auc_roc is None and r.auc_pr is None
    assert r.precision == 0 and r.recall == 0


def test_fold_metrics_balanced(spark, sf001):
    folds = ev.fold_scores(spark, sf001)
    sizes = folds.groupBy("model_name", "is_fraud", "fold").count()
    spread = sizes.groupBy("model_name", "is_fraud").agg((F.max("count") - F.min("count")).alias("d"))
    assert spread.agg(F.max("d")).collect()[0][0] <= 1
    assert sorted(r.fold for r in folds.select("fold").distinct().collect()) == [1, 2, 3, 4, 5]
    fm = ev.fold_metrics(spark, sf001)
    assert fm.count() == 4 * 5
    summary = ev.fold_summary(fm).collect()
    assert len(summary) == 4 and all(0 <= r.mean_auc_roc <= 1 for r in summary)


def test_model_comparison_ranks(spark, sf001):
    rows = ev.model_comparison(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4]
    aps = [r.auc_pr for r in rows]
    assert aps == sorted(aps, reverse=True)
