import pytest
from pyspark.sql import functions as F

from riskframe.plans import profiling as pr
from tests.conftest import assert_frames_match

CASES = [
    ("describe_columns", pr.describe_columns, pr.DESCRIBE_COLUMNS_SQL, ["column_name"]),
    ("class_distribution", pr.class_distribution, pr.CLASS_DISTRIBUTION_SQL, ["is_fraud"]),
    ("amount_by_class", pr.amount_by_class, pr.AMOUNT_BY_CLASS_SQL, ["is_fraud"]),
    ("amount_histogram", pr.amount_histogram, pr.AMOUNT_HISTOGRAM_SQL, ["measure", "is_fraud", "bin"]),
    ("box_stats", pr.box_stats, pr.BOX_STATS_SQL, ["measure", "is_fraud"]),
    ("correlation_matrix", pr.correlation_matrix, pr.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    ("top_label_correlations", pr.top_label_correlations, pr.TOP_LABEL_CORRELATIONS_SQL, ["rank"]),
    ("fraud_rate_by_category", pr.fraud_rate_by_category, pr.FRAUD_RATE_BY_CATEGORY_SQL, ["dimension", "value"]),
    ("fraud_rate_by_calendar", pr.fraud_rate_by_calendar, pr.FRAUD_RATE_BY_CALENDAR_SQL, ["period_type", "period"]),
    ("provider_profile", pr.provider_profile, pr.PROVIDER_PROFILE_SQL, ["provider_id"]),
    ("high_risk_providers", pr.high_risk_providers, pr.HIGH_RISK_PROVIDERS_SQL, ["provider_id"]),
    ("missing_value_report", pr.missing_value_report, pr.MISSING_VALUE_REPORT_SQL, ["column_name"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_job_matches_sql(spark, request, folder, name, job, sql, keys):
    path = request.getfixturevalue(folder)
    assert_frames_match(job(spark, path), sql, path, keys, rel=1e-8, abs_tol=1e-9)


def test_explore_report_has_every_section(spark, small):
    sections = {r.section for r in pr.explore_claims_report(spark, small).select("section").distinct().collect()}
    assert {"describe", "class_distribution", "amount_histogram", "box_stats", "correlation",
            "fraud_rate_by_category", "fraud_rate_by_calendar", "missing_values"} <= sections


def test_quantiles_with_one_very_frequent_value(spark):
    import numpy as np
    from riskframe.functions.quantiles import exact_quantiles
    rows = spark.range(1000).select(F.when(F.col("id") < 950, 7.0).otherwise(7.0 + F.col("id") / 1e6).alias("v"))
    got = exact_quantiles(rows, [], "v", {"low": 0.5, "high": 0.973}).first()
    values = [r.v for r in rows.collect()]
    assert np.allclose([got.low, got.high], np.quantile(values, [0.5, 0.973]), rtol=1e-12)


@pytest.mark.parametrize("columns", [["a"], ["a", "b"], ["a", "b", "c"], ["a", "b", "c", "same"]])
def test_correlations_of_any_number_of_columns(spark, columns):
    from riskframe.operators.profile import correlation_matrix
    rows = spark.createDataFrame([(1.0, 2.0, 5.0, 3.3), (2.0, 1.0, None, 3.3), (4.0, 7.0, 1.0, 3.3), (None, 3.0, 2.0, 3.3), (6.0, 5.5, 4.0, 3.3)],
                                 "a double, b double, c double, same double")
    got = {(r.column_a, r.column_b): r.correlation for r in correlation_matrix(rows, columns).collect()}
    known = rows.toPandas().corr()
    assert len(got) == len(columns) ** 2 == correlation_matrix(rows, columns).count()
    assert [r.correlation for r in correlation_matrix(rows.limit(0), columns).collect()] == [None] * len(columns) ** 2
    for (a, b), r in got.items():
        assert r is None if "same" in (a, b) else r == pytest.approx(known.loc[a, b]) and r == got[b, a]


def test_correlations_share_few_aggregates(spark, small, capsys):
    pr.correlation_matrix(spark, small).explain()
    assert capsys.readouterr().out.count("partial_") <= 15


def test_quantiles_of_columns_do_not_shuffle_every_row(spark):
    from riskframe.functions.quantiles import exact_quantiles_wide
    rows = spark.range(1001).select(F.col("id").cast("double").alias("a"), (F.col("id") * 2.0).alias("b"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles_wide(rows, ["a", "b"], {"median": 0.5, "high": 0.9})
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in found.collect()} == {("a", 500.0, 900.0), ("b", 1000.0, 1800.0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
