"""Profiling jobs over the current claims of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profile
from riskframe.sources.tables import CURRENT_CLAIMS_CTE, load_current_claims


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_columns(load_current_claims(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(load_current_claims(spark, data_dir))


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.amount_by_class(load_current_claims(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.amount_histogram(load_current_claims(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(load_current_claims(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(load_current_claims(spark, data_dir))


def top_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_label_correlations(load_current_claims(spark, data_dir))


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.fraud_rate_by_category(load_current_claims(spark, data_dir))


def fraud_rate_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.fraud_rate_by_calendar(load_current_claims(spark, data_dir))


def provider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.provider_profile(load_current_claims(spark, data_dir))


def high_risk_providers(spark: SparkSession, data_dir: str, min_rate: float = 0.1) -> DataFrame:
    return profile.high_risk_providers(profile.provider_profile(load_current_claims(spark, data_dir)), min_rate)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_value_report(load_current_claims(spark, data_dir))


def explore_claims_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.explore_claims_report(load_current_claims(spark, data_dir))


_NUM = ["claim_amount", "approved_amount", "deductible", "copay", "coinsurance",
        "service_days", "num_procedures", "patient_age", "is_fraud"]

DESCRIBE_COLUMNS_SQL = CURRENT_CLAIMS_CTE + """,
long AS (UNPIVOT (SELECT {cols} FROM current_claims) ON {cols} INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name""".replace(
    "{cols}", ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUM)).replace(
    "ON " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUM), "ON " + ", ".join(_NUM))

CLASS_DISTRIBUTION_SQL = CURRENT_CLAIMS_CTE + """
SELECT CAST(is_fraud AS INTEGER) AS is_fraud, count(*) AS claims, count(*) / sum(count(*)) OVER () AS share
FROM current_claims WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

AMOUNT_BY_CLASS_SQL = CURRENT_CLAIMS_CTE + """
SELECT CAST(is_fraud AS INTEGER) AS is_fraud, avg(claim_amount) AS mean, quantile_cont(claim_amount, 0.5) AS median,
       stddev_samp(claim_amount) AS std, min(claim_amount) AS min, max(claim_amount) AS max
FROM current_claims WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

AMOUNT_HISTOGRAM_SQL = CURRENT_CLAIMS_CTE + """,
m AS (
  SELECT 'amount' AS measure, CAST(is_fraud AS INTEGER) AS is_fraud, claim_amount AS v FROM current_claims WHERE is_fraud IS NOT NULL
  UNION ALL
  SELECT 'log_amount', CAST(is_fraud AS INTEGER), ln(1 + greatest(claim_amount, 0)) FROM current_claims WHERE is_fraud IS NOT NULL
),
r AS (SELECT measure, is_fraud, count(*) AS n,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM m WHERE v IS NOT NULL GROUP BY ALL),
b AS (SELECT r.*, k AS bin, (hi - lo) / 50 AS w, lo + (k - 1) * ((hi - lo) / 50) AS bin_start,
             lo + k * ((hi - lo) / 50) AS bin_end FROM r CROSS JOIN range(1, 51) t(k))
SELECT b.measure, b.is_fraud, CAST(b.bin AS INTEGER) AS bin, bin_start, bin_end,
       count(m.v) AS count, count(m.v) / (n * w) AS density
FROM b LEFT JOIN m ON m.measure = b.measure AND m.is_fraud = b.is_fraud
  AND m.v >= b.bin_start AND (m.v < b.bin_end OR (b.bin = 50 AND m.v <= b.bin_end))
GROUP BY b.measure, b.is_fraud, b.bin, bin_start, bin_end, n, w"""

BOX_STATS_SQL = CURRENT_CLAIMS_CTE + """,
m AS (
  SELECT 'claim_amount' AS measure, CAST(is_fraud AS INTEGER) AS is_fraud, CAST(claim_amount AS DOUBLE) AS v
  FROM current_claims WHERE is_fraud IS NOT NULL AND claim_amount IS NOT NULL
  UNION ALL
  SELECT 'service_days', CAST(is_fraud AS INTEGER), CAST(service_days AS DOUBLE)
  FROM current_claims WHERE is_fraud IS NOT NULL AND service_days IS NOT NULL
),
q AS (SELECT measure, is_fraud, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM m GROUP BY ALL),
w AS (SELECT q.measure, q.is_fraud, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lw,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS uw
      FROM m JOIN q USING (measure, is_fraud) GROUP BY ALL)
SELECT q.measure, q.is_fraud, q1, median, q3, q3 - q1 AS iqr, lw AS lower_whisker, uw AS upper_whisker,
       (SELECT count(*) FROM m WHERE m.measure = q.measure AND m.is_fraud = q.is_fraud AND (v < lw OR v > uw)) AS outliers
FROM q JOIN w USING (measure, is_fraud)"""


def _corr_sql() -> str:
    parts = []
    for a in _NUM:
        for b in _NUM:
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                f"THEN corr({a}, {b}) END AS correlation FROM current_claims")
    return CURRENT_CLAIMS_CTE + "\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

TOP_LABEL_CORRELATIONS_SQL = CURRENT_CLAIMS_CTE + """,
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_name, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND is_fraud IS NOT NULL) >= 2 "
    f"AND var_samp({a}) FILTER (WHERE is_fraud IS NOT NULL) > 0 AND var_samp(is_fraud) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, is_fraud) END AS correlation FROM current_claims" for a in _NUM[:-1]) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, column_name) AS INTEGER) AS rank, column_name, correlation
FROM c WHERE correlation IS NOT NULL QUALIFY rank <= 10"""

FRAUD_RATE_BY_CATEGORY_SQL = CURRENT_CLAIMS_CTE + """,
l AS (
  SELECT 'specialty' AS dimension, specialty AS value, is_fraud FROM current_claims
  UNION ALL SELECT 'state', state, is_fraud FROM current_claims
  UNION ALL SELECT 'claim_type', claim_type, is_fraud FROM current_claims
  UNION ALL SELECT 'place_of_service', place_of_service, is_fraud FROM current_claims
),
r AS (SELECT dimension, value, count(*) AS claims, avg(is_fraud) AS fraud_rate FROM l
      WHERE value IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ALL)
SELECT dimension, value, claims, fraud_rate,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY fraud_rate DESC, value) AS INTEGER) AS rank
FROM r QUALIFY NOT (dimension = 'state' AND rank > 15)"""

FRAUD_RATE_BY_CALENDAR_SQL = CURRENT_CLAIMS_CTE + """,
l AS (SELECT * FROM current_claims WHERE is_fraud IS NOT NULL AND claim_date IS NOT NULL)
SELECT 'weekday' AS period_type, CAST(isodow(claim_date) - 1 AS INTEGER) AS period,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow(claim_date)] AS name,
       count(*) AS claims, avg(is_fraud) AS fraud_rate FROM l GROUP BY ALL
UNION ALL
SELECT 'month', CAST(month(claim_date) AS INTEGER), CAST(month(claim_date) AS VARCHAR), count(*), avg(is_fraud)
FROM l GROUP BY ALL"""

PROVIDER_PROFILE_SQL = CURRENT_CLAIMS_CTE + """
SELECT provider_id, count(claim_amount) AS total_claims, avg(claim_amount) AS mean_amount,
       avg(CAST(is_fraud AS DOUBLE)) AS fraud_rate, count(DISTINCT patient_id) AS unique_patients
FROM current_claims WHERE provider_id IS NOT NULL GROUP BY provider_id"""

HIGH_RISK_PROVIDERS_SQL = "SELECT * FROM (" + PROVIDER_PROFILE_SQL + ") WHERE fraud_rate > 0.1"


def _missing_sql() -> str:
    cols = ["claim_id", "claim_version", "batch_id", "provider_id", "patient_id", "claim_date", "service_date",
            "submission_date", "claim_amount", "approved_amount", "deductible", "copay", "coinsurance",
            "diagnosis_code", "procedure_code", "specialty", "state", "claim_type", "place_of_service",
            "service_days", "num_procedures", "patient_age", "referring_provider", "is_fraud"]
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
             f"round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) AS percent FROM current_claims"
             for c in cols]
    return CURRENT_CLAIMS_CTE + "\nSELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE null_count > 0"


MISSING_VALUE_REPORT_SQL = _missing_sql()
