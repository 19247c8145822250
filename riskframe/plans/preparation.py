"""Preparation jobs: imputation, encoding, class weights, splits and folds of current claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import prep, sampling
from riskframe.sources.tables import (CATEGORICAL_COLUMNS, CURRENT_CLAIMS_CTE, NUMERIC_COLUMNS, labelled,
                                      load_current_claims)


def impute_numeric(spark: SparkSession, data_dir: str, strategy: str = "median") -> DataFrame:
    c = load_current_claims(spark, data_dir)
    model = prep.NumericImputer(NUMERIC_COLUMNS, strategy).fit(c)
    return model.transform(c).select("claim_id", *NUMERIC_COLUMNS)


def impute_categorical(spark: SparkSession, data_dir: str, strategy: str = "mode") -> DataFrame:
    c = load_current_claims(spark, data_dir)
    model = prep.CategoricalImputer(CATEGORICAL_COLUMNS, strategy).fit(c)
    return model.transform(c).select("claim_id", *CATEGORICAL_COLUMNS)


def drop_missing_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return prep.drop_missing_categorical(c).select("claim_id", *CATEGORICAL_COLUMNS)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    model = prep.TargetEncoder(["provider_id", "patient_id"]).fit(c)
    return model.transform(c.select("claim_id", "provider_id", "patient_id")).select(
        "claim_id", "provider_id_target_enc", "patient_id_target_enc")


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    model = prep.FrequencyEncoder(["diagnosis_code", "procedure_code"]).fit(c)
    return model.transform(c.select("claim_id", "diagnosis_code", "procedure_code")).select(
        "claim_id", "diagnosis_code_freq_enc", "procedure_code_freq_enc")


ONE_HOT_COLUMNS = ("specialty", "state", "claim_type", "place_of_service")


def one_hot_encode(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ONE_HOT_COLUMNS,
                   max_levels: int = 1000) -> DataFrame:
    """Claims with ``columns`` replaced by indicator columns; raises if one has too many levels."""
    c = load_current_claims(spark, data_dir)
    return prep.OneHotEncoder(columns, max_levels).fit(c).transform(c)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return prep.CategoricalEncoder().fit(c).transform(c)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.class_weight_table(load_current_claims(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: str = "split") -> DataFrame:
    lab = labelled(load_current_claims(spark, data_dir)).select("claim_id", "is_fraud")
    return sampling.stratified_split(lab, test_share, seed).select("claim_id", "split")


def random_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: str = "split") -> DataFrame:
    lab = labelled(load_current_claims(spark, data_dir)).select("claim_id")
    return sampling.random_split(lab, test_share, seed).select("claim_id", "split")


def temporal_split(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    lab = labelled(load_current_claims(spark, data_dir)).select("claim_id", "claim_date")
    return sampling.temporal_split(lab, "claim_date", test_share).select("claim_id", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: str = "folds") -> DataFrame:
    lab = labelled(load_current_claims(spark, data_dir)).select("claim_id", "is_fraud")
    return sampling.stratified_folds(lab, k, seed).select("claim_id", "fold")


IMPUTE_NUMERIC_SQL = CURRENT_CLAIMS_CTE + """,
m AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in NUMERIC_COLUMNS) + """ FROM current_claims)
SELECT claim_id, """ + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in NUMERIC_COLUMNS) + """
FROM current_claims, m"""


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM current_claims WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} COLLATE C LIMIT 1)")


IMPUTE_CATEGORICAL_SQL = CURRENT_CLAIMS_CTE + """
SELECT claim_id, """ + ", ".join(f"coalesce({c}, {_mode_sql(c)}, 'UNKNOWN') AS {c}" for c in CATEGORICAL_COLUMNS) + """
FROM current_claims"""

DROP_MISSING_CATEGORICAL_SQL = CURRENT_CLAIMS_CTE + """
SELECT claim_id, """ + ", ".join(CATEGORICAL_COLUMNS) + """ FROM current_claims
WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL_COLUMNS)

TARGET_ENCODE_SQL = CURRENT_CLAIMS_CTE + """,
lab AS (SELECT * FROM current_claims WHERE is_fraud IS NOT NULL),
g AS (SELECT avg(is_fraud) AS g FROM lab),
pe AS (SELECT provider_id, (sum(is_fraud) + 10 * g) / (count(*) + 10) AS e FROM lab, g
       WHERE provider_id IS NOT NULL GROUP BY provider_id, g),
te AS (SELECT patient_id, (sum(is_fraud) + 10 * g) / (count(*) + 10) AS e FROM lab, g
       WHERE patient_id IS NOT NULL GROUP BY patient_id, g)
SELECT claim_id, coalesce(pe.e, g) AS provider_id_target_enc, coalesce(te.e, g) AS patient_id_target_enc
FROM current_claims c CROSS JOIN g LEFT JOIN pe USING (provider_id) LEFT JOIN te USING (patient_id)"""

FREQUENCY_ENCODE_SQL = CURRENT_CLAIMS_CTE + """,
d AS (SELECT diagnosis_code, count(*) / sum(count(*)) OVER () AS e FROM current_claims
      WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code),
p AS (SELECT procedure_code, count(*) / sum(count(*)) OVER () AS e FROM current_claims
      WHERE procedure_code IS NOT NULL GROUP BY procedure_code)
SELECT claim_id, coalesce(d.e, 0) AS diagnosis_code_freq_enc, coalesce(p.e, 0) AS procedure_code_freq_enc
FROM current_claims c LEFT JOIN d USING (diagnosis_code) LEFT JOIN p USING (procedure_code)"""

CLASS_WEIGHTS_SQL = CURRENT_CLAIMS_CTE + """,
n AS (SELECT CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) AS p,
             CAST(count(*) FILTER (WHERE is_fraud = 0) AS DOUBLE) AS m FROM current_claims)
SELECT 'weighted' AS scheme, 0 AS is_fraud, 1.0 AS weight FROM n
UNION ALL SELECT 'weighted', 1, greatest(1, floor(m / greatest(p, 1))) FROM n
UNION ALL SELECT 'deep', 0, 1.0 FROM n
UNION ALL SELECT 'deep', 1, CASE WHEN p > 0 THEN m / p END FROM n
UNION ALL SELECT 'balanced', 0, CASE WHEN m > 0 THEN greatest(p, m) / m END FROM n
UNION ALL SELECT 'balanced', 1, CASE WHEN p > 0 THEN greatest(p, m) / p END FROM n"""

TEMPORAL_SPLIT_SQL = CURRENT_CLAIMS_CTE + """,
lab AS (SELECT claim_id, claim_date FROM current_claims WHERE is_fraud IS NOT NULL),
n AS (SELECT count(*) AS n FROM lab)
SELECT claim_id, CASE WHEN row_number() OVER (ORDER BY claim_date ASC NULLS LAST, claim_id) <= floor(0.8 * n)
                      THEN 'train' ELSE 'test' END AS split
FROM lab, n"""
