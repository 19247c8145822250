"""Nearest-neighbour and oversampling jobs over the labelled current claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import neighbours as nb
from riskframe.sources.tables import CURRENT_CLAIMS_CTE, NUMERIC_COLUMNS, labelled, load_current_claims


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.feature_points(labelled(load_current_claims(spark, data_dir)))


def minority_nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return nb.minority_neighbours(_points(spark, data_dir), k, exact=True)


def approx_minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return nb.minority_neighbours(_points(spark, data_dir), k, exact=False)


def smote_oversample(spark: SparkSession, data_dir: str, ratio: float = 0.3) -> DataFrame:
    return nb.smote(_points(spark, data_dir), ratio)


def adasyn_oversample(spark: SparkSession, data_dir: str, ratio: float = 0.3) -> DataFrame:
    return nb.adasyn(_points(spark, data_dir), ratio)


_POINTS_CTE = CURRENT_CLAIMS_CTE + """,
lab AS (SELECT * FROM current_claims WHERE is_fraud IS NOT NULL),
med AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in NUMERIC_COLUMNS) + """ FROM lab),
pts AS (SELECT claim_id, is_fraud, """ + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in NUMERIC_COLUMNS) + """ FROM lab, med)"""

# Brute force over all positive pairs: the reference answer for the blocked exact search.
MINORITY_NEAREST_NEIGHBOURS_SQL = _POINTS_CTE + """,
pos AS (SELECT * FROM pts WHERE is_fraud = 1),
pairs AS (
  SELECT a.claim_id, b.claim_id AS neighbour_id,
         sqrt(""" + " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in NUMERIC_COLUMNS) + """) AS distance
  FROM pos a JOIN pos b ON a.claim_id <> b.claim_id
)
SELECT claim_id, CAST(row_number() OVER (PARTITION BY claim_id ORDER BY distance, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, distance
FROM pairs QUALIFY rank <= 5"""
