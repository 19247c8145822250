"""Global and per-provider amount statistics (provider feature group)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.exprs import nz, zero_if_null
from riskframe.functions.quantiles import exact_quantiles
from riskframe.sources.tables import CURRENT_CLAIMS_CTE, MONEY_COLUMNS

GLOBAL_QUANTILES = {"median": 0.5, "q25": 0.25, "q75": 0.75, "q90": 0.90, "q95": 0.95, "q99": 0.99}


def global_amount_stats(claims: DataFrame, columns=tuple(MONEY_COLUMNS)) -> DataFrame:
    """Mean, sample std and interpolated quantiles of each money column over its non-null values."""
    columns = [c for c in columns if c in claims.columns]
    long = claims.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "_value")
    moments = long.groupBy("column_name").agg(
        F.avg("_value").alias("mean"), F.stddev_samp("_value").alias("std"))
    quantiles = exact_quantiles(long, ["column_name"], "_value", GLOBAL_QUANTILES)
    return (moments.join(quantiles, "column_name", "left")
            .select("column_name", "mean", "std", *GLOBAL_QUANTILES.keys()))


def amount_moments(claims: DataFrame, column: str = "claim_amount", prefix: str = "g") -> DataFrame:
    """One row: ``{prefix}_mean`` and ``{prefix}_std`` (sample, 0 when undefined) of a column."""
    return claims.agg(
        F.avg(column).alias(f"{prefix}_mean"),
        F.coalesce(F.stddev_samp(column), F.lit(0.0)).alias(f"{prefix}_std"))


def provider_amount_stats(claims: DataFrame) -> DataFrame:
    """Per non-null provider: amount count, moments, median, range, dispersion and approval rate."""
    prov = claims.where(F.col("provider_id").isNotNull())
    base = prov.groupBy("provider_id").agg(
        F.count("claim_amount").alias("prov_claim_count"),
        F.avg("claim_amount").alias("prov_mean_amount"),
        F.coalesce(F.stddev_samp("claim_amount"), F.lit(0.0)).alias("prov_std_amount"),
        F.max("claim_amount").alias("prov_max_amount"),
        F.min("claim_amount").alias("prov_min_amount"),
        F.coalesce(F.sum("claim_amount"), F.lit(0.0)).alias("prov_sum_amount"),
        F.avg(F.when(F.col("approved_amount") > 0, 1.0).otherwise(0.0)).alias("prov_approval_rate"),
    )
    median = exact_quantiles(prov, ["provider_id"], "claim_amount", {"prov_median_amount": 0.5})
    g = F.broadcast(claims.agg(F.avg("claim_amount").alias("_g")))
    return (base.join(median, "provider_id", "left").crossJoin(g)
            .select(
                "provider_id", "prov_claim_count", "prov_mean_amount", "prov_std_amount",
                "prov_median_amount", "prov_max_amount", "prov_min_amount", "prov_sum_amount",
                (F.col("prov_max_amount") - F.col("prov_min_amount")).alias("prov_amount_range"),
                (F.col("prov_std_amount") / nz("prov_mean_amount")).alias("prov_cv_amount"),
                ((F.col("prov_mean_amount") - F.col("_g")) / F.greatest(F.col("_g"), F.lit(1.0)))
                .alias("prov_amount_vs_global"),
                "prov_approval_rate"))


def provider_patient_pairs(claims: DataFrame) -> DataFrame:
    """Claims per (provider_id, patient_id) with both present: the shared pair table."""
    return (claims.where(F.col("provider_id").isNotNull() & F.col("patient_id").isNotNull())
            .groupBy("provider_id", "patient_id").agg(F.count(F.lit(1)).alias("pair_claims")))


def provider_patient_mix(claims: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per provider: distinct patients, repeat-visit statistics and code diversity."""
    pairs = provider_patient_pairs(claims) if pairs is None else pairs
    reach = pairs.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("prov_unique_patients"),
        F.avg("pair_claims").alias("prov_avg_claims_per_patient"),
        F.max("pair_claims").alias("prov_max_claims_per_patient"),
        F.coalesce(F.stddev_samp("pair_claims"), F.lit(0.0)).alias("prov_std_claims_per_patient"))
    diversity = (claims.where(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count_distinct("diagnosis_code").alias("prov_diagnosis_diversity"),
        F.count_distinct("procedure_code").alias("prov_procedure_diversity")))
    return (diversity.join(reach, "provider_id", "left")
            .select("provider_id",
                    zero_if_null("prov_unique_patients").cast("bigint").alias("prov_unique_patients"),
                    zero_if_null("prov_avg_claims_per_patient").cast("double").alias("prov_avg_claims_per_patient"),
                    zero_if_null("prov_max_claims_per_patient").cast("bigint").alias("prov_max_claims_per_patient"),
                    zero_if_null("prov_std_claims_per_patient").cast("double").alias("prov_std_claims_per_patient"),
                    "prov_diagnosis_diversity", "prov_procedure_diversity"))


def specialty_means(claims: DataFrame) -> DataFrame:
    return (claims.where(F.col("specialty").isNotNull())
            .groupBy("specialty").agg(F.avg("claim_amount").alias("specialty_mean_amount")))


def add_specialty_deviation(claims: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Each claim's amount against the mean amount of its (exactly compared) specialty."""
    means = specialty_means(claims) if means is None else means
    j = claims.join(means, "specialty", "left")
    dev = (F.col("claim_amount") - F.col("specialty_mean_amount")) / nz("specialty_mean_amount")
    return j.withColumns({
        "specialty_mean_amount": zero_if_null("specialty_mean_amount"),
        "prov_specialty_deviation": zero_if_null(dev),
    })


GLOBAL_AMOUNT_STATS_SQL = CURRENT_CLAIMS_CTE + """,
long AS (
  UNPIVOT (SELECT claim_amount, approved_amount, deductible, copay, coinsurance FROM current_claims)
  ON claim_amount, approved_amount, deductible, copay, coinsurance
  INTO NAME column_name VALUE v
)
SELECT column_name, avg(v) AS mean, stddev_samp(v) AS std,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75,
       quantile_cont(v, 0.9) AS q90, quantile_cont(v, 0.95) AS q95, quantile_cont(v, 0.99) AS q99
FROM long GROUP BY column_name"""

PROVIDER_AMOUNT_STATS_SQL = CURRENT_CLAIMS_CTE + """,
g AS (SELECT avg(claim_amount) AS g FROM current_claims),
p AS (
  SELECT provider_id,
         count(claim_amount) AS prov_claim_count,
         avg(claim_amount) AS prov_mean_amount,
         coalesce(stddev_samp(claim_amount), 0) AS prov_std_amount,
         quantile_cont(claim_amount, 0.5) AS prov_median_amount,
         max(claim_amount) AS prov_max_amount,
         min(claim_amount) AS prov_min_amount,
         coalesce(sum(claim_amount), 0) AS prov_sum_amount,
         avg(CASE WHEN approved_amount > 0 THEN 1.0 ELSE 0.0 END) AS prov_approval_rate
  FROM current_claims WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT provider_id, prov_claim_count, prov_mean_amount, prov_std_amount, prov_median_amount,
       prov_max_amount, prov_min_amount, prov_sum_amount,
       prov_max_amount - prov_min_amount AS prov_amount_range,
       prov_std_amount / CASE WHEN prov_mean_amount = 0 THEN 1 ELSE prov_mean_amount END AS prov_cv_amount,
       (prov_mean_amount - g) / greatest(g, 1) AS prov_amount_vs_global,
       prov_approval_rate
FROM p, g"""

PROVIDER_PATIENT_MIX_SQL = CURRENT_CLAIMS_CTE + """,
pairs AS (
  SELECT provider_id, patient_id, count(*) AS n FROM current_claims
  WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL
), reach AS (
  SELECT provider_id, count(*) AS u, avg(n) AS a, max(n) AS m, coalesce(stddev_samp(n), 0) AS s
  FROM pairs GROUP BY provider_id
), diversity AS (
  SELECT provider_id, count(DISTINCT diagnosis_code) AS dd, count(DISTINCT procedure_code) AS pd
  FROM current_claims WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT d.provider_id,
       CAST(coalesce(u, 0) AS BIGINT) AS prov_unique_patients,
       CAST(coalesce(a, 0) AS DOUBLE) AS prov_avg_claims_per_patient,
       CAST(coalesce(m, 0) AS BIGINT) AS prov_max_claims_per_patient,
       CAST(coalesce(s, 0) AS DOUBLE) AS prov_std_claims_per_patient,
       dd AS prov_diagnosis_diversity, pd AS prov_procedure_diversity
FROM diversity d LEFT JOIN reach r USING (provider_id)"""

SPECIALTY_DEVIATION_SQL = CURRENT_CLAIMS_CTE + """,
m AS (SELECT specialty, avg(claim_amount) AS mu FROM current_claims
      WHERE specialty IS NOT NULL GROUP BY specialty)
SELECT claim_id, coalesce(mu, 0) AS specialty_mean_amount,
       coalesce((claim_amount - mu) / CASE WHEN mu = 0 THEN 1 ELSE mu END, 0) AS prov_specialty_deviation
FROM current_claims c LEFT JOIN m USING (specialty)"""


def provider_peer_volume(claims: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per provider with a known patient: claims per patient against the median of its peers.

    Peers share the provider's most frequent specialty and state (ties take the smallest text;
    case and outer spaces aside), the provider itself included; an unknown one equals another.
    """
    pairs = provider_patient_pairs(claims) if pairs is None else pairs
    volume = pairs.groupBy("provider_id").agg((F.sum("pair_claims") / F.count(F.lit(1))).alias("claims_per_patient"))
    traits = ["specialty", "state"]
    named = (claims.where(F.col("provider_id").isNotNull())
             .select("provider_id", *[F.upper(F.trim(c)).alias(c) for c in traits])
             .unpivot(["provider_id"], traits, "trait", "text").where(F.col("text").isNotNull())
             .groupBy("provider_id", "trait", "text").agg((-F.count(F.lit(1))).alias("rarity")))
    usual = named.groupBy("provider_id").agg(*[
        F.min(F.when(F.col("trait") == c, F.struct("rarity", "text")))["text"].alias(c) for c in traits])
    rows = volume.join(usual, "provider_id", "left").withColumn("_peers", F.to_json(F.struct(*traits)))
    peers = (rows.groupBy("_peers").agg(F.count(F.lit(1)).alias("peer_providers"))
             .join(exact_quantiles(rows, ["_peers"], "claims_per_patient", {"peer_median": 0.5}), "_peers"))
    return rows.join(peers, "_peers").select(
        "provider_id", *traits, "claims_per_patient", "peer_providers", "peer_median",
        (F.col("claims_per_patient") / F.col("peer_median")).alias("relative_volume"))


PROVIDER_PEER_VOLUME_SQL = CURRENT_CLAIMS_CTE + """,
v AS (SELECT provider_id, count(*) / count(DISTINCT patient_id) AS claims_per_patient FROM current_claims
      WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY provider_id),
sp AS (SELECT provider_id, upper(trim(specialty)) AS specialty FROM current_claims WHERE specialty IS NOT NULL
       GROUP BY provider_id, upper(trim(specialty)) QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY count(*) DESC, upper(trim(specialty))) = 1),
st AS (SELECT provider_id, upper(trim(state)) AS state FROM current_claims WHERE state IS NOT NULL
       GROUP BY provider_id, upper(trim(state)) QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY count(*) DESC, upper(trim(state))) = 1),
r AS (SELECT provider_id, specialty, state, claims_per_patient,
             count(*) OVER (PARTITION BY specialty, state) AS peer_providers,
             quantile_cont(claims_per_patient, 0.5) OVER (PARTITION BY specialty, state) AS peer_median
      FROM v LEFT JOIN sp USING (provider_id) LEFT JOIN st USING (provider_id))
SELECT *, claims_per_patient / peer_median AS relative_volume FROM r"""
