"""Feature jobs over the current claims of a data folder.

Each job takes ``(spark, data_dir)``, reads ``claims`` from that folder, reduces it to current
claims and returns one DataFrame with a fixed schema.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.exprs import floor_std
from riskframe.operators import claim, influence, interaction, network, provider, temporal
from riskframe.sources.tables import CURRENT_CLAIMS_CTE, load_current_claims


def current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per claim_id (highest version, repeats once, conflicts left out)."""
    return load_current_claims(spark, data_dir)


def global_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider.global_amount_stats(load_current_claims(spark, data_dir))


def provider_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider.provider_amount_stats(load_current_claims(spark, data_dir))


def provider_patient_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider.provider_patient_mix(load_current_claims(spark, data_dir))


def specialty_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return provider.add_specialty_deviation(c).select(
        "claim_id", "specialty_mean_amount", "prov_specialty_deviation")


def claim_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return claim.add_amount_features(c).select(
        "claim_id", "claim_amount_zscore", "claim_amount_log", "claim_is_high_value",
        "claim_is_round_number", "claim_amount_cents")


def approval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return claim.add_approval_features(c).select(
        "claim_id", "claim_approval_ratio", "claim_denied", "claim_partial_denial",
        "claim_deductible_ratio")


def code_pair_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return claim.add_code_pair_rarity(c).select(
        "claim_id", "diag_proc_frequency", "diag_proc_rarity", "diagnosis_frequency",
        "procedure_frequency", "diag_proc_mismatch_score")


def duration_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return claim.add_duration_intensity(c).select(
        "claim_id", "service_duration_zscore", "service_duration_anomaly", "procedures_per_day",
        "high_procedure_count")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return temporal.add_calendar_features(c).select(
        "claim_id", "day_of_week", "is_weekend", "month", "quarter", "day_of_month",
        "is_month_end", "is_month_start", "is_near_holiday")


def provider_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir).select("claim_id", "provider_id", "claim_date")
    names = [f"prov_claims_{w}d" for w in temporal.ROLLING_WINDOWS]
    return temporal.add_provider_rolling_counts(c).select("claim_id", *names, "prov_velocity_ratio")


def provider_rolling_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir).select("claim_id", "provider_id", "claim_date", "claim_amount")
    names = [f"prov_amount_{w}d" for w in temporal.ROLLING_WINDOWS]
    return temporal.add_provider_rolling_amount(c).select("claim_id", *names)


def provider_claim_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir).select("claim_id", "provider_id", "claim_date")
    return temporal.add_provider_claim_gaps(c).select(
        "claim_id", "prov_days_since_last_claim", "prov_claim_velocity")


def patient_claim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir).select("claim_id", "patient_id", "claim_date")
    return temporal.add_patient_claim_activity(c).select(
        "claim_id", "patient_days_since_last_claim", "patient_claims_7d", "patient_claims_30d")


def pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return network.add_pair_frequency(c).select("claim_id", "net_pair_frequency", "net_pair_zscore")


def patient_provider_count(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return network.add_patient_provider_count(c).select("claim_id", "net_patient_provider_count")


def shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return network.add_shared_patients(c).select("claim_id", "net_shared_patient_total")


def referral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return network.add_referral_features(c).select("claim_id", "net_referral_chain_depth", "has_referral")


def state_provider_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return network.add_state_provider_spread(c).select(
        "claim_id", "net_state_provider_density", "net_provider_state_count", "net_multi_state_flag")


def feature_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    cols = [f"ix_{a}_{op}_{b}" for a, b in interaction.CROSS_PAIRS for op in ("x", "div")]
    return interaction.add_feature_crosses(c).select(
        "claim_id", *cols, "ix_claims_per_patient", "ix_amount_skewness_proxy")


def amount_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    out = claim.add_amount_pair_features(c)
    return out.select("claim_id", *[x for x in out.columns if x.startswith("ix_")])


def amount_powers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_current_claims(spark, data_dir)
    return claim.add_amount_powers(c).select(
        "claim_id", "claim_amount_sq", "claim_amount_sqrt", "claim_amount_cubert")


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction.build_feature_matrix(load_current_claims(spark, data_dir))


def most_unusual_claims(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """The ``top_n`` claims with the highest amount z-score, with their provider's standing."""
    c = load_current_claims(spark, data_dir)
    g = F.broadcast(provider.amount_moments(c, "claim_amount", "g"))
    scored = (c.select("claim_id", "provider_id", "claim_amount").crossJoin(g)
              .withColumn("claim_amount_zscore",
                          (F.col("claim_amount") - F.col("g_mean")) / floor_std("g_std")))
    top = (scored.orderBy(F.col("claim_amount_zscore").desc(), F.col("claim_id").asc()).limit(top_n))
    prov = (c.where(F.col("provider_id").isNotNull()).groupBy("provider_id")
            .agg(F.count("claim_amount").alias("prov_claim_count"),
                 F.avg("claim_amount").alias("prov_mean_amount")))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("claim_amount_zscore").desc(), F.col("claim_id").asc())).cast("int"))
    j = ranked.join(prov, "provider_id", "left")
    vs_global = (F.col("prov_mean_amount") - F.col("g_mean")) / F.greatest(F.col("g_mean"), F.lit(1.0))
    return j.select(
        "rank", "claim_id", "provider_id", "claim_amount", "claim_amount_zscore",
        F.coalesce("prov_claim_count", F.lit(0)).cast("bigint").alias("prov_claim_count"),
        F.coalesce("prov_mean_amount", F.lit(0.0)).alias("prov_mean_amount"),
        F.coalesce(vs_global, F.lit(0.0)).alias("prov_amount_vs_global"))


MOST_UNUSUAL_CLAIMS_SQL = CURRENT_CLAIMS_CTE + """,
s AS (SELECT avg(claim_amount) AS m, coalesce(stddev_samp(claim_amount), 0) AS sd FROM current_claims),
p AS (SELECT provider_id, count(claim_amount) AS cnt, avg(claim_amount) AS mu FROM current_claims
      WHERE provider_id IS NOT NULL GROUP BY provider_id),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY (claim_amount - m) / greatest(sd, 1e-6) DESC, claim_id) AS INTEGER) AS rank,
         claim_id, provider_id, claim_amount, (claim_amount - m) / greatest(sd, 1e-6) AS claim_amount_zscore, m
  FROM current_claims, s
)
SELECT rank, claim_id, r.provider_id, claim_amount, claim_amount_zscore,
       CAST(coalesce(cnt, 0) AS BIGINT) AS prov_claim_count, coalesce(mu, 0) AS prov_mean_amount,
       coalesce((mu - m) / greatest(m, 1), 0) AS prov_amount_vs_global
FROM r LEFT JOIN p USING (provider_id) WHERE rank <= 100"""


APPROX_ACCURACY = 10000
SKETCHES_PER_TASK = 4000


def approx_provider_amount_quantiles(spark: SparkSession, data_dir: str,
                                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Median and 95th percentile of billed amount per provider from mergeable quantile sketches
    (rank error about claims / accuracy); each value is an actual amount of the provider."""
    c = load_current_claims(spark, data_dir).where(F.col("provider_id").isNotNull())
    q = F.percentile_approx("claim_amount", [0.5, 0.95], accuracy)
    return c.groupBy("provider_id").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q")).select(
        "provider_id", "claims", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_q95"))


def approx_provider_distinct_patients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per provider from HyperLogLog++ sketches (relative error ``rsd``).

    A sketch takes about 13 kB from its first patient on, so each provider has one in one task only,
    and the number of tasks grows with the providers.
    """
    c = load_current_claims(spark, data_dir).where(F.col("provider_id").isNotNull()).select("provider_id", "patient_id")
    providers = c.agg(F.approx_count_distinct("provider_id")).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(providers / SKETCHES_PER_TASK))
    return c.distinct().repartition(tasks, "provider_id").groupBy("provider_id").agg(F.approx_count_distinct("patient_id", rsd).alias("approx_patients"))


def conflicting_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """claim_ids left out of the current claims because records of their top version disagree."""
    from riskframe.sources.tables import conflicting_claims as conflicts, read_claims
    return conflicts(read_claims(spark, data_dir))


def referral_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's pull in the referral network, for finding the centres of groups that refer among themselves."""
    return influence.referral_influence(load_current_claims(spark, data_dir))


def provider_peer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per patient of each provider against the median of its specialty and state."""
    return provider.provider_peer_volume(load_current_claims(spark, data_dir))


def out_of_network_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each provider's work is for patients who mostly see others."""
    return network.out_of_network_share(load_current_claims(spark, data_dir))


def geographic_outlier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each claim's state is for its provider."""
    return network.add_geographic_outlier_score(load_current_claims(spark, data_dir)).select("claim_id", "geographic_outlier_score")


def pair_burst_windows(spark: SparkSession, data_dir: str, days: int = 30, min_claims: int = 3) -> DataFrame:
    """Providers and patients with many claims in a short time, a sign of repeat billing."""
    return temporal.pair_burst_windows(load_current_claims(spark, data_dir), days, min_claims)
