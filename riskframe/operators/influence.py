"""Influence of providers in the referral network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize

ROUNDS_PER_STAGE = 5


def referral_pairs(claims: DataFrame) -> DataFrame:
    """Referrals per pair of different providers: sender, receiver, referrals."""
    return (claims.where(F.col("provider_id") != F.col("referring_provider"))
            .groupBy(F.col("referring_provider").alias("sender"), F.col("provider_id").alias("receiver"))
            .agg(F.count("*").alias("referrals")))


def referral_influence(claims: DataFrame, damping: float = 0.85, precision: float = 1e-6) -> DataFrame:
    """Referrals received and made by each provider in any referral, and its influence.

    Influence is the share of time a walk spends at a provider if it follows referrals at random
    and, with probability ``1 - damping`` or where a provider refers to no one, starts anew anywhere.
    It sums to 1.

    Every start counts 1 for its provider and passes ``damping`` of that on, round by round; the
    shares of the totals are the influence, so starts after dead ends need no extra term. What a
    round adds lies between ``least`` and ``most`` times what the round before added, for every
    provider. This stays so in all later rounds, which bounds what they still add: the work stops
    once the two bounds agree to ``precision``.
    """
    pairs = materialize(referral_pairs(claims))
    made = pairs.groupBy(F.col("sender").alias("provider_id")).agg(F.sum("referrals").alias("referrals_made"))
    received = pairs.groupBy(F.col("receiver").alias("provider_id")).agg(F.sum("referrals").alias("referrals_received"))
    links = materialize(pairs.join(made.withColumnRenamed("provider_id", "sender"), "sender")
                        .select("sender", "receiver", (damping * F.col("referrals") / F.col("referrals_made")).alias("passed")))
    counts = materialize(received.join(made, "provider_id", "full").fillna(0))
    state = counts.select("provider_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("added"), F.lit(1.0).alias("before"))
    while True:
        for _ in range(ROUNDS_PER_STAGE):
            arrived = (links.join(state.select(F.col("provider_id").alias("sender"), "added"), "sender")
                       .groupBy(F.col("receiver").alias("provider_id")).agg(F.sum(F.col("passed") * F.col("added")).alias("arrived")))
            now = F.coalesce("arrived", F.lit(0.0))
            state = state.join(arrived, "provider_id", "left").select(
                "provider_id", (F.col("total") + now).alias("total"), now.alias("added"), F.col("added").alias("before"))
        state = materialize(state)
        growth = F.when(F.col("before") > 0, F.col("added") / F.col("before"))
        bounds = state.agg(F.min(growth).alias("least"), F.max(growth).alias("most"), F.max(F.col("added") / F.col("total")).alias("share")).first()
        least, most = bounds.least or 0.0, bounds.most or 0.0
        if most < 1:
            low, high = least / (1 - least), most / (1 - most)
            if (bounds.share or 0.0) * (high - low) <= precision / 4:
                break
    whole = F.col("total") + F.col("added") * (low + high) / 2
    total = state.agg(F.sum(whole)).first()[0] or 1.0
    return counts.join(state.select("provider_id", (whole / total).alias("influence")), "provider_id").select(
        "provider_id", "referrals_received", "referrals_made", "influence")
