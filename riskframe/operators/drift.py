"""How far the values of inbound batches have drifted from a claim history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.ordered import running_totals

NUMBERS = ["claim_amount", "approved_amount", "deductible", "copay", "coinsurance", "service_days", "num_procedures", "patient_age"]
TEXTS = ["specialty", "state", "claim_type", "place_of_service"]
LEAST_SHARE = 0.0001


def deciles(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column the nine smallest values with at least 10%, ..., 90% of the known values at or below them."""
    values = (history.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
              .where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n")))
    scale = F.floor(F.signum("value") * F.log1p(F.abs("value")) * 64)
    upto = running_totals(values, ["column_name"], ["value"], scale, {"upto": "n"}, position=None)
    known = values.groupBy("column_name").agg(F.sum("n").alias("known"))
    return upto.join(known, "column_name").groupBy("column_name").agg(F.array(*[
        F.min(F.when(F.col("upto") * 10 >= k * F.col("known"), F.col("value"))) for k in range(1, 10)]).alias("deciles"))


def _binned(rows: DataFrame, keys: Sequence[str], numbers: Sequence[str], texts: Sequence[str], cuts: DataFrame) -> DataFrame:
    """Rows per key, column and bin; the bin of nulls is an empty text."""
    number = rows.select(*keys, *[F.col(c).cast("double").alias(c) for c in numbers]).unpivot(list(keys), list(numbers), "column_name", "value")
    number = (number.groupBy(*keys, "column_name", "value").count().join(F.broadcast(cuts), "column_name", "left")
              .withColumn("bin", F.when(F.col("value").isNull(), "").otherwise(
                  F.coalesce(F.size(F.filter("deciles", lambda d: d < F.col("value"))), F.lit(0)).cast("string"))))
    text = rows.select(*keys, *[F.coalesce(F.upper(F.trim(c)), F.lit("")).alias(c) for c in texts]).unpivot(
        list(keys), list(texts), "column_name", "bin").groupBy(*keys, "column_name", "bin").count()
    return (number.select(*keys, "column_name", "bin", "count").unionByName(text)
            .groupBy(*keys, "column_name", "bin").agg(F.sum("count").alias("rows")))


def drift(history: DataFrame, batches: DataFrame, batch: str = "batch_id", numbers: Sequence[str] = NUMBERS,
          texts: Sequence[str] = TEXTS) -> DataFrame:
    """Per batch and column: its lines, shares of nulls, and the stability index ``psi`` against the history.

    Numbers are binned by the history's deciles, texts by value regardless of case and outer
    spaces; nulls and blank texts are a bin of their own. Bins that only the history has count too:
    their terms are summed once for all batches, and each batch corrects the sum for its own bins.
    """
    cuts = deciles(history, numbers)
    past = _binned(history, [], numbers, texts, cuts)
    size = history.agg(F.count("*").alias("past_rows")).first()[0]
    h, b, floor = F.greatest(F.col("past_share"), F.lit(LEAST_SHARE)), F.greatest(F.col("share"), F.lit(LEAST_SHARE)), F.lit(LEAST_SHARE)
    past = past.select("column_name", "bin", (F.col("rows") / F.lit(max(size, 1))).alias("past_share"))
    alone = (floor - h) * F.log(floor / h)
    whole = past.groupBy("column_name").agg(F.sum(alone).alias("alone"), F.sum(F.when(F.col("bin") == "", F.col("past_share"))).alias("past_nulls"))
    lines = batches.groupBy(batch).agg(F.count("*").alias("lines"))
    now = _binned(batches, [batch], numbers, texts, cuts).join(lines, batch).withColumn("share", F.col("rows") / F.col("lines"))
    both = now.join(past, ["column_name", "bin"], "left")
    known = F.coalesce(h, floor)
    term = (b - known) * F.log(b / known) - F.when(F.col("past_share").isNull(), 0.0).otherwise(alone)
    found = both.groupBy(batch, "column_name").agg(F.max("lines").alias("lines"), F.sum(term).alias("psi"),
                                                   F.sum(F.when(F.col("bin") == "", F.col("share"))).alias("nulls"))
    zero = F.lit(0.0)
    return found.join(F.broadcast(whole), "column_name", "left").select(
        batch, "column_name", "lines", F.coalesce("nulls", zero).alias("null_share"), F.coalesce("past_nulls", zero).alias("history_null_share"),
        F.greatest(zero, F.col("psi") + F.coalesce("alone", zero)).alias("psi"))
