"""Exact quantiles with linear interpolation, computed without holding a group in one buffer.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer, so a
group holding a large share of all rows (a hot provider, or the whole table for a global
statistic) ends in one task's memory. Here values are first counted per (group, bin) on a
monotone logarithmic scale (map-side partial aggregation), the small bin table is prefix-summed
to find which bins hold the wanted order statistics, and only the rows of those few bins are
ranked exactly. The result equals ``percentile`` / ``quantile_cont``: for probability p over n
values the position is p * (n - 1), interpolated between its floor and ceiling order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_UNIT = 1024


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: dict[str, float], bins_per_unit: int = BINS_PER_UNIT, few_groups: bool = False) -> DataFrame:
    """Per group of ``keys``: one column per ``probs`` item (name -> p) over non-null ``value``.

    Groups without a non-null value have no row; callers left-join the result. ``few_groups`` says that
    the number of groups does not grow with the data: their bins are then sent to the rows, so that only
    the rows of those bins are shuffled.
    """
    keys = list(keys)
    v = (df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
         .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    scaled = F.signum("_v") * F.log1p(F.abs(F.col("_v")))
    binned = v.withColumn("_bin", F.floor(scaled * bins_per_unit).cast("long"))

    counts = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = _window(keys).orderBy("_bin")
    counts = (counts
              .withColumn("_before", F.coalesce(
                  F.sum("_cnt").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_n", F.sum("_cnt").over(_window(keys))))

    def bounds(p: float):
        pos = F.lit(p) * (F.col("_n") - 1)
        return F.floor(pos), F.ceil(pos)

    def inside(r):
        return (r >= F.col("_before")) & (r < F.col("_before") + F.col("_cnt"))

    needed = reduce(lambda a, b: a | b,
                    [inside(lo) | inside(hi) for lo, hi in (bounds(p) for p in probs.values())])
    targets = counts.where(needed).select(*keys, "_bin", "_before", "_n")
    if few_groups:
        targets = F.broadcast(targets)

    # Equal values are counted before they are ordered, so a very frequent value is one row.
    chosen = (binned.join(targets, keys + ["_bin"], "inner")
              .groupBy(*keys, "_bin", "_v", "_before", "_n").agg(F.count(F.lit(1)).alias("_cnt")))
    by_value = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    chosen = chosen.withColumn("_before", F.col("_before") + F.coalesce(F.sum("_cnt").over(by_value), F.lit(0)))

    aggs = [F.max("_n").alias("_n")]
    for name, p in probs.items():
        lo, hi = bounds(p)
        aggs.append(F.max(F.when(inside(lo), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(inside(hi), F.col("_v"))).alias(f"_{name}_hi"))
    picked = chosen.groupBy(*keys).agg(*aggs)

    out = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo_v + (pos - F.floor(pos)) * (hi_v - lo_v)).alias(name))
    return picked.select(*keys, *out)


def exact_quantiles_wide(df: DataFrame, columns: Sequence[str], probs: dict[str, float],
                         name_col: str = "column_name") -> DataFrame:
    """Quantiles of several columns at once, one row per column name."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), name_col, "_value")
    return exact_quantiles(long, [name_col], "_value", probs, few_groups=True)
