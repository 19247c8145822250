"""Positions, trailing-window counts and trailing-row means per key in time order.

A window partitioned by a key alone sends every row of that key to one task, which fails when
one key (a hot provider or patient) holds a large share of the rows. These helpers split the
work:

* Rows are counted per (key, timestamp). A window over that pre-aggregated table (one row per
  distinct timestamp of a key) gives how many rows come before each timestamp, how many lie at
  or before ``t - W``, and the previous timestamp.
* The counts are joined back on (key, timestamp) and a window partitioned by (key, timestamp)
  numbers the rows that share a timestamp, so a key's rows spread over as many tasks as it has
  distinct timestamps.
* Trailing means over the last W rows run in fixed-size blocks of positions; each block also
  receives the last W - 1 rows of the block before it, so no block needs another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.exprs import DAY_MICROS, ts_micros

BLOCK_ROWS = 1 << 20


def time_positions(rows: DataFrame, key: str, date: str, tiebreak: str,
                   windows_days: Sequence[int] = (), prefix: str = "",
                   with_gap: bool = False) -> DataFrame:
    """Rows with non-null ``key`` and ``date``, ordered by (date, tiebreak) within the key.

    Adds ``_pos`` (1-based position), ``{prefix}{W}`` = rows of the key with date in
    (t - W days, t] at or before this row for each W, and with ``with_gap`` ``_gap_days`` =
    fractional days since the previous row (0 for the first row and for ties).
    """
    r = (rows.where(F.col(key).isNotNull() & F.col(date).isNotNull())
         .withColumn("_us", ts_micros(date)))
    counts = r.groupBy(key, "_us").agg(F.count(F.lit(1)).alias("_n"))
    by_time = Window.partitionBy(key).orderBy("_us")
    extra = {"_before": F.coalesce(
        F.sum("_n").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))}
    if with_gap:
        extra["_prev_us"] = F.lag("_us").over(by_time)
    for w in windows_days:
        extra[f"_le_{w}"] = F.coalesce(
            F.sum("_n").over(by_time.rangeBetween(Window.unboundedPreceding, -w * DAY_MICROS)),
            F.lit(0))
    counts = counts.withColumns(extra)

    j = r.join(counts, [key, "_us"], "inner")
    in_tie = Window.partitionBy(key, "_us").orderBy(tiebreak)
    j = j.withColumn("_rn", F.row_number().over(in_tie))
    j = j.withColumn("_pos", F.col("_before") + F.col("_rn"))
    cols = {f"{prefix}{w}": (F.col("_pos") - F.col(f"_le_{w}")).cast("bigint") for w in windows_days}
    if with_gap:
        cols["_gap_days"] = (F.when(F.col("_rn") > 1, F.lit(0.0))
                             .when(F.col("_prev_us").isNull(), F.lit(0.0))
                             .otherwise((F.col("_us") - F.col("_prev_us")) / F.lit(float(DAY_MICROS))))
    j = j.withColumns(cols)
    drop = ["_n", "_before", "_rn", "_prev_us"] + [f"_le_{w}" for w in windows_days]
    return j.drop(*[c for c in drop if c in j.columns])


def trailing_row_means(positioned: DataFrame, key: str, pos: str, value: str,
                       sizes: Sequence[int], prefix: str,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean of ``value`` over this row and up to W - 1 rows before it in ``pos`` order per key.

    Adds ``{prefix}{W}`` for each W in ``sizes``. ``positioned`` must carry a dense 1-based
    position per key, as :func:`time_positions` gives.
    """
    halo_size = max(sizes) - 1
    if block_rows <= halo_size:
        raise ValueError("block_rows must exceed the largest window")
    block = F.floor((F.col(pos) - 1) / block_rows).cast("long")
    own = positioned.withColumn("_blk", block).withColumn("_halo", F.lit(False))
    halo = (positioned
            .where(F.pmod(F.col(pos) - 1, F.lit(block_rows)) >= block_rows - halo_size)
            .select(key, pos, value, (block + 1).alias("_blk"), F.lit(True).alias("_halo")))
    both = own.unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(key, "_blk").orderBy(pos)
    means = {f"{prefix}{s}": F.avg(value).over(w.rowsBetween(-(s - 1), 0)) for s in sizes}
    return both.withColumns(means).where(~F.col("_halo")).drop("_blk", "_halo")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence, bucket,
                   sums: dict[str, str] | None = None, position: str | None = "_pos") -> DataFrame:
    """Running sums in ``order`` within each group of ``keys``, the current row included.

    ``bucket`` is a coarse, monotone non-decreasing function of the order (a hash prefix, a day,
    a score band). Rows are totalled per (group, bucket); the small bucket table is prefix-summed
    and joined back, and only the rows of one bucket share a window task. ``sums`` maps output
    name -> numeric column; ``position`` names a 1-based row position (omit with None).
    """
    keys = list(keys)
    sums = dict(sums or {})
    b = df.withColumn("_bk", bucket)
    agg = [F.count(F.lit(1)).alias("_bn")] + [F.sum(c).alias(f"_bs_{n}") for n, c in sums.items()]
    totals = b.groupBy(*keys, "_bk").agg(*agg)
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_bk")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    offs = {"_bo_n": F.coalesce(F.sum("_bn").over(prior), F.lit(0))}
    offs.update({f"_bo_{n}": F.coalesce(F.sum(f"_bs_{n}").over(prior), F.lit(0)) for n in sums})
    totals = totals.withColumns(offs).drop("_bn", *[f"_bs_{n}" for n in sums])
    j = b.join(totals, [*keys, "_bk"], "inner")
    within = Window.partitionBy(*keys, "_bk").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    cols = {}
    if position:
        cols[position] = F.col("_bo_n") + F.row_number().over(within)
    cols.update({n: F.col(f"_bo_{n}") + F.sum(c).over(upto) for n, c in sums.items()})
    return j.withColumns(cols).drop("_bk", "_bo_n", *[f"_bo_{n}" for n in sums])


def hash_bucket(h, bits: int = 16):
    """Leading ``bits`` of a 32-bit hash column: a balanced bucket for hash-ordered positions."""
    return F.shiftright(h, 32 - bits)


def score_bucket_desc(score, resolution: int = 1 << 16):
    """Bucket that grows as the score falls, for descending score order."""
    return -F.floor(F.col(score) * resolution) if isinstance(score, str) else -F.floor(score * resolution)
