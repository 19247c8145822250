"""Nearest neighbours in the numeric claim space, and SMOTE / ADASYN oversampling built on them.

Search without comparing all pairs:

1. Of rows with equal coordinates only the ``k + 1`` smallest ids can matter, and queries with
   equal coordinates share their neighbours, so repeated points are searched once.
2. Space is cut into boxes of about ``BOX_ROWS`` rows, at medians taken from a sample. Each query
   is compared with its own box first, which bounds the distance of its ``k``-th neighbour.
3. It then visits the other boxes that lie within that bound. Rows and visits of a box meet in one
   task, where the visits stream past the box's rows.

The approximate search visits only boxes within a fraction of the bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.exprs import portable_hash, uniform
from riskframe.functions.ordered import running_totals
from riskframe.functions.quantiles import exact_quantiles_wide
from riskframe.session import materialize_wide
from riskframe.sources.tables import NUMERIC_COLUMNS

FEATURES = list(NUMERIC_COLUMNS)
BOX_ROWS = 500
# Rows that the cuts are taken from, at least 16 for each box. Beyond 16,384 boxes, boxes grow instead.
SAMPLE_ROWS = 1 << 18
ROWS_AT_ONCE = 256
APPROX_REACH = 0.5


def feature_points(labelled: DataFrame, columns: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """claim_id, is_fraud and the numeric columns as doubles, nulls filled with column medians."""
    cols = list(columns)
    med = {r["column_name"]: r["median"] for r in exact_quantiles_wide(labelled, cols, {"median": 0.5}).collect()}
    return labelled.select("claim_id", F.col("is_fraud").cast("int").alias("is_fraud"), *[
        F.coalesce(F.col(c).cast("double"), F.lit(med.get(c))).alias(c) for c in cols])


@dataclass
class Boxes:
    """A complete binary tree of cuts. Node ``i`` has the children ``2i + 1`` and ``2i + 2``; the
    last level's nodes are the boxes. ``low`` and ``high`` bound the rows below each node."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def of_sample(cls, sample: np.ndarray, depth: int) -> Boxes:
        """Halve the sample again and again, each part where its middle half is widest."""
        axis, cut, parts = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1), [sample]
        for node in range(len(axis)):
            part = parts[node]
            if len(part):
                quarters = np.quantile(part, [0.25, 0.75], axis=0)
                axis[node] = np.argmax(quarters[1] - quarters[0])
                cut[node] = np.median(part[:, axis[node]])
            left = part[:, axis[node]] <= cut[node]
            parts += [part[left], part[~left]]
            parts[node] = None
        return cls(depth, axis, cut)

    def of_rows(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node

    def bounded(self, box: np.ndarray, low: np.ndarray, high: np.ndarray) -> Boxes:
        """The same boxes with the bounds of their rows; empty ones are never near anything."""
        lows = np.full((2 ** (self.depth + 1) - 1, low.shape[1]), np.inf)
        highs = -lows
        lows[box], highs[box] = low, high
        for node in range(len(self.axis) - 1, -1, -1):
            lows[node] = np.minimum(lows[2 * node + 1], lows[2 * node + 2])
            highs[node] = np.maximum(highs[2 * node + 1], highs[2 * node + 2])
        return Boxes(self.depth, self.axis, self.cut, lows, highs)

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, box) for each box that lies no farther from a row's point than its ``reach``."""
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            row, node = np.repeat(row, 2), np.stack([2 * node + 1, 2 * node + 2], axis=1).ravel()
            gap = np.maximum(np.maximum(self.low[node] - points[row], points[row] - self.high[node]), 0)
            # Rounding must not hide a box that just touches the reach.
            near = np.sqrt((gap ** 2).sum(axis=1)) <= reach[row] * (1 + 1e-9)
            row, node = row[near], node[near]
        return row, node


def _box_column(boxes: Boxes, cols: Sequence[str]) -> Column:
    @F.pandas_udf("long")
    def box(points: pd.DataFrame) -> pd.Series:
        return pd.Series(boxes.of_rows(points.to_numpy(float)))

    return box(F.struct(*cols))


def _visit(rows: DataFrame, visits: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """(q_id, d_id, distance): for each visit of a query (``id``, ``reach``) to a ``box``, the box's
    ``k`` nearest rows within reach, with ties of the last."""
    names = list(cols)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        box, ids, held = None, [], []
        for batch in batches:
            for (at, visiting), part in batch.groupby(["box", "visiting"]):
                if at != box:
                    box, ids, held = at, [], []
                points = part[names].to_numpy(float)
                if not visiting:
                    ids.append(part["id"].to_numpy(object))
                    held.append(points)
                elif held:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    for start in range(0, len(part), ROWS_AT_ONCE):
                        some = slice(start, start + ROWS_AT_ONCE)
                        square = sum((points[some, j, None] - held[0][None, :, j]) ** 2 for j in range(len(names)))
                        distance = np.sqrt(square)
                        most = part["reach"].to_numpy()[some]
                        if len(ids[0]) > k:
                            most = np.minimum(most, np.partition(distance, k - 1, axis=1)[:, k - 1])
                        q, d = np.nonzero(distance <= most[:, None])
                        yield pd.DataFrame({"q_id": part["id"].to_numpy(object)[some][q], "d_id": ids[0][d],
                                            "distance": distance[q, d]})

    both = (rows.select("box", F.lit(False).alias("visiting"), "id", F.lit(0.0).alias("reach"), *names)
            .unionByName(visits.select("box", F.lit(True).alias("visiting"), "id", "reach", *names)))
    return (both.repartition("box").sortWithinPartitions("box", "visiting")
            .mapInPandas(search, "q_id string, d_id string, distance double"))


def _neighbours(data: DataFrame, query_ids: DataFrame, k: int, cols: Sequence[str], reach: float) -> DataFrame:
    cols = list(cols)
    same_point = Window.partitionBy(*cols).orderBy("claim_id")
    rows = materialize_wide(data.where(~F.isnan(F.array_max(F.array(*cols))))
                            .withColumn("_n", F.row_number().over(same_point)).where(F.col("_n") <= k + 1)
                            .select(F.col("claim_id").alias("id"), *cols))
    n = rows.count()
    depth = max(0, math.ceil(math.log2(max(n, 1) / BOX_ROWS)))
    depth = min(depth, int(math.log2(SAMPLE_ROWS / 16)))
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select(*cols).toPandas()
    boxes = Boxes.of_sample(sample.to_numpy(float), depth)
    boxed = materialize_wide(rows.withColumn("box", _box_column(boxes, cols)))
    bounds = boxed.groupBy("box").agg(*[F.min(c).alias(f"low_{c}") for c in cols],
                                      *[F.max(c).alias(f"high_{c}") for c in cols]).toPandas()
    boxes = boxes.bounded(bounds["box"].to_numpy(int), bounds[[f"low_{c}" for c in cols]].to_numpy(float),
                          bounds[[f"high_{c}" for c in cols]].to_numpy(float))

    given = query_ids if set(cols) <= set(query_ids.columns) else data.join(query_ids, "claim_id", "left_semi")
    queries = given.select("claim_id", *cols)
    points = queries.groupBy(*cols).agg(F.min("claim_id").alias("id"))
    at_home = points.withColumn("box", _box_column(boxes, cols)).withColumn("reach", F.lit(float("inf")))
    home = materialize_wide(_visit(boxed, at_home, cols, k + 1))
    bound = home.groupBy("q_id").agg(F.when(F.count("*") > k, F.max("distance")).alias("reach"))
    bounded = (at_home.drop("reach").join(bound, at_home.id == bound.q_id, "left").drop("q_id")
               .withColumn("reach", F.coalesce("reach", F.lit(float("inf")))))

    def boxes_in_reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[start:start + ROWS_AT_ONCE]
                row, box = boxes.within(some[cols].to_numpy(float), some["reach"].to_numpy() * reach)
                visits = some.iloc[row].assign(box=box)
                yield visits[box != some["box"].to_numpy()[row]]

    away = _visit(boxed, bounded.mapInPandas(boxes_in_reach, bounded.schema), cols, k + 1)
    nearest = Window.partitionBy("q_id").orderBy("distance", "d_id")
    found = (home.unionByName(away).withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1).drop("_n"))
    # Every query gets its point's neighbours but itself.
    own = Window.partitionBy("claim_id").orderBy("distance", "neighbour_id")
    return (queries.join(points, cols).join(found, F.col("id") == F.col("q_id")).where("claim_id != d_id")
            .select("claim_id", F.col("d_id").alias("neighbour_id"), "distance")
            .withColumn("rank", F.row_number().over(own).cast("int")).where(F.col("rank") <= k)
            .select("claim_id", "rank", "neighbour_id", "distance"))


def approx_neighbours(data: DataFrame, query_ids: DataFrame, k: int = 5, cols: Sequence[str] = tuple(FEATURES),
                      reach: float = APPROX_REACH) -> DataFrame:
    """Up to ``k`` near other rows of ``data`` for each query id, with true distances.

    Boxes farther from a query than ``reach`` times its first bound are left out."""
    return _neighbours(data, query_ids, k, cols, reach)


def exact_neighbours(data: DataFrame, query_ids: DataFrame, k: int = 5,
                     cols: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """The ``k`` nearest other rows of ``data`` for each query id (ties by neighbour id), or all if
    there are fewer. Rows with a coordinate that is not a number are no one's neighbours.

    Queries that bring their coordinates along are not looked up in ``data``, which spares a shuffle of it."""
    return _neighbours(data, query_ids, k, cols, 1.0)


def minority_neighbours(points: DataFrame, k: int = 5, exact: bool = True) -> DataFrame:
    pos = points.where(F.col("is_fraud") == 1)
    return exact_neighbours(pos, pos, k) if exact else approx_neighbours(pos, pos, k)


def _interpolate(base: DataFrame, cols: Sequence[str], seed: str) -> DataFrame:
    """x + u (y - x) per synthetic row, u drawn from the synthetic row's own key."""
    u = uniform(F.col("_syn_key"), f"{seed}-u")
    return base.select(
        F.lit(None).cast("string").alias("claim_id"), F.lit(1).alias("is_synthetic"), F.lit(1).alias("is_fraud"),
        *[(F.col(f"x_{c}") + u * (F.col(f"y_{c}") - F.col(f"x_{c}"))).alias(c) for c in cols])


def _synthesize(points: DataFrame, quotas: DataFrame, neighbours: DataFrame, cols: Sequence[str],
                seed: str) -> DataFrame:
    """Expand each minority row into its quota of synthetic rows, pairing each with one of its
    neighbours chosen by a seeded draw."""
    neighbours = materialize_wide(neighbours)
    counts = neighbours.groupBy("claim_id").agg(F.max("rank").alias("_nn"))
    rows = (quotas.where(F.col("_quota") > 0)
            .join(counts, "claim_id", "inner")
            .withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_quota"))))
            .withColumn("_syn_key", F.concat_ws("#", "claim_id", F.col("_j").cast("string"))))
    rows = rows.withColumn("rank", (F.pmod(portable_hash("_syn_key", f"{seed}-nn"), F.col("_nn")) + 1).cast("int"))
    minority = points.where(F.col("is_fraud") == 1)
    x = minority.select("claim_id", *[F.col(c).alias(f"x_{c}") for c in cols])
    y = minority.select(F.col("claim_id").alias("neighbour_id"), *[F.col(c).alias(f"y_{c}") for c in cols])
    j = rows.join(neighbours, ["claim_id", "rank"], "inner").join(x, "claim_id").join(y, "neighbour_id")
    return _interpolate(j, cols, seed)


def _originals(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    return points.select("claim_id", F.lit(0).alias("is_synthetic"), "is_fraud", *cols)


def smote(points: DataFrame, ratio: float = 0.3, k: int = 5, seed: str = "smote",
          cols: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """Originals plus max(0, floor(ratio * M - P)) synthetic minority rows, spread evenly over the
    minority rows (in seeded order) and interpolated towards one of their k nearest minority rows."""
    counts = points.agg(F.count_if(F.col("is_fraud") == 1).alias("P"), F.count_if(F.col("is_fraud") == 0).alias("M")).first()
    p, m = counts["P"], counts["M"]
    total = max(0, math.floor(ratio * m - p))
    out = _originals(points, cols)
    if total == 0 or p < 2:
        return out
    pos = points.where(F.col("is_fraud") == 1)
    ordered = running_totals(pos.withColumn("_h", portable_hash("claim_id", seed)), [],
                             [F.col("_h"), F.col("claim_id")], F.shiftright(F.col("_h"), 16), position="_pos")
    base, extra = divmod(total, p)
    quotas = ordered.select("claim_id", (F.lit(base) + F.when(F.col("_pos") <= extra, 1).otherwise(0)).alias("_quota"))
    nn = minority_neighbours(points, k)
    return out.unionByName(_synthesize(points, quotas, nn, cols, seed))


def adasyn(points: DataFrame, ratio: float = 0.3, k: int = 5, seed: str = "adasyn",
           cols: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """Originals plus synthetic minority rows, more around minority rows whose k nearest rows
    (of either class) are mostly legitimate: row i gets round(G * r_i / sum r) rows."""
    counts = points.agg(F.count_if(F.col("is_fraud") == 1).alias("P"), F.count_if(F.col("is_fraud") == 0).alias("M")).first()
    p, m = counts["P"], counts["M"]
    g = ratio * m - p
    out = _originals(points, cols)
    if g <= 0 or p < 2:
        return out
    around = exact_neighbours(points, points.where(F.col("is_fraud") == 1), k, cols)
    labels = points.select(F.col("claim_id").alias("neighbour_id"), F.col("is_fraud").alias("_nl"))
    r = materialize_wide(around.join(labels, "neighbour_id").groupBy("claim_id")
                         .agg(F.avg(F.when(F.col("_nl") == 0, 1.0).otherwise(0.0)).alias("_r")))
    total_r = r.agg(F.sum("_r")).first()[0] or 0.0
    if total_r == 0:
        return out
    quotas = r.select("claim_id", F.round(F.lit(g) * F.col("_r") / F.lit(total_r)).cast("int").alias("_quota"))
    nn = minority_neighbours(points, k)
    return out.unionByName(_synthesize(points, quotas, nn, cols, seed))
