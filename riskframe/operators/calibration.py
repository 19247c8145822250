"""Calibration of scores: the never-falling function of the score that fits the labels best."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Equal ranges of [0, 1] in which neighbouring scores are pooled first.
RANGES = 1024


def pooled_blocks(counts: Sequence[int], positives: Sequence[int]) -> list[int]:
    """Number of neighbouring entries in each block after pooling.

    Neighbours are pooled while a block's share of positives is not above that of the block before
    it. Shares are compared as whole-number products, so the result does not depend on rounding.
    """
    blocks: list[tuple[int, int, int]] = []
    for total, positive in zip(counts, positives):
        size = 1
        while blocks and blocks[-1][1] * total >= positive * blocks[-1][0]:
            before = blocks.pop()
            total, positive, size = total + before[0], positive + before[1], size + before[2]
        blocks.append((total, positive, size))
    return [size for _, _, size in blocks]


def _pool(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("low")
    sizes = pooled_blocks(rows["claims"].tolist(), rows["fraud_claims"].tolist())
    starts = np.cumsum([0, *sizes[:-1]])
    return rows.iloc[starts].assign(claims=np.add.reduceat(rows["claims"].to_numpy(), starts),
                                    fraud_claims=np.add.reduceat(rows["fraud_claims"].to_numpy(), starts))


def _range(score: str | Column) -> Column:
    score = F.col(score) if isinstance(score, str) else score
    return F.when(score.isNotNull(), F.greatest(F.lit(0), F.least(F.lit(RANGES - 1), F.floor(score * RANGES)))).cast("int")


def fit_calibration(scored: DataFrame, group: str = "model_name", score: str = "score", label: str = "is_fraud") -> DataFrame:
    """One row per group and step: ``low``, the first score of the step, and its ``calibrated_probability``.

    The steps have the least squared differences from the 0/1 labels among all functions that never
    fall as the score rises. Equal scores are counted first. Neighbours are then pooled inside each
    range of scores, and the few blocks that remain of a group are pooled to the end, which gives
    the same steps as pooling all scores in a row. Rows without a score or label are left out.
    """
    counted = (scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
               .groupBy(group, F.col(score).cast("double").alias("low"))
               .agg(F.count("*").alias("claims"), F.sum(F.col(label).cast("long")).alias("fraud_claims"))
               .withColumn("range", _range("low")))
    blocks = counted.groupBy(group, "range").applyInPandas(_pool, counted.schema)
    steps = blocks.groupBy(group).applyInPandas(_pool, counted.schema)
    return steps.select(group, "low", (F.col("fraud_claims") / F.col("claims")).alias("calibrated_probability"))


def calibrated(scored: DataFrame, steps: DataFrame, group: str = "model_name", score: str = "score") -> DataFrame:
    """``scored`` with the ``calibrated_probability`` of each score; null for null scores and unknown groups.

    A score between two steps belongs to the lower one, and one below the first step to the first.
    """
    in_order = Window.partitionBy(group).orderBy("low")
    spans = steps.select(group, "calibrated_probability", F.when(F.row_number().over(in_order) > 1, F.col("low")).alias("_low"),
                         F.lead("low").over(in_order).alias("_next"))
    first, last = F.coalesce(_range("_low"), F.lit(0)), F.coalesce(_range("_next"), F.lit(RANGES - 1))
    spans = spans.withColumn("_range", F.explode(F.sequence(first, last)))
    value = scored.withColumns({"_value": F.col(score).cast("double"), "_range": _range(F.col(score).cast("double"))})
    s, t = value.alias("s"), spans.alias("t")
    inside = (F.coalesce(F.col("s._value") >= F.col("t._low"), F.col("t._low").isNull())
              & F.coalesce(F.col("s._value") < F.col("t._next"), F.col("t._next").isNull()))
    return (s.join(t, (F.col(f"s.{group}") == F.col(f"t.{group}")) & (F.col("s._range") == F.col("t._range")) & inside, "left")
            .select(*[F.col(f"s.{c}") for c in scored.columns if c != "calibrated_probability"], "t.calibrated_probability"))
