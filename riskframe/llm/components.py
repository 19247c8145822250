"""Connected components of a link table, by alternating star contractions.

Each round points the larger neighbours of a node at the smallest one (large star), then the
smaller neighbours (small star). Neighbourhood minima are partial aggregates, and no task or
driver ever holds the links of a component. The number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import staged


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """links: (a, b) with a < b, once each. Returns links of the same kind."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else (
        links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    near = both.join(least, "a")
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("x"), "m")
    else:
        moved = near.select(F.col("b").alias("x"), "m").unionByName(least.select(F.col("a").alias("x"), "m"))
    return moved.where("x != m").select(F.col("m").alias("a"), F.col("x").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in the links (a, b); the root is the component's smallest node."""
    state, before = staged(links.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, state = now, staged(_star(_star(state, True), False), "links")
    return state.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        state.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
