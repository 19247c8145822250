"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of copies is its
source's target over its size. Documents of a source are laid end to end by their expected
copies, starting at one random offset, and a document is emitted once for each whole number that
its stretch crosses. Documents lie in order of size, so each size range takes its share and the
words taken come close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64


def word_count(text: Column) -> Column:
    """Words between the six ASCII white-space characters; null counts as empty."""
    spaces = " \t\n\x0b\x0c\r"
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(spaces))
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, "[ \t-\r]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_copies: float) -> DataFrame:
    """Targets for one row per source (``source``, ``source_size``): adds ``target``.

    Sources take ``weights`` in order of name by code point, null last, repeating the list. They
    share ``total_share`` of all words by weight. A target stops at ``max_copies`` times its
    source's size, and the excess goes to the others by weight until none is above. In closed
    form: with sources ordered by size per weight, those before some point are full and the rest
    share what is left.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("_ratio", "_n").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    given = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.withColumn("_n", F.row_number().over(by_name) - 1)
            .withColumn("_w", F.element_at(given, (F.col("_n") % len(weights) + 1).cast("int")))
            .withColumn("_cap", F.col("source_size") * float(max_copies))
            .withColumn("_ratio", F.col("_cap") / F.col("_w"))
            .withColumn("_left", F.sum("source_size").over(everything) * float(total_share)
                        - F.coalesce(F.sum("_cap").over(by_ratio), F.lit(0.0)))
            .withColumn("_open", F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(by_ratio), F.lit(0.0)))
            .withColumn("_level", F.when(F.col("_ratio") * F.col("_open") > F.col("_left"), F.col("_left") / F.col("_open")))
            .withColumn("_level", F.min_by("_level", F.when(F.col("_level").isNotNull(), F.struct("_ratio", "_n"))).over(everything))
            .withColumn("target", F.coalesce(F.least("_cap", F.col("_level") * F.col("_w")), "_cap"))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
        max_copies: float = 2.0, seed: int = 42, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source") -> DataFrame:
    """All documents with how often the mix takes them.

    Returns two structs: ``document`` has the row's own columns, whatever their names, and ``mix``
    has ``size``, ``source_size``, ``target`` and ``copies``. ``copies`` is at most ``max_copies`` rounded up. Wordless documents have size 0 and are sampled at their
    source's rate; a source without words takes none. The same rows give the same mix, whatever
    their order: ties are broken by hashes of id and text, and fully repeated rows are
    interchangeable.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    sized = (documents.select(row.alias("document"), F.col(source_column).alias("source"),
                              word_count(F.col(text_column)).alias("size"),
                              F.xxhash64(F.lit(seed), F.col(id_column)).alias("h"),
                              F.xxhash64(F.col(text_column)).alias("h2"))
             .withColumn("band", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
             .withColumn("slice", F.pmod(F.col("h"), F.lit(SLICES)).cast("int")))
    strata = sized.groupBy("source", "band", "slice").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(strata.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, total_share, max_copies)
    in_order = Window.partitionBy("source").orderBy("band", "slice")
    placed = (strata.withColumn("before", F.sum("n").over(in_order) - F.col("n"))
              .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s", "n", "words")
              .select(*[F.col(c).alias(f"_{c}") for c in ("source", "band", "slice")], "before", "source_size", "target"))
    numbered = sized.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "band", "slice").orderBy("size", "h", "h2")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source", F.lit("offset")), F.lit(1 << 30)) / float(1 << 30)
    last = F.col("before") + F.col("rank")
    copies = F.floor(last * F.col("rate") + F.col("offset")) - F.floor((last - 1) * F.col("rate") + F.col("offset"))
    return (numbered.join(placed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("band") == F.col("_band"))
                          & (F.col("slice") == F.col("_slice")))
            .withColumn("rate", rate).withColumn("offset", offset)
            .select("document", F.struct("size", "source_size", "target", copies.cast("int").alias("copies")).alias("mix")))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document's row as often as the mix takes it."""
    return (mix(documents, **settings).select("document", F.explode(F.array_repeat(F.lit(True), F.col("mix.copies"))))
            .select("document.*"))
