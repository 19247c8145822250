"""Exact duplicates by sorting the documents' content.

Documents are range-partitioned and sorted by their normalised text, so equal ones become
neighbours; whole texts are compared. Splitters are sampled from a short key (the first
characters and a 64-bit hash), so the sample stays small however long texts are, and texts that
begin alike still spread out.

A text with very many copies would fill one partition. Such texts are found first by counting
hashes, and their copies are dealt to numbered pieces. Each piece is reduced by itself, and the few
results of a text's pieces are put together by its SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.storage import staged

KEY_CHARS = 16
HOT_SHARE = 1000
HOT_ROWS = 500


def normalised(text: Column) -> Column:
    """The text without its ASCII white space (space and 0x09 to 0x0D); null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without white space. Of equal texts the row with the
    most characters in its original text stays, then the one with the smallest id, null last. Of
    repeated rows with that id and length one stays. Null and empty texts form one group. Other
    columns are ignored.
    """
    text = normalised(F.col(text_column))
    hashes = documents.select(F.xxhash64(text).alias("h"))
    at_least = max(HOT_ROWS, documents.count() // HOT_SHARE)
    # No more than HOT_SHARE texts can be this frequent, which bounds the broadcast.
    hot = (hashes.groupBy("h").agg(F.count("*").alias("copies")).where(F.col("copies") > at_least)
           .select("h", F.ceil(F.col("copies") / at_least).alias("pieces")))
    rows = (documents.select(F.col(id_column).alias("id"), text.alias("t"),
                             F.char_length(F.coalesce(F.col(text_column), F.lit(""))).alias("chars"))
            .withColumn("h", F.xxhash64("t"))
            .join(F.broadcast(hot), "h", "left")
            .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("id"), "pieces"), F.lit(0)))
            .withColumn("start", F.substring("t", 1, KEY_CHARS)))
    place = ["start", "h", "piece"]
    equal = Window.partitionBy(*place, "t")
    best_first = equal.orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    found = (rows.repartitionByRange(*place)
             .withColumn("n", F.row_number().over(best_first))
             .withColumn("best", F.first(F.struct("chars", "id")).over(best_first))
             .withColumn("size", F.count("*").over(equal))
             .select("id", "n", "best", "size", F.col("pieces").isNotNull().alias("split"), F.sha2("t", 256).alias("sha")))
    found = staged(found, "exact-duplicates")
    # One row for each piece comes first, and its numbers stand for all of the piece.
    whole = (found.where("split and n = 1").groupBy("sha").agg(
        F.min_by("best", F.struct(-F.col("best.chars"), F.col("best.id").isNull(), F.col("best.id"))).alias("all_best"),
        F.sum("size").alias("all_size")))
    keep = F.when(F.col("all_best").isNotNull(), F.col("all_best.id")).otherwise(F.col("best.id"))
    return (found.join(F.broadcast(whole), "sha", "left")
            .select(F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("all_size", "size").alias("group_size"),
                    ((F.col("n") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"), F.col("sha").alias("text_sha256")))
