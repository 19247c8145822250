"""Boilerplate lines found by their log template.

Lines are parsed like log messages, by a tree of fixed depth: first by their number of tokens,
then by their leading tokens; every token with a digit counts as one wildcard. In a leaf, a token
that few lines share at its place is a variable field and becomes a wildcard too. What is left is
the line's template. A template that recurs in many documents is boilerplate, and its lines go.
A long line is hardly repeated by chance, so it goes as soon as two different texts share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import staged

# Tried only where a token starts and never backtracks, so its time is linear in long tokens too.
WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _masked(text: Column) -> Column:
    return F.regexp_replace(text, WITH_DIGIT, "*")


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def drop_recurring_lines(documents: DataFrame, min_documents: int = 10, leading_tokens: int = 3,
                         min_constant: float = 0.5, long_tokens: int = 50, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_lines``, ``n_dropped`` and the ``text`` that is left.

    A line is dropped, in every document, if its template occurs in at least ``min_documents``
    different texts, however many there are. Wildcards tell nothing: at least one token must be
    constant, and at least ``min_constant`` of those that are not wildcards, so that rows of numbers
    and short prose lines with a common start don't count as one template. A line of more than
    ``long_tokens`` tokens is also dropped if two different texts have it, digits included. Copies of
    one text are no evidence. Tokens are what single spaces separate. Blank lines always stay.
    Repeated rows are treated alike. A null text stays null and has no lines. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    line = F.col("line")
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    lines = (rows.select("text_key", F.posexplode(F.split("text", "\n")).alias("at", "raw"))
             .select("text_key", "at", _trimmed(F.col("raw")).alias("raw")).where("raw != ''")
             .select("text_key", "at", "raw", _masked(F.col("raw")).alias("line"))
             .withColumn("leaf", F.xxhash64(spaces, F.substring_index(line, " ", leading_tokens)))
             .withColumn("long_key", F.when(spaces >= long_tokens, F.xxhash64("raw")))
             .withColumn("line_key", F.xxhash64("line")))
    places = staged(lines.select("text_key", "at", "leaf", "line_key", "long_key").distinct(), "lines")
    # Lines are counted before any join, so a very common one is a single row there.
    counts = places.select("text_key", "leaf", "line_key").distinct().groupBy("leaf", "line_key").agg(F.count("*").alias("n"))
    leaves = counts.groupBy("leaf").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("leaf")
    variants = staged(lines.groupBy("line_key").agg(F.first("line").alias("line")).join(
        counts.join(leaves, "leaf", "left_semi"), "line_key"), "line-variants")
    fields = variants.select("leaf", "line_key", "n", F.posexplode(F.split("line", " ")).alias("place", "token"))
    common = (fields.groupBy("leaf", "place", "token").agg(F.sum("n").alias("support"))
              .where(F.col("support") >= min_documents).withColumn("constant", F.xxhash64("place", "token")).drop("support"))
    is_word = F.col("token") != "*"
    templates = (fields.join(common, ["leaf", "place", "token"], "left").groupBy("leaf", "line_key").agg(
        F.count_if(is_word).alias("words"), F.count_if(is_word & F.col("constant").isNotNull()).alias("constants"),
        F.bit_xor("constant").alias("fields"))
        .where((F.col("constants") > 0) & (F.col("constants") >= F.col("words") * min_constant))
        .select("line_key", F.xxhash64("leaf", "fields").alias("template")))
    found = staged(places.join(templates, "line_key").select("text_key", "at", "template"), "line-templates")
    recurring = (found.select("template", "text_key").distinct().groupBy("template").count()
                 .where(F.col("count") >= min_documents).select("template"))
    long_places = places.where("long_key is not null")
    shared = long_places.groupBy("long_key").agg(F.min("text_key").alias("one"), F.max("text_key").alias("other")).where("one < other")
    dropped = (found.join(recurring, "template", "left_semi").select("text_key", "at")
               .union(long_places.join(shared, "long_key", "left_semi").select("text_key", "at"))
               .groupBy("text_key").agg(F.sort_array(F.collect_set("at")).alias("gone")))
    all_lines, gone = F.split("text", "\n"), F.col("gone")
    # What lies between two dropped lines is cut out as one slice.
    starts, stops = F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size(all_lines)))
    left = F.transform(F.array(all_lines), lambda whole: F.flatten(F.zip_with(
        starts, stops, lambda a, b: F.slice(whole, a + 2, b - a - 1))))[0]
    return (rows.join(dropped, "text_key", "left").select(
        F.col("id").alias(id_column), F.coalesce(F.size(all_lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"),
        F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")))
