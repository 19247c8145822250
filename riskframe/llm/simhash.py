"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents link when their fingerprints differ in few bits. The
search embeds a fingerprint as the bit counts of its 2-bit segments. The Manhattan distance of
two such count vectors never exceeds the number of differing bits, so it prunes safely.

With at most ``d`` differing bits and the segments split into ``d // 2 + 1`` parts, some part
holds at most one differing bit, so its counts lie at Manhattan distance 0 or 1. Each part's
count vector is a cell of a grid, and the range join looks a fingerprint up in its own cell and
in the cells one step above. Pairs that meet are verified on the full fingerprints. Equal
fingerprints are collapsed first, so copies never pair up, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.storage import staged
from riskframe.llm.words import blocks

HASH_SEED = 42
ROWS_AT_ONCE = 1 << 14


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) word shingles, repeats included, as a signed 64-bit number.

    A bit is set if more than half of the shingle hashes have it. A text with fewer words than a
    shingle is hashed as one sequence; a text without words, or a null, has fingerprint 0.
    """
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for block in blocks((text or "").encode().lower()):
        words = tail + block.split()
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
        total += len(hashes)
        ones += _bit_counts(hashes)
        tail = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total:
        if not tail:
            return 0
        total, ones = 1, _bit_counts(np.array([xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)], np.uint64))
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), ROWS_AT_ONCE):
        octets = hashes[start:start + ROWS_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return ones


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _parts(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, segments) of each part of the 32 two-bit segments."""
    n = max_bits // 2 + 1
    edges = [32 * i // n for i in range(n + 1)]
    return [(2 * a, b - a) for a, b in zip(edges, edges[1:])]


def _cell(fp: Column, first_bit: int, segments: int) -> Column:
    """The part's bit counts, two bits for each segment. At most 31 segments keep it non-negative."""
    every_other = F.lit(sum(1 << 2 * s for s in range(segments)))
    shifted = F.shiftrightunsigned(fp, first_bit)
    return shifted.bitwiseAND(every_other) + F.shiftrightunsigned(shifted, 1).bitwiseAND(every_other)


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of the distinct values in column ``fp`` that differ in 1 to ``max_bits`` bits."""
    if not 2 <= max_bits <= 32:
        raise ValueError("max_bits must be between 2 and 32")
    parts = _parts(max_bits)
    home = fingerprints.select(F.col("fp").alias("a"), F.posexplode(F.array(
        *[_cell(F.col("fp"), *p) for p in parts])).alias("part", "cell"))
    steps = []
    for k, (first, segments) in enumerate(parts):
        cell = _cell(F.col("fp"), first, segments)
        above = [F.when(F.shiftrightunsigned(cell, 2 * s).bitwiseAND(F.lit(3)) < 2, cell + F.lit(1 << 2 * s))
                 for s in range(segments)]
        steps += [F.struct(F.lit(k).alias("part"), c.alias("cell")) for c in [cell, *above]]
    probes = (fingerprints.select(F.col("fp").alias("b"), F.explode(F.array(*steps)).alias("at"))
              .select("b", "at.part", "at.cell").where("cell is not null"))
    return (home.join(probes, ["part", "cell"])
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits), ``component_id`` and ``row_key``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing
    bits, itself included. Null and wordless texts have fingerprint 0 and link like any other.
    Null ids are passed over when the smallest id is taken. Repeated rows give repeated rows.
    ``row_key`` is a 64-bit hash of id and text. Other columns are ignored.
    """
    rows = staged(documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key"),
        fingerprint_column(F.col(text_column), shingle_words).alias("fp")), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("id").alias("smallest"))
    roots = connected_components(close_pairs(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "smallest", F.coalesce("root", "fp").alias("root"))
    classes = (rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
               .select("fp", "component_id"))
    return rows.join(classes, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id", "row_key")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Rows that share that id are told apart by ``row_key``; of fully repeated rows one stays.
    """
    found = staged(near_duplicates(documents, shingle_words, max_bits, id_column, text_column)
                   .select(F.col(id_column).alias("id"), "component_id", "row_key"), "near-duplicates")
    keepers = (found.where(F.col("id").eqNullSafe(F.col("component_id")))
               .groupBy("component_id").agg(F.min("row_key").alias("keeper")))
    repeated = found.groupBy("row_key").count().where("count > 1").select("row_key")
    dropped = (found.join(keepers, found.component_id.eqNullSafe(keepers.component_id))
               .where("row_key != keeper").select("row_key").distinct())
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    kept = documents.join(dropped, key == dropped.row_key, "left_anti")
    once = kept.join(repeated, key == repeated.row_key, "left_anti")
    return once.unionByName(kept.join(repeated, key == repeated.row_key, "left_semi")
                            .dropDuplicates([id_column, text_column]))
