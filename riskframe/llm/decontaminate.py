"""Benchmark passages in training documents.

Each task builds an FM-index over its shard of documents and searches it for all test phrases at
once. A test phrase is a window of consecutive words of a benchmark item. Every occurrence is
located, and overlapping ones merge into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.llm.fmindex import FMIndex
from riskframe.llm.words import blocks

#: Bytes that are no part of a word become spaces, A-Z become a-z.
FOLD = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
             for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD_WORDS = 1 << 19
BLOCK_BYTES = 4 << 20
SPANS = "array<struct<first: long, stop: long>>"
HITS = f"n_words long, items array<string>, spans {SPANS}, clean_text string"


class Phrases:
    """The distinct windows of some benchmark items, as rows of word numbers from 1."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        self.items = sorted({i for i, _ in items})
        place = {i: n for n, i in enumerate(self.items)}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.encode().translate(FOLD).split()]
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[k:k + window]), set()).add(place[item])
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for n, p in enumerate(owners):
            self.rows[n, window - len(p):] = p
        self.owner_counts = np.array([len(o) for o in owners.values()], np.int64)
        self.owner_starts = np.concatenate([[0], np.cumsum(self.owner_counts)])
        self.owners = np.array([i for o in owners.values() for i in sorted(o)], np.int64)

    def number(self, text: str) -> np.ndarray:
        parts = [np.fromiter(map(self.numbers.get, words, iter(lambda: 0, 1)), np.int32, len(words))
                 for words in (b.split() for b in blocks(text.encode().translate(FOLD)))]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] entries, and so on."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())


def search_shard(numbered: list[np.ndarray], phrases: Phrases) -> list[tuple[list[str], list[tuple[int, int]]]]:
    """For each document its items with occurring windows and its merged spans (first word, end)."""
    none = [([], []) for _ in numbered]
    sizes = np.array([len(d) for d in numbered], np.int64)
    text = np.concatenate([*(x for d in numbered for x in (d, [0])), [0]]).astype(np.int32)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    kept = np.flatnonzero((text != 0) | np.concatenate([[True], text[:-1] != 0]))  # runs of walls shrink to one
    if not len(phrases.rows) or not text.any():
        return none
    index = FMIndex(np.append(text[kept], 0), len(phrases.numbers))
    low, high = index.search(phrases.rows, phrases.lengths)
    counts = np.maximum(high - low, 0)
    if not counts.any():
        return none
    phrase = np.repeat(np.arange(len(counts)), counts)
    at = kept[index.locate(_ranges(low, counts))]
    depth = np.bincount(at, minlength=len(text) + 1) * 0
    np.add.at(depth, at, 1)
    np.add.at(depth, at + phrases.lengths[phrase], -1)
    hit = np.concatenate([[0], np.cumsum(depth) > 0]).astype(np.int8)
    first, stop = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    document = np.searchsorted(starts, first, "right") - 1
    for d, a, b in zip(document, first, stop):
        none[d][1].append((int(a - starts[d]), int(b - starts[d])))
    owned = phrases.owner_counts[phrase]
    pairs = np.unique(np.repeat(np.searchsorted(starts, at, "right") - 1, owned) * len(phrases.items)
                      + phrases.owners[_ranges(phrases.owner_starts[phrase], owned)])
    for pair in pairs:
        none[pair // len(phrases.items)][0].append(phrases.items[pair % len(phrases.items)])
    return none


def text_outside(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the spans of words (first, end) and what lies between their words."""
    left, start, wanted = [], 0, iter(spans)
    first, stop = next(wanted, (-1, -1))
    for n, word in enumerate(WORD.finditer(text) if spans else ()):
        if n == first:
            left.append(text[start:word.start()])
        if n == stop - 1:
            start = word.end()
            first, stop = next(wanted, (-1, -1))
            if first < 0:
                break
    return "".join([*left, text[start:]])


def _hits(text: Column, phrases) -> Column:
    @F.pandas_udf(HITS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows: list = [None] * len(texts)
            shard: dict[str, np.ndarray] = {}  # copies in a shard are searched once
            places: list[tuple[int, str]] = []
            words = 0
            for n, t in enumerate(texts):
                if t not in shard:
                    shard[t] = phrases.value.number(t)
                    words += len(shard[t])
                places.append((n, t))
                if words >= SHARD_WORDS or n == len(texts) - 1:
                    found = dict(zip(shard, search_shard(list(shard.values()), phrases.value)))
                    for m, u in places:
                        rows[m] = (len(shard[u]), *found[u], text_outside(u, found[u][1]) if found[u][1] else None)
                    shard, places, words = {}, [], 0
            yield pd.DataFrame({
                "n_words": [r[0] for r in rows], "items": [r[1] for r in rows],
                "spans": [[{"first": a, "stop": b} for a, b in r[2]] for r in rows],
                "clean_text": pd.Series([r[3] for r in rows], dtype=object)})

    return search(text)


@F.pandas_udf(StringType())
def _outside(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([text_outside(t, [(x["first"], x["stop"]) for x in s]) for t, s in zip(texts, spans)], dtype=object)


def _merged(spans: Column) -> Column:
    """Overlapping spans of one document from several searches as one list without overlaps."""
    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return (F.when(last["stop"] >= span["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def benchmark_blocks(benchmark: DataFrame, item_column: str, text_column: str, window: int) -> list:
    """Broadcast phrases of the benchmark, in blocks of about ``BLOCK_BYTES`` of text each."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    return [spark.sparkContext.broadcast(Phrases(
        [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()], window))
        for k in range(n)]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                            text_column: str = "text", item_column: str = "item_id",
                            item_text_column: str = "text") -> DataFrame:
    """All documents with what they share with the benchmark.

    Returns two structs: ``document`` has the row's own columns, whatever their names. ``found``
    has ``n_words``; ``n_hit``, the words inside any occurrence of a window; ``items``, the sorted
    distinct ids (as text) of items with an occurring window; and ``clean_text``, the text without
    the hit words and what lies between them.

    An item with fewer words than a window is one window. Null or wordless texts have no words and
    no hits; items with a null id or text are passed over. A benchmark of more than a few MB is
    searched block by block, so tasks hold one bounded index and one bounded set of phrases each.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    searched = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), text.alias("text"))
    phrases = benchmark_blocks(benchmark, item_column, item_text_column, window)
    for n, block in enumerate(phrases):
        searched = searched.withColumn(f"hits{n}", _hits(F.col("text"), block))
    hits = [F.col(f"hits{n}") for n in range(len(phrases))]
    if len(hits) == 1:
        spans, clean = hits[0]["spans"], hits[0]["clean_text"]
    else:
        spans, clean = _merged(F.flatten(F.array(*[h["spans"] for h in hits]))), _outside("text", "spans")
    return (searched.withColumns({"spans": spans, "items": F.array_sort(F.array_distinct(F.flatten(F.array(*[h["items"] for h in hits]))))})
            .select("document", F.struct(
                F.col("hits0.n_words").alias("n_words"),
                F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["stop"] - s["first"]).alias("n_hit"),
                "items", F.when(F.size("spans") > 0, clean).otherwise(F.col("document")[text_column])
                .alias("clean_text")).alias("found")))


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text",
                              length_column: str | None = None) -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    Hit words go with what lies between them, and ``length_column``, if given, gets the new number
    of characters. A document with no other words goes as a whole; all others stay.
    """
    found = find_benchmark_passages(documents, benchmark, window, text_column)
    hit, clean = F.col("found.n_hit") > 0, F.col("found.clean_text")
    new = {text_column: clean, length_column: F.char_length(clean)}
    old = {c: F.col("document")[c] for c in documents.columns}
    return (found.where((F.col("found.n_hit") == 0) | (F.col("found.n_hit") < F.col("found.n_words")))
            .select(*[(F.when(hit, new[c].cast(documents.schema[c].dataType)).otherwise(o) if c in new else o).alias(c)
                      for c, o in old.items()]))
