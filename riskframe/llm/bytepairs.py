"""Byte-level BPE in Spark expressions: texts to token ids and back, for vocabularies of ranked byte strings.

A text is split by a pattern, and each word is encoded on its own: a fold over its bytes merges
the neighbours whose joined bytes have the lowest rank, the leftmost first, until no joined pair
has a rank. The ranks are a literal in the plan, so encoding needs no shuffle and no join.

Inside expressions a byte string is text with one character (U+0000 to U+00FF) for each byte.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Contractions, letters, digits and other characters with a space before them, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
BUCKETS = 1 << 13
#: A fold copies the word at each merge; longer words are merged with a queue instead.
FOLDED_BYTES = 500


def read_ranks(path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """Ranks by byte string from a file of base64 strings and ranks. ``path``: the file, or the folder that holds
    ``name``; by default the folder named by the environment variable TOKENIZER_DIR."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _literal_map(table: dict[str, object], value_type: str) -> Column:
    """``table`` as a literal for :func:`_found`. Maps in Spark are searched from end to end, so
    entries are dealt into small maps by checksum."""
    buckets: list[dict] = [{} for _ in range(BUCKETS)]
    for key, value in table.items():
        buckets[zlib.crc32(key.encode()) % BUCKETS][key] = value
    return F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), f"array<map<string,{value_type}>>")


def _found(maps: Column, key: Column) -> Column:
    return maps[(F.crc32(key.cast("binary")) % BUCKETS).cast("int")][key]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, and written once into the plan."""
    return F.transform(F.array(value), body)[0]


def _folded(word: Column, ranks: Column) -> Column:
    """Token ids of one word of byte characters, by merging its best-ranked neighbours in turn."""

    def rank(piece: Column) -> Column:
        return _found(ranks, piece)

    def merged(state: Column, at: Column) -> Column:
        pieces, pairs, size = state["pieces"], state["pairs"], F.size(state["pieces"])
        pair = F.concat(F.get(pieces, at - 1), F.get(pieces, at))
        return _let(pair, lambda new: F.struct(
            F.concat(F.slice(pieces, 1, at - 1), F.array(new), F.slice(pieces, at + 2, size)).alias("pieces"),
            F.concat(F.slice(pairs, 1, F.greatest(at - 2, F.lit(0))),
                     F.when(at > 1, F.array(rank(F.concat(F.get(pieces, at - 2), new)))).otherwise(F.slice(pairs, 1, 0)),
                     F.when(at + 1 < size, F.array(rank(F.concat(new, F.get(pieces, at + 1))))).otherwise(F.slice(pairs, 1, 0)),
                     F.slice(pairs, at + 2, size)).alias("pairs")))

    def step(state: Column, _: Column) -> Column:
        best = F.array_min(state["pairs"])
        return F.when(best.isNull(), state).otherwise(
            _let(F.array_position(state["pairs"], best).cast("int"), lambda at: merged(state, at)))

    letters = F.split(word, "")
    pairs = F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: rank(F.substring(word, i, F.lit(2))))
    return F.aggregate(F.sequence(F.lit(2), F.length(word)), F.struct(letters.alias("pieces"), pairs.alias("pairs")),
                       step, lambda state: F.transform(state["pieces"], rank))


def merge_with_queue(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word, for words too long to be copied at each merge."""
    ends = list(range(1, len(word) + 1))  # end of the piece that starts at each byte
    before = list(range(-1, len(word) - 1))  # start of the piece before it
    queue = [(ranks[word[i:i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapify(queue)
    while queue:
        _, start, end = heappop(queue)
        middle = ends[start]
        if middle is None or middle >= end or ends[middle] != end:
            continue  # one of the two pieces has been merged since
        ends[start], ends[middle] = end, None
        if end < len(word):
            before[end] = start
        for a, b in ((before[start], end), (start, ends[end] if end < len(word) else None)):
            if a >= 0 and b is not None and word[a:b] in ranks:
                heappush(queue, (ranks[word[a:b]], a, b))
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start:ends[start]]])
        start = ends[start]
    return ids


@lru_cache(maxsize=None)
def _ranges(kind: str) -> str:
    """All characters of a Unicode class as ranges of a Java pattern."""
    points = [ord(c) for c in regex.findall(rf"\p{{{kind}}}", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))]
    starts = [p for p, q in zip(points, [-1, *points]) if p != q + 1]
    stops = [p for p, q in zip(points, [*points[1:], -1]) if q != p + 1]
    return "".join(rf"\x{{{a:x}}}-\x{{{b:x}}}" for a, b in zip(starts, stops))


def split_words(text: Column) -> Column:
    """The words of a text by :data:`SPLIT`. Java's Unicode tables may be older than those of tokenizer
    libraries, so texts with characters that Java does not know use written-out classes."""
    plain = "(?U)" + SPLIT.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}")
    exact = "(?U)" + SPLIT.replace("{L}", _ranges("L")).replace("{N}", _ranges("N"))
    return (F.when(text.rlike(r"[\p{Cn}&&[^\x{0}-\x{36F}]]"), F.regexp_extract_all(text, F.lit(exact), F.lit(0)))
            .otherwise(F.regexp_extract_all(text, F.lit(plain), F.lit(0))))


def _byte_text(word: Column) -> Column:
    """One character for each byte of the UTF-8 form."""
    return F.when(F.octet_length(word) == F.length(word), word).otherwise(F.decode(word.cast("binary"), "ISO-8859-1"))


def word_ids(word: Column, ranks: Column) -> Column:
    """Token ids of one word: its own id if it is a token as a whole, else by merging."""
    return _let(_byte_text(word), lambda letters: _let(_found(ranks, letters), lambda whole: F.when(
        whole.isNotNull(), F.array(whole)).otherwise(_folded(letters, ranks))))


def frequent_words(documents: DataFrame, text_column: str, ranks: Column, entries: int, sample_documents: int,
                   seed: int = 42) -> pa.Table:
    """The most frequent words in about ``sample_documents`` documents (column ``word``) with their ``ids``.

    It only spares work: ids are the same with any table, an empty one included."""
    share = min(1.0, sample_documents / max(1, documents.count()))
    words = (documents.select(F.col(text_column).alias("text")).sample(share, seed=seed)
             .select(F.explode(split_words(F.col("text"))).alias("word")).where(F.length("word") < 50)
             .groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(entries))
    spread = words.repartition(documents.sparkSession.sparkContext.defaultParallelism, "word")
    return spread.select("word", _let(ranks, lambda r: word_ids(F.col("word"), r)).alias("ids")).toArrow().combine_chunks()


def _lists(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Join the slices of ``values`` with these starts and sizes; list i holds slices ends[i] to ends[i + 1]."""
    stops = np.concatenate([[0], np.cumsum(sizes)])
    joined = values[np.arange(stops[-1]) + np.repeat(starts - stops[:-1], sizes)]
    return pa.ListArray.from_arrays(stops[ends].astype(np.int32), joined)


def _list_ends(lists: pa.ListArray) -> np.ndarray:
    return lists.offsets.to_numpy() - lists.offsets[0].as_py()


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, as the arrays made for one are several times its size."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _look_up(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the words of each text, by the ids of known words, with -1, -2, ... in
    place of the first, second, ... distinct unknown word, and by the unknown words."""
    ranks, table = shared.value
    known_words, known_ids = (table[c].combine_chunks() for c in ("word", "ids"))
    for batch in _parts(batches):
        *kept, texts = batch.columns
        ends, words = _list_ends(texts), texts.flatten()
        at = pc.fill_null(pc.index_in(words, value_set=known_words), -1).to_numpy().astype(np.int64)
        holes = np.flatnonzero(at < 0)
        unknown = words.take(pa.array(holes)).dictionary_encode()
        distinct, code = unknown.dictionary, unknown.indices.to_numpy().astype(np.int64)
        is_long = pc.greater(pc.binary_length(distinct), FOLDED_BYTES).to_numpy(zero_copy_only=False)
        long = [merge_with_queue(distinct[n].as_py().encode(), ranks) for n in np.flatnonzero(is_long).tolist()]
        lists = [known_ids, pa.array(long, known_ids.type)]
        sizes = np.concatenate([pc.list_value_length(ids).to_numpy(zero_copy_only=False) for ids in lists]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        at[holes] = np.where(is_long, len(known_ids) + np.cumsum(is_long) - 1, -1)[code]
        short = at[holes] < 0
        row = np.searchsorted(ends, holes[short], "right") - 1
        asked, which = np.unique(row * len(distinct) + code[short], return_inverse=True)
        first = np.searchsorted(asked, np.arange(len(ends)) * len(distinct))  # of each text's unknown words
        values = np.concatenate([*(ids.flatten().to_numpy() for ids in lists), first[row] - which - 1]).astype(np.int32)
        word_starts, word_sizes = starts[at] if len(starts) else np.zeros(len(at), np.int64), np.ones(len(at), np.int64)
        word_sizes[at >= 0] = sizes[at[at >= 0]]
        word_starts[at < 0] = len(values) - len(which) + np.arange(len(which))
        missing = pa.ListArray.from_arrays(first.astype(np.int32), distinct.take(pa.array(asked % max(1, len(distinct)))))
        yield pa.RecordBatch.from_arrays([*kept, _lists(values, word_starts, word_sizes, ends), missing],
                                         [*batch.schema.names[:-1], "_known", "_missing"])


def _fill_in(batches: Iterator[pa.RecordBatch], ids_column: str) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns, ids with holes and the ids for these, by whole lists of ids."""
    for batch in _parts(batches):
        *kept, known, encoded = batch.columns
        ends, ids, words = _list_ends(known), known.flatten().to_numpy(), encoded.flatten()
        holes = np.flatnonzero(ids < 0)
        word = _list_ends(encoded)[np.searchsorted(ends, holes, "right") - 1] - 1 - ids[holes]
        lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        starts, sizes = np.arange(len(ids)), np.ones(len(ids), np.int64)
        starts[holes], sizes[holes] = len(ids) + (np.cumsum(lengths) - lengths)[word], lengths[word]
        whole = _lists(np.concatenate([ids, words.flatten().to_numpy()]).astype(np.int32), starts, sizes, ends)
        yield pa.RecordBatch.from_arrays([*kept, whole], [*batch.schema.names[:-2], ids_column])


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], text_column: str = "text", ids_column: str = "ids",
                 frequent_entries: int = 300_000, sample_documents: int = 40_000) -> DataFrame:
    """``documents`` with the token ids of each text, as the tokenizer library for such ranks gives them.

    Frequent words are looked up in a table of fixed size that was encoded beforehand; the other
    distinct words of a document are encoded in place. Special tokens have no meaning here: their
    strings are ordinary text. Null and empty texts have no ids. Repeated rows and further columns
    stay; a column called ``ids_column`` is replaced, even the text itself.
    """
    rank_map = _literal_map({token.decode("latin-1"): n for token, n in ranks.items()}, "int")
    shared = documents.sparkSession.sparkContext.broadcast(
        (ranks, frequent_words(documents, text_column, rank_map, frequent_entries, sample_documents)))
    columns = [c for c in documents.columns if c != ids_column]
    fields = [documents.schema[c] for c in columns]
    found = StructType([*fields, StructField("_known", ArrayType(IntegerType())), StructField("_missing", ArrayType(StringType()))])
    encoded = _let(rank_map, lambda r: F.transform("_missing", lambda word: word_ids(word, r)))
    return (documents.select(*columns, split_words(F.coalesce(F.col(text_column), F.lit(""))).alias("_words"))
            .mapInArrow(partial(_look_up, shared=shared), found).select(*columns, "_known", encoded.alias("_encoded"))
            .mapInArrow(partial(_fill_in, ids_column=ids_column), StructType([*fields, StructField(ids_column, ArrayType(IntegerType()))])))


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for, joined; null for null. An id without a rank is an error."""
    tokens = {n: base64.b64encode(token).decode() for token, n in ranks.items()}
    pieces = F.from_json(F.lit(json.dumps([tokens.get(n) for n in range(max(tokens) + 1)])), "array<binary>")
    return F.array_join(F.transform(ids, lambda n: pieces[n].cast("string")), "").cast("binary")
