"""Token counts of documents without a shuffle.

Two tiers of lookups replace most tokenizer calls: a broadcast table with the token counts of
frequent pieces of text, and each worker's own cache for the rest. Only pieces in neither table
reach the tokenizer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.pieces import PIECE, PieceEncoder, read_tokenizer, text_blocks, worker_encoder


def frequent_lengths(documents: DataFrame, tokenizer_json: str, text_column: str, entries: int,
                     sample_documents: int, seed: int = 42) -> dict[str, int]:
    """Token counts of the most frequent pieces in about ``sample_documents`` documents.

    It only warms the lookup: counts are the same with any table, an empty one included.
    """
    share = min(1.0, sample_documents / max(1, documents.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for block in text_blocks(text):
                    seen.update(PIECE.findall(block))
                if len(seen) > 20 * entries:
                    seen = Counter(dict(seen.most_common(10 * entries)))
        if not seen:
            return
        top = [p for p, _ in seen.most_common(entries)]
        encoder = PieceEncoder(tokenizer_json, counts=True)
        yield pd.DataFrame({"piece": top, "n": [encoder.encode(p) for p in top]})

    sample = (documents.select(F.col(text_column).alias("text")).where("text is not null")
              .sample(share, seed=seed).repartition(1))
    return {r.piece: r.n for r in sample.mapInPandas(count, "piece string, n int").collect()}


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None, token_limit: int = 512,
                 id_column: str = "doc_id", text_column: str = "text", frequent_entries: int = 50_000,
                 sample_documents: int = 2_000) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts are those of the tokenizer library for the whole text, without special tokens added;
    strings of special tokens inside a text count as those tokens. A null text counts as empty.
    Repeated rows give repeated rows; other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    tables = spark.sparkContext.broadcast((tokenizer_json, frequent_lengths(
        documents, tokenizer_json, text_column, frequent_entries, sample_documents)))

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(tables.value[0], True, tables.value[1])
        for texts in batches:
            yield pd.Series([sum(encoder.encode(block) for block in text_blocks(t)) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_column), F.lit(""))
    return (documents.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), lengths(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > token_limit))
