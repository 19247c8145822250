"""From raw documents to token files for training, in five stages.

Each stage takes the documents that its predecessor kept and returns documents with the same
columns; the last one writes token files and returns what they hold. ``run`` writes every stage's
result as Parquet and rereads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontaminate, mixing, simhash, tokenfiles, toxicity
from riskframe.llm.jobs import TOXIC_FROM, table
from riskframe.llm.storage import staged


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled documents finds toxic."""
    model = toxicity.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model, spark) < TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents with nothing else in them go."""
    return decontaminate.remove_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), window=10, length_column="n_chars")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to binary files and return each document as read back."""
    return tokenfiles.token_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
