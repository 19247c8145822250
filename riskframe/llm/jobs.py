"""Corpus jobs: each takes a session and a data folder and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (bytepairs, decontaminate, exactdedup, linededup, mixing, periodicruns, simhash, tokencounts,
                           tokenfiles, toxicity, urlfilter, warc, whitening)
from riskframe.llm.storage import fresh_folder

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
TOXIC_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs in ten or more of them, or long lines in two."""
    return linededup.drop_recurring_lines(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1, 2, and so on."""
    return mixing.mix(table(spark, data_dir, "documents")).select(
        "document.doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by SimHash of three-word shingles."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3).drop("row_key")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return tokencounts.count_tokens(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its path template."""
    return urlfilter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model that never sees the labels of a held-out quarter."""
    documents = table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxicity.train(documents, table(spark, data_dir, "labels").where(~held_out))
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             toxicity.toxicity_score(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and report each capture."""
    folder = fresh_folder(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    page = lambda column: F.try_element_at(F.split(column, ":"), F.lit(3)).try_cast("long")
    size = F.regexp_extract("metadata.headers", r"payload-bytes: (\d+)", 1).cast("long")
    return warc.captures(warc.read_records(spark, folder)).select(
        page(F.col("capture_id")).alias("page_id"), size.alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.kind").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with the same text, white space aside."""
    return exactdedup.exact_duplicates(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark, in windows of ten words."""
    found = decontaminate.find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    return found.select("document.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each one as read back."""
    return tokenfiles.token_documents(table(spark, data_dir, "documents")).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with a multilingual byte-level vocabulary, decode the ids, and report digests of both."""
    ranks = bytepairs.read_ranks()
    documents = table(spark, data_dir, "documents").select("doc_id", F.col("text").alias("ids"))
    encoded = bytepairs.encode_texts(documents, ranks, text_column="ids", ids_column="ids")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(bytepairs.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components, each scaled to unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def run_report(documents: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the one with most periods, and digests of
    all runs and of the text with one period of each left."""
    found = documents.select("doc_id", periodicruns.find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodicruns.with_strongest_run(found).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
