"""Structured Streaming jobs over arriving claim records and inbound claim lines.

Every job writes through ``foreachBatch`` into an append-only changelog: epoch ``n`` writes
``log/epoch=n`` (a replayed epoch overwrites its own folder, so a restart from the checkpoint
neither loses nor double-counts). The current result is a view over the changelog.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import temporal
from riskframe.session import scratch_path
from riskframe.sources.tables import read_table


# Bumped whenever a changelog layout changes, so a restarted job never reads an older layout.
LOG_FORMAT = 1


def stream_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    key = hashlib.sha1(f"{LOG_FORMAT}|{os.path.abspath(data_dir)}".encode()).hexdigest()[:16]
    return scratch_path(spark, "streams", job, key)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = 1) -> DataFrame:
    """A table folder's ``{name}.parquet`` files read as a stream with the table's own schema."""
    schema = read_table(spark, data_dir, name).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir))


def run_to_end(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def changelog_sink(log_dir: str):
    def sink(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{log_dir}/epoch={epoch}")
    return sink


def read_log(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """All logged epochs; an empty table only if no epoch has been logged yet."""
    try:
        return spark.read.option("basePath", log_dir).parquet(f"{log_dir}/epoch=*").drop("epoch")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_by_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest epoch per key."""
    vals = [c for c in log.columns if c not in keys and c != "_epoch"]
    best = log.groupBy(*keys).agg(F.max(F.struct("_epoch", *vals)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{v}").alias(v) for v in vals])


# ---- current record per claim -------------------------------------------------------------

def _summary(rows: DataFrame, cols: list[str]) -> DataFrame:
    record = F.struct(*[F.col(c) for c in cols])
    return rows.groupBy("claim_id").agg(
        F.max(F.struct(F.col("claim_version").alias("v"), record.alias("r"))).alias("_hi"),
        F.min(F.struct((-F.col("claim_version")).alias("v"), record.alias("r"))).alias("_lo"))


def merge_summaries(log: DataFrame) -> DataFrame:
    """Top-version summaries merge by max / min, so any arrival order gives the same result."""
    return log.groupBy("claim_id").agg(F.max("_hi").alias("_hi"), F.min("_lo").alias("_lo"))


def current_from_summary(summary: DataFrame, cols: list[str]) -> DataFrame:
    return summary.where(F.col("_hi.r") == F.col("_lo.r")).select(*[F.col(f"_hi.r.{c}").alias(c) for c in cols])


def stream_current_claims(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Maintain the current record per claim while claim records arrive.

    Spark's streaming aggregation keeps, per claim_id, the largest and smallest record of the
    top version in its state store; each epoch logs the claims it changed.
    """
    folder = folder or stream_folder(spark, "current_claims", data_dir)
    stream = table_stream(spark, data_dir, "claims")
    cols = stream.columns
    run_to_end(_summary(stream, cols), changelog_sink(f"{folder}/log"), f"{folder}/checkpoint")
    schema = _summary(read_table(spark, data_dir, "claims"), cols).schema.add("_epoch", "long")
    log = read_log(spark, f"{folder}/log", schema)
    return current_from_summary(merge_summaries(log.drop("_epoch")), cols)


# ---- daily provider counts ----------------------------------------------------------------

def stream_provider_daily_counts(spark: SparkSession, data_dir: str, folder: str | None = None,
                                 max_delay_days: int = 30) -> DataFrame:
    """Daily claim counts and billed totals per provider, with late filings counted apart.

    A record counts when provider, claim date and filing date are present and it was filed at
    most ``max_delay_days`` after the claim date; other records of a known provider are late.
    Exact repeated records count once; each delivered version counts on its own.
    """
    folder = folder or stream_folder(spark, "provider_daily_counts", data_dir)
    stream = table_stream(spark, data_dir, "claims").dropDuplicates()
    on_time = (F.col("claim_date").isNotNull() & F.col("submission_date").isNotNull()
               & (F.col("submission_date") <= F.col("claim_date") + F.expr(f"INTERVAL {max_delay_days} DAYS")))
    keyed = (stream.where(F.col("provider_id").isNotNull())
             .withColumn("_ok", on_time)
             .withColumn("claim_day", F.when(F.col("_ok"), F.to_date("claim_date"))))
    agg = keyed.groupBy("provider_id", "claim_day").agg(
        F.count_if(F.col("_ok")).alias("claims"),
        F.sum(F.when(F.col("_ok"), F.col("claim_amount"))).alias("amount"),
        F.count_if(~F.col("_ok")).alias("late_rows"))
    run_to_end(agg, changelog_sink(f"{folder}/log"), f"{folder}/checkpoint")
    schema = "provider_id string, claim_day date, claims bigint, amount double, late_rows bigint, _epoch long"
    cur = latest_by_key(read_log(spark, f"{folder}/log", schema), ["provider_id", "claim_day"])
    late = cur.groupBy("provider_id").agg(F.sum("late_rows").alias("_late"))
    days = cur.where(F.col("claim_day").isNotNull())
    return days.join(late, "provider_id", "left").select(
        "provider_id", "claim_day", "claims", "amount", F.coalesce("_late", F.lit(0)).cast("bigint").alias("late_rows"))


# ---- provider rolling counts kept up to date ------------------------------------------------

def stream_provider_rolling_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Provider trailing-window counts of the current claims, refreshed as records arrive.

    Each epoch merges its records into the current-claims changelog, then recomputes the
    windows of every provider it touched (the providers of its records and the previous
    providers of the claims it changed) and logs them with the set of touched providers.
    """
    folder = folder or stream_folder(spark, "provider_rolling_counts", data_dir)
    cols = read_table(spark, data_dir, "claims").columns
    summary_schema = _summary(read_table(spark, data_dir, "claims"), cols).schema.add("_epoch", "long")
    names = [f"prov_claims_{w}d" for w in temporal.ROLLING_WINDOWS]

    def sink(batch: DataFrame, epoch: int) -> None:
        before = read_log(spark, f"{folder}/current", summary_schema).where(F.col("_epoch") < epoch)
        part = _summary(batch, cols)
        part.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{folder}/current/epoch={epoch}")
        changed = part.select("claim_id")
        prior = current_from_summary(merge_summaries(before.drop("_epoch")), cols).join(changed, "claim_id", "inner")
        touched = (batch.select("provider_id").unionByName(prior.select("provider_id"))
                   .where(F.col("provider_id").isNotNull()).distinct())
        touched.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{folder}/touched/epoch={epoch}")
        now = read_log(spark, f"{folder}/current", summary_schema).where(F.col("_epoch") <= epoch)
        cur = current_from_summary(merge_summaries(now.drop("_epoch")), cols)
        rows = cur.join(touched, "provider_id", "inner").select("claim_id", "provider_id", "claim_date")
        roll = temporal.add_provider_rolling_counts(rows).select("provider_id", "claim_id", *names, "prov_velocity_ratio")
        roll.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{folder}/rolling/epoch={epoch}")

    run_to_end(table_stream(spark, data_dir, "claims"), sink, f"{folder}/checkpoint", mode="append")
    cur = current_from_summary(merge_summaries(read_log(spark, f"{folder}/current", summary_schema).drop("_epoch")), cols)
    touched = read_log(spark, f"{folder}/touched", "provider_id string, _epoch long")
    last = touched.groupBy("provider_id").agg(F.max("_epoch").alias("_epoch"))
    roll_schema = "provider_id string, claim_id string, " + ", ".join(f"{n} bigint" for n in names) + \
                  ", prov_velocity_ratio double, _epoch long"
    roll = read_log(spark, f"{folder}/rolling", roll_schema).join(last, ["provider_id", "_epoch"], "inner")
    j = cur.select("claim_id").join(roll.drop("provider_id", "_epoch"), "claim_id", "left")
    return j.select("claim_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names],
                    F.coalesce("prov_velocity_ratio", F.lit(0.0)).alias("prov_velocity_ratio"))


# ---- continuous scoring of inbound lines ----------------------------------------------------

def stream_score_claims(spark: SparkSession, data_dir: str, folder: str | None = None,
                        model_dir: str | None = None, model_name: str = "stack") -> DataFrame:
    """Score inbound claim lines as files land, with saved models.

    Lines already scored in an earlier epoch are skipped, so a re-sent line is scored once.
    """
    from riskframe.plans.scoring import OUTPUT_COLUMNS, line_vectors, predict
    from riskframe.plans.training import FULL_SETTINGS, Bundle, ensure_bundle
    from riskframe.sources import intake

    folder = folder or stream_folder(spark, "score_claims", data_dir)
    bundle = Bundle(spark, model_dir or ensure_bundle(spark, data_dir, FULL_SETTINGS))
    out_schema = ("batch_id bigint, line_no bigint, claim_id string, fraud_probability double, "
                  "fraud_prediction int, risk_category string, _epoch long")

    def sink(batch: DataFrame, epoch: int) -> None:
        done = read_log(spark, f"{folder}/log", out_schema).where(F.col("_epoch") < epoch).select("batch_id", "line_no")
        fresh = intake.ingest(batch).join(done, ["batch_id", "line_no"], "left_anti")
        predict(line_vectors(fresh, bundle), bundle, model_name).withColumn(
            "_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{folder}/log/epoch={epoch}")

    run_to_end(table_stream(spark, data_dir, "claim_intake"), sink, f"{folder}/checkpoint", mode="append")
    log = read_log(spark, f"{folder}/log", out_schema)
    return latest_by_key(log, ["batch_id", "line_no"]).select(*OUTPUT_COLUMNS)


# Reference SQL (DuckDB) of the final daily-count view over the whole claims table.
STREAM_PROVIDER_DAILY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM claims WHERE provider_id IS NOT NULL),
k AS (SELECT *, coalesce(claim_date IS NOT NULL AND submission_date IS NOT NULL
                         AND submission_date <= claim_date + INTERVAL 30 DAY, false) AS ok FROM d),
days AS (SELECT provider_id, CAST(claim_date AS DATE) AS claim_day, count(*) AS claims, sum(claim_amount) AS amount
         FROM k WHERE ok GROUP BY ALL),
late AS (SELECT provider_id, count(*) AS late_rows FROM k WHERE NOT ok GROUP BY ALL)
SELECT provider_id, claim_day, claims, amount, CAST(coalesce(late_rows, 0) AS BIGINT) AS late_rows
FROM days LEFT JOIN late USING (provider_id)"""
