"""Reading the input tables and reducing the claim history to current records."""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of the adjudicated claim history, in stored order.
CLAIM_COLUMNS = [
    "claim_id", "claim_version", "batch_id", "provider_id", "patient_id",
    "claim_date", "service_date", "submission_date",
    "claim_amount", "approved_amount", "deductible", "copay", "coinsurance",
    "diagnosis_code", "procedure_code", "specialty", "state", "claim_type", "place_of_service",
    "service_days", "num_procedures", "patient_age", "referring_provider", "is_fraud",
]
MONEY_COLUMNS = ["claim_amount", "approved_amount", "deductible", "copay", "coinsurance"]
COUNT_COLUMNS = ["service_days", "num_procedures", "patient_age"]
NUMERIC_COLUMNS = MONEY_COLUMNS + COUNT_COLUMNS
DATE_COLUMNS = ["claim_date", "service_date", "submission_date"]
CATEGORICAL_COLUMNS = ["provider_id", "patient_id", "diagnosis_code", "procedure_code",
                       "specialty", "state", "claim_type", "place_of_service"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``claims`` or ``model_scores``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims")


def _top_version_summary(history: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per claim_id with the largest and smallest full record among its top version.

    A single sort-based aggregation finds, per claim, the highest claim_version and whether the
    records at that version are all identical: the maximum and minimum record of the top version
    are equal exactly when they are. Exact repeats collapse for free.

    Rows are dealt by claim_id before they are aggregated. Most claims have one record, so combining
    them earlier would save nothing, but sort and shuffle two copies of every record.
    """
    cols = history.columns
    record = F.struct(*[F.col(c) for c in cols])
    dealt = history.repartition(partitions, "claim_id") if partitions else history.repartition("claim_id")
    return dealt.groupBy("claim_id").agg(
        F.max(F.struct(F.col("claim_version").alias("v"), record.alias("r"))).alias("_hi"),
        F.min(F.struct((-F.col("claim_version")).alias("v"), record.alias("r"))).alias("_lo"),
    )


def current_claims(history: DataFrame, partitions: int | None = None) -> DataFrame:
    """Reduce a claim history to one current record per claim_id.

    Per claim_id the rows with the highest claim_version are kept and exact repeats count once.
    If rows of that version still differ in any column the claim is left out (see
    :func:`conflicting_claims`). Columns and types are unchanged. ``partitions`` sets how many parts
    the claims are dealt to; without it the session's settings do.
    """
    cols = history.columns
    summary = _top_version_summary(history, partitions)
    return (summary
            .where(F.col("_hi.r") == F.col("_lo.r"))
            .select(*[F.col(f"_hi.r.{c}").alias(c) for c in cols]))


def conflicting_claims(history: DataFrame) -> DataFrame:
    """claim_ids left out of the current claims because their top-version records differ."""
    summary = _top_version_summary(history)
    return (summary
            .where(~(F.col("_hi.r") == F.col("_lo.r")))
            .select("claim_id", F.col("_hi.v").alias("claim_version")))


# Stored bytes of claim history that one task sorts: about 250 MB in memory, so that it need not spill.
BYTES_PER_PARTITION = 16 << 20


def _partitions_for(spark: SparkSession, path: str) -> int | None:
    """Number of parts for a large claim history; None where the session's own number is enough."""
    fs, p = _hadoop_fs(spark, path)
    wanted = math.ceil(fs.getContentSummary(p).getLength() / BYTES_PER_PARTITION)
    return wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


# Bumped whenever the current-claims rule changes, so older materialized copies are not reused.
CURRENT_FORMAT = 1


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _source_version(spark: SparkSession, path: str) -> str:
    """Size and latest modification time of a file or folder, identifying its content version."""
    fs, p = _hadoop_fs(spark, path)
    summary = fs.getContentSummary(p)
    newest = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        newest = max(newest, it.next().getModificationTime())
    return f"{summary.getLength()}:{summary.getFileCount()}:{newest}"


def current_claims_table(spark: SparkSession, data_dir: str) -> str:
    """Path of the written current-claims table of a data folder, writing it when absent.

    The table is keyed by the claims source's size and modification time, written to a unique
    temporary folder and moved into place with one rename, so readers never see a partial copy
    and a changed source gets a new table.
    """
    from riskframe.session import scratch_path
    src = table_path(data_dir, "claims")
    key = hashlib.sha1(f"{CURRENT_FORMAT}|{src}|{_source_version(spark, src)}".encode()).hexdigest()[:20]
    final = scratch_path(spark, "current_claims", key)
    fs, fp = _hadoop_fs(spark, final)
    if not fs.exists(fp):
        tmp = f"{final}.tmp-{uuid.uuid4().hex}"
        current_claims(read_claims(spark, data_dir), _partitions_for(spark, src)).write.parquet(tmp)
        _, tp = _hadoop_fs(spark, tmp)
        if not fs.rename(tp, fp) and not fs.exists(fp):
            raise RuntimeError(f"could not publish {final}")
    return final


def load_current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims of a data folder: the input of every claim-level job.

    Read from the written current-claims table, so the reduction runs once per version of the
    source and jobs scan only the columns they use.
    """
    return spark.read.parquet(current_claims_table(spark, data_dir))


def labelled(claims: DataFrame) -> DataFrame:
    """Claims with an adjudicated label."""
    return claims.where(F.col("is_fraud").isNotNull())


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged model scores with null scores dropped and repeated log rows once."""
    scores = read_table(spark, data_dir, "model_scores")
    return scores.where(F.col("score").isNotNull()).dropDuplicates(["claim_id", "model_name"])


def claim_labels(history: DataFrame) -> DataFrame:
    """One label per claim_id: 1 if any record says fraud, else 0 if any says legitimate."""
    return (history.where(F.col("is_fraud").isNotNull())
            .groupBy("claim_id").agg(F.max("is_fraud").cast("int").alias("is_fraud")))


def scored_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores of claims whose label is known: (model_name, claim_id, score, is_fraud)."""
    labels = claim_labels(read_claims(spark, data_dir))
    return (read_scores(spark, data_dir)
            .join(labels, "claim_id", "inner")
            .select("model_name", "claim_id", "score", "is_fraud"))


def has_columns(df: DataFrame, *names: str) -> bool:
    return all(n in df.columns for n in names)


def col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


# Reference SQL (DuckDB dialect) for the current claims, shared by the SQL statements that the
# tests run against the same tables registered as views ``claims``, ``claim_intake`` and
# ``model_scores``.
CURRENT_CLAIMS_CTE = """
WITH top_version AS (
  SELECT DISTINCT * FROM claims
  QUALIFY claim_version = max(claim_version) OVER (PARTITION BY claim_id)
), current_claims AS (
  SELECT * FROM top_version QUALIFY count(*) OVER (PARTITION BY claim_id) = 1
)"""

CURRENT_CLAIMS_SQL = CURRENT_CLAIMS_CTE + "\nSELECT * FROM current_claims"

CONFLICTING_CLAIMS_SQL = CURRENT_CLAIMS_CTE + """
SELECT claim_id, max(claim_version) AS claim_version FROM top_version
GROUP BY claim_id HAVING count(*) > 1"""

CLAIM_LABELS_CTE = """
labels AS (
  SELECT claim_id, CAST(max(is_fraud) AS INTEGER) AS is_fraud FROM claims
  WHERE is_fraud IS NOT NULL GROUP BY claim_id
), scored AS (
  SELECT DISTINCT s.model_name, s.claim_id, s.score, l.is_fraud
  FROM model_scores s JOIN labels l USING (claim_id)
  WHERE s.score IS NOT NULL
)"""


def claims_schema():
    """The claim history layout as an explicit schema, for sources without one (CSV)."""
    from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                                   TimestampNTZType)
    kinds = {"claim_version": IntegerType(), "batch_id": LongType(), "is_fraud": IntegerType(),
             **{c: TimestampNTZType() for c in DATE_COLUMNS}, **{c: DoubleType() for c in MONEY_COLUMNS},
             **{c: LongType() for c in COUNT_COLUMNS}}
    return StructType([StructField(c, kinds.get(c, StringType())) for c in CLAIM_COLUMNS])


def read_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Claim history from CSV files with a header, typed by the explicit claims schema.

    Dates are parsed, never left as text; a value that does not parse becomes null.
    """
    text = spark.read.csv(path, header=True, schema=", ".join(f"{c} string" for c in CLAIM_COLUMNS))
    typed = {}
    for f in claims_schema().fields:
        if f.name in DATE_COLUMNS:
            typed[f.name] = F.coalesce(F.try_to_timestamp(F.col(f.name), F.lit("yyyy-MM-dd HH:mm:ss")),
                                       F.try_to_timestamp(F.col(f.name), F.lit("yyyy-MM-dd"))).cast("timestamp_ntz")
        elif f.dataType.simpleString() != "string":
            typed[f.name] = F.col(f.name).try_cast(f.dataType)
    return text.withColumns(typed).select(*CLAIM_COLUMNS)
