"""Typed loading of raw inbound claim lines (all fields text) with quarantine of unusable lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskframe.sources.tables import read_table

TEXT_FIELDS = ["claim_id", "provider_id", "patient_id", "diagnosis_code", "procedure_code", "specialty",
               "state", "claim_type", "place_of_service", "referring_provider"]
DATE_FIELDS = ["claim_date", "service_date", "submission_date"]
DECIMAL_FIELDS = ["claim_amount", "approved_amount", "deductible", "copay", "coinsurance"]
COUNT_FIELDS = ["service_days", "num_procedures", "patient_age"]
TYPED_ORDER = ["batch_id", "line_no", "claim_id", "provider_id", "patient_id", *DATE_FIELDS, *DECIMAL_FIELDS,
               "diagnosis_code", "procedure_code", "specialty", "state", "claim_type", "place_of_service",
               *COUNT_FIELDS, "referring_provider"]

# Raw layout of an inbound claim file line: bookkeeping columns then every field as text.
RAW_SCHEMA = StructType(
    [StructField("batch_id", LongType()), StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in
       ["claim_id", "provider_id", "patient_id", *DATE_FIELDS, *DECIMAL_FIELDS, "diagnosis_code",
        "procedure_code", "specialty", "state", "claim_type", "place_of_service", *COUNT_FIELDS,
        "referring_provider", "remarks"]])

# Accepted text shapes and their parse patterns.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
]
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
COUNT_PATTERN = r"^-?[0-9]+$"


def blank_to_null(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_date(c: str) -> Column:
    """A timestamp without zone from any accepted shape naming a real date, else null."""
    raw = F.col(c)
    out = None
    for pattern, fmt in DATE_FORMATS:
        parsed = F.when(raw.rlike(pattern), F.try_to_timestamp(raw, F.lit(fmt)))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out.cast("timestamp_ntz")


def parse_decimal(c: str) -> Column:
    return F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double"))


def parse_count(c: str) -> Column:
    return F.when(F.col(c).rlike(COUNT_PATTERN), F.col(c).try_cast("bigint"))


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _bad_date(c: str) -> Column:
    return _present(c) & parse_date(c).isNull()


def _bad_number(c: str, parser) -> Column:
    return _present(c) & parser(c).isNull()


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no); re-sent copies of a line are identical."""
    return raw.dropDuplicates(["batch_id", "line_no"])


def with_checks(raw: DataFrame) -> DataFrame:
    """Adds ``_valid`` and ``_reason`` (null for a valid line)."""
    cid = blank_to_null("claim_id")
    amt = parse_decimal("claim_amount")
    reason = (F.when(cid.isNull(), "missing claim_id")
              .when(F.col("claim_amount").isNull() | (F.col("claim_amount") == ""), "missing claim_amount")
              .when(amt.isNull(), "unparseable claim_amount"))
    return raw.withColumn("_reason", reason).withColumn("_valid", F.col("_reason").isNull())


def typed_lines(raw: DataFrame) -> DataFrame:
    """Every claim field typed; text kept as stored with empty strings as null."""
    cols = {c: blank_to_null(c) for c in TEXT_FIELDS}
    cols.update({c: parse_date(c) for c in DATE_FIELDS})
    cols.update({c: parse_decimal(c) for c in DECIMAL_FIELDS})
    cols.update({c: parse_count(c) for c in COUNT_FIELDS})
    return raw.withColumns(cols)


def ingest(raw: DataFrame) -> DataFrame:
    """Valid distinct lines as a typed claims table: a claim_id and a parseable claim_amount."""
    checked = with_checks(distinct_lines(raw)).where(F.col("_valid"))
    return typed_lines(checked).select(*TYPED_ORDER)


def rejects(raw: DataFrame) -> DataFrame:
    """Invalid distinct lines with every raw field and the reason they were refused."""
    checked = with_checks(distinct_lines(raw)).where(~F.col("_valid"))
    return checked.drop("_valid").withColumnRenamed("_reason", "reason")


def quality_report(raw: DataFrame) -> DataFrame:
    """Per batch: lines, distinct and repeated lines, valid / invalid, bad dates and bad numbers."""
    totals = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    d = with_checks(distinct_lines(raw))
    bad_dates = None
    for c in DATE_FIELDS:
        b = _bad_date(c)
        bad_dates = b if bad_dates is None else (bad_dates | b)
    bad_numbers = None
    for c in DECIMAL_FIELDS:
        b = _bad_number(c, parse_decimal)
        bad_numbers = b if bad_numbers is None else (bad_numbers | b)
    for c in COUNT_FIELDS:
        bad_numbers = bad_numbers | _bad_number(c, parse_count)
    per = d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("_valid")).alias("valid_lines"),
        F.count_if(~F.col("_valid")).alias("invalid_lines"),
        F.count_if(bad_dates).alias("bad_dates"),
        F.count_if(bad_numbers).alias("bad_numbers"))
    return totals.join(per, "batch_id").select(
        "batch_id", "lines", "distinct_lines", (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "valid_lines", "invalid_lines", "bad_dates", "bad_numbers")


def read_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_intake")


def read_intake_csv(spark: SparkSession, path: str) -> DataFrame:
    """Partner CSV files with a header, read with the explicit all-text layout (no type guessing).

    ``batch_id`` and ``line_no`` are not in the files; the caller supplies them from the file
    name and position when needed.
    """
    text_schema = StructType([f for f in RAW_SCHEMA.fields if f.name not in ("batch_id", "source_file", "line_no")])
    return spark.read.csv(path, header=True, schema=text_schema)


def latest_intake_per_claim(typed: DataFrame) -> DataFrame:
    """The line with the greatest (batch_id, line_no) for each claim_id."""
    cols = [c for c in typed.columns if c != "claim_id"]
    best = typed.groupBy("claim_id").agg(
        F.max(F.struct("batch_id", "line_no", *[c for c in cols if c not in ("batch_id", "line_no")])).alias("r"))
    return best.select("claim_id", *[F.col(f"r.{c}").alias(c) for c in cols])
