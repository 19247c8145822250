"""Intake jobs: typed loading of inbound claim lines, quality counts and merged provider stats."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import drift, provider
from riskframe.session import scratch_path
from riskframe.sources import intake
from riskframe.sources.tables import CURRENT_CLAIMS_CTE, load_current_claims


def ingest_claim_intake(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load valid distinct inbound lines as typed claims and return the written table.

    Typed lines go to ``output_dir/claims``, refused ones to ``output_dir/quarantine`` with their
    raw fields and a reason. Without ``output_dir`` a new folder under the shared checkpoint
    folder is used.
    """
    output_dir = output_dir or scratch_path(spark, "intake", uuid.uuid4().hex)
    raw = intake.read_intake(spark, data_dir)
    intake.ingest(raw).write.mode("overwrite").parquet(f"{output_dir}/claims")
    intake.rejects(raw).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/claims")


def intake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.quality_report(intake.read_intake(spark, data_dir))


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims with each claim re-sent in the intake replaced by its latest valid line."""
    current = load_current_claims(spark, data_dir)
    latest = intake.latest_intake_per_claim(intake.ingest(intake.read_intake(spark, data_dir)))
    kept = current.join(latest.select("claim_id"), "claim_id", "left_anti")
    incoming = latest.select(*[F.col(c) if c in latest.columns else F.lit(None).cast(current.schema[c].dataType).alias(c)
                               for c in current.columns])
    return kept.unionByName(incoming)


def provider_stats_with_intake(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the merged claim history to ``output_dir/history`` and return provider stats over it.

    Without ``output_dir`` a new folder under the shared checkpoint folder is used.
    """
    output_dir = output_dir or scratch_path(spark, "intake", uuid.uuid4().hex)
    merged_history(spark, data_dir).write.mode("overwrite").parquet(f"{output_dir}/history")
    return provider.provider_amount_stats(spark.read.parquet(f"{output_dir}/history"))


def _date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({c}, '%m/%d/%Y') END")


def _dec_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"


def _cnt_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _typed_select() -> str:
    parts = ["batch_id", "line_no"]
    for c in intake.TYPED_ORDER[2:]:
        if c in intake.DATE_FIELDS:
            parts.append(f"{_date_sql(c)} AS {c}")
        elif c in intake.DECIMAL_FIELDS:
            parts.append(f"{_dec_sql(c)} AS {c}")
        elif c in intake.COUNT_FIELDS:
            parts.append(f"{_cnt_sql(c)} AS {c}")
        else:
            parts.append(f"nullif({c}, '') AS {c}")
    return ", ".join(parts)


INTAKE_LINES_CTE = """
WITH lines AS (SELECT DISTINCT * FROM claim_intake),
typed AS (SELECT """ + _typed_select() + """ FROM lines
          WHERE nullif(claim_id, '') IS NOT NULL AND """ + _dec_sql("claim_amount") + """ IS NOT NULL)"""

INGEST_CLAIM_INTAKE_SQL = INTAKE_LINES_CTE + "\nSELECT * FROM typed"


def _quality_sql() -> str:
    bad_dates = " OR ".join(f"(nullif({c}, '') IS NOT NULL AND ({_date_sql(c)}) IS NULL)" for c in intake.DATE_FIELDS)
    bad_nums = " OR ".join([f"(nullif({c}, '') IS NOT NULL AND ({_dec_sql(c)}) IS NULL)" for c in intake.DECIMAL_FIELDS]
                           + [f"(nullif({c}, '') IS NOT NULL AND ({_cnt_sql(c)}) IS NULL)" for c in intake.COUNT_FIELDS])
    valid = f"(nullif(claim_id, '') IS NOT NULL AND ({_dec_sql('claim_amount')}) IS NOT NULL)"
    return f"""
WITH t AS (SELECT batch_id, count(*) AS lines FROM claim_intake GROUP BY batch_id),
d AS (SELECT DISTINCT * FROM claim_intake),
q AS (SELECT batch_id, count(*) AS distinct_lines,
             count(*) FILTER (WHERE {valid}) AS valid_lines,
             count(*) FILTER (WHERE NOT {valid}) AS invalid_lines,
             count(*) FILTER (WHERE {bad_dates}) AS bad_dates,
             count(*) FILTER (WHERE {bad_nums}) AS bad_numbers
      FROM d GROUP BY batch_id)
SELECT batch_id, lines, distinct_lines, lines - distinct_lines AS repeated_lines, valid_lines, invalid_lines,
       bad_dates, bad_numbers
FROM t JOIN q USING (batch_id)"""


INTAKE_QUALITY_REPORT_SQL = _quality_sql()

PROVIDER_STATS_WITH_INTAKE_SQL = CURRENT_CLAIMS_CTE + "," + INTAKE_LINES_CTE.replace("\nWITH ", "\n", 1) + """,
latest AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY batch_id DESC, line_no DESC) = 1),
merged AS (
  SELECT provider_id, claim_amount, approved_amount FROM current_claims
  WHERE claim_id NOT IN (SELECT claim_id FROM latest)
  UNION ALL SELECT provider_id, claim_amount, approved_amount FROM latest
),
g AS (SELECT avg(claim_amount) AS g FROM merged),
p AS (
  SELECT provider_id, count(claim_amount) AS prov_claim_count, avg(claim_amount) AS prov_mean_amount,
         coalesce(stddev_samp(claim_amount), 0) AS prov_std_amount,
         quantile_cont(claim_amount, 0.5) AS prov_median_amount, max(claim_amount) AS prov_max_amount,
         min(claim_amount) AS prov_min_amount, coalesce(sum(claim_amount), 0) AS prov_sum_amount,
         avg(CASE WHEN approved_amount > 0 THEN 1.0 ELSE 0.0 END) AS prov_approval_rate
  FROM merged WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT provider_id, prov_claim_count, prov_mean_amount, prov_std_amount, prov_median_amount,
       prov_max_amount, prov_min_amount, prov_sum_amount, prov_max_amount - prov_min_amount AS prov_amount_range,
       prov_std_amount / CASE WHEN prov_mean_amount = 0 THEN 1 ELSE prov_mean_amount END AS prov_cv_amount,
       (prov_mean_amount - g) / greatest(g, 1) AS prov_amount_vs_global, prov_approval_rate
FROM p, g"""


def intake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused distinct inbound lines with every raw field and the reason."""
    return intake.rejects(intake.read_intake(spark, data_dir))


def intake_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of each inbound batch has drifted from the claim history."""
    return drift.drift(load_current_claims(spark, data_dir), intake.ingest(intake.read_intake(spark, data_dir)))
