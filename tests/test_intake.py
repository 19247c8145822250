import pytest
from pyspark.sql import functions as F

from riskframe.plans import intake as ip
from riskframe.sources import intake
from tests.conftest import assert_frames_match

CASES = [
    ("ingest_claim_intake", ip.ingest_claim_intake, ip.INGEST_CLAIM_INTAKE_SQL, ["batch_id", "line_no"]),
    ("intake_quality_report", ip.intake_quality_report, ip.INTAKE_QUALITY_REPORT_SQL, ["batch_id"]),
    ("provider_stats_with_intake", ip.provider_stats_with_intake, ip.PROVIDER_STATS_WITH_INTAKE_SQL, ["provider_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_intake_job_matches_sql(spark, request, folder, name, job, sql, keys):
    path = request.getfixturevalue(folder)
    assert_frames_match(job(spark, path), sql, path, keys, rel=1e-9, abs_tol=1e-9)


def test_parsing_rules(spark):
    # Made-up inbound lines covering each accepted and refused text shape.
    rows = [(1, "f", 2, "CLM_1", "2025-02-30", "1,234.00", "12"),
            (1, "f", 3, "CLM_2", "01/31/2025", "-5.25", "x"),
            (1, "f", 3, "CLM_2", "01/31/2025", "-5.25", "x"),
            (1, "f", 4, "", "2025-01-31 10:00:00", "7", "-3"),
            (1, "f", 5, "CLM_5", "", "NaN", "")]
    raw = spark.createDataFrame(rows, "batch_id bigint, source_file string, line_no bigint, claim_id string, "
                                      "claim_date string, claim_amount string, service_days string")
    for c in intake.RAW_SCHEMA.fieldNames():
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    typed = {r.line_no: r for r in intake.ingest(raw).collect()}
    assert set(typed) == {3}
    assert typed[3].claim_amount == -5.25 and typed[3].service_days is None
    assert str(typed[3].claim_date) == "2025-01-31 00:00:00"
    bad = {r.line_no: r.reason for r in intake.rejects(raw).collect()}
    assert bad == {2: "unparseable claim_amount", 4: "missing claim_id", 5: "unparseable claim_amount"}
    q = intake.quality_report(raw).collect()[0]
    assert (q.lines, q.distinct_lines, q.repeated_lines, q.valid_lines, q.invalid_lines) == (5, 4, 1, 1, 3)
    assert q.bad_dates == 1 and q.bad_numbers == 3


def test_load_intake_writes_tables(spark, small, tmp_path):
    out = str(tmp_path / "intake")
    typed = ip.ingest_claim_intake(spark, small, out)
    assert typed.count() == ip.ingest_claim_intake(spark, small).count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert "reason" in q.columns and "remarks" in q.columns
    stats = ip.provider_stats_with_intake(spark, small, str(tmp_path / "merged"))
    assert stats.count() > 0


def test_claims_csv_round_trip(spark, small, tmp_path):
    from riskframe.sources import tables
    src = spark.read.parquet(tables.table_path(small, "claims"))
    out = str(tmp_path / "claims_csv")
    (src.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = tables.read_claims_csv(spark, out)
    assert back.schema == tables.claims_schema() or [f.dataType for f in back.schema] == [f.dataType for f in tables.claims_schema()]
    assert back.count() == src.count()
    assert back.exceptAll(src.select(*back.columns)).count() == 0
