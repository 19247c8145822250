import pytest
from pyspark.sql import functions as F
from riskframe.plans import features
from riskframe.sources import tables


def test_claim_records_are_dealt_before_they_are_combined(spark, small, capsys):
    history = tables.read_claims(spark, small)
    tables.current_claims(history).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan.split("Exchange hashpartitioning")[1]
    in_parts = tables.current_claims(history, 11)
    assert in_parts.rdd.getNumPartitions() == 11 and in_parts.exceptAll(tables.current_claims(history)).count() == 0


def test_large_claim_histories_are_dealt_to_more_parts(spark, small, monkeypatch):
    path = tables.table_path(small, "claims")
    assert tables._partitions_for(spark, path) is None
    monkeypatch.setattr(tables, "BYTES_PER_PARTITION", 1000)
    assert tables._partitions_for(spark, path) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_each_provider_has_one_patient_sketch(spark, small, capsys, monkeypatch):
    monkeypatch.setattr(features, "SKETCHES_PER_TASK", 1)
    counts = features.approx_provider_distinct_patients(spark, small)
    counts.explain()
    above, below = capsys.readouterr().out.split("Exchange hashpartitioning(provider_id", 1)
    assert "approx_count_distinct" in above and "approx_count_distinct" not in below
    plain = (features.load_current_claims(spark, small).where("provider_id IS NOT NULL")
             .groupBy("provider_id").agg(F.approx_count_distinct("patient_id", 0.01)))
    assert sorted(counts.collect()) == sorted(plain.collect())
