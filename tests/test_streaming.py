import os

import pyarrow.parquet as pq
import pytest

from riskframe.plans import features
from riskframe.streaming import claims as st


def _split_claims(src_dir: str, dst_dir: str, parts: int, reverse: bool = False) -> list[str]:
    """Copy the claims table into ``parts`` files by batch, the first named claims.parquet."""
    t = pq.read_table(os.path.join(src_dir, "claims.parquet"))
    batches = sorted(set(t.column("batch_id").to_pylist()))
    step = max(1, len(batches) // parts + 1)
    groups = [batches[i:i + step] for i in range(0, len(batches), step)]
    if reverse:
        groups = groups[::-1]
    names = []
    import pyarrow.compute as pc
    for i, g in enumerate(groups):
        part = t.filter(pc.is_in(t.column("batch_id"), value_set=__import__("pyarrow").array(g)))
        name = "claims.parquet" if i == 0 else f"claims_{i:03d}.parquet"
        names.append(name)
        pq.write_table(part, os.path.join(dst_dir, f".{name}.tmp"))
    return names


def _publish(dst_dir: str, names: list[str]) -> None:
    for n in names:
        os.replace(os.path.join(dst_dir, f".{n}.tmp"), os.path.join(dst_dir, n))


def test_stream_current_claims_matches_batch_in_any_order(spark, small, tmp_path):
    expected = features.current_claims(spark, small)
    for reverse in (False, True):
        d = tmp_path / f"data_{reverse}"
        d.mkdir()
        names = _split_claims(small, str(d), 3, reverse)
        _publish(str(d), names[:1])
        folder = str(tmp_path / f"stream_{reverse}")
        st.stream_current_claims(spark, str(d), folder)
        _publish(str(d), names[1:])
        got = st.stream_current_claims(spark, str(d), folder)
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0
        again = st.stream_current_claims(spark, str(d), folder)
        assert again.exceptAll(expected).count() == 0 and again.count() == expected.count()


def test_stream_rolling_counts_match_batch(spark, small, tmp_path):
    d = tmp_path / "data"
    d.mkdir()
    names = _split_claims(small, str(d), 3, reverse=True)
    _publish(str(d), names[:2])
    folder = str(tmp_path / "roll")
    st.stream_provider_rolling_counts(spark, str(d), folder)
    _publish(str(d), names[2:])
    got = st.stream_provider_rolling_counts(spark, str(d), folder)
    expected = features.provider_rolling_counts(spark, small)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_stream_daily_counts(spark, small, tmp_path):
    from pyspark.sql import functions as F
    d = tmp_path / "data"
    d.mkdir()
    names = _split_claims(small, str(d), 2)
    _publish(str(d), names)
    got = st.stream_provider_daily_counts(spark, str(d), str(tmp_path / "daily"))
    raw = spark.read.parquet(os.path.join(small, "claims.parquet")).dropDuplicates().where(F.col("provider_id").isNotNull())
    ok = (F.col("claim_date").isNotNull() & F.col("submission_date").isNotNull()
          & (F.col("submission_date") <= F.col("claim_date") + F.expr("INTERVAL 30 DAYS")))
    counted = raw.where(ok).groupBy("provider_id", F.to_date("claim_date").alias("claim_day")).agg(
        F.count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
    late = raw.where(~ok).groupBy("provider_id").agg(F.count("*").alias("late_rows"))
    exp = counted.join(late, "provider_id", "left").select(
        "provider_id", "claim_day", "claims", "amount", F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))
    assert got.count() == exp.count()
    diff = got.join(exp, ["provider_id", "claim_day"]).where(
        (got.claims != exp.claims) | (F.abs(got.amount - exp.amount) > 1e-6) | (got.late_rows != exp.late_rows))
    assert diff.count() == 0
