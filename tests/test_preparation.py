import math

import pytest
from pyspark.sql import functions as F
from riskframe.plans import preparation as pp
from tests.conftest import assert_frames_match

CASES = [
    ("impute_numeric", pp.impute_numeric, pp.IMPUTE_NUMERIC_SQL, ["claim_id"]),
    ("impute_categorical", pp.impute_categorical, pp.IMPUTE_CATEGORICAL_SQL, ["claim_id"]),
    ("drop_missing_categorical", pp.drop_missing_categorical, pp.DROP_MISSING_CATEGORICAL_SQL, ["claim_id"]),
    ("target_encode", pp.target_encode, pp.TARGET_ENCODE_SQL, ["claim_id"]),
    ("frequency_encode", pp.frequency_encode, pp.FREQUENCY_ENCODE_SQL, ["claim_id"]),
    ("class_weights", pp.class_weights, pp.CLASS_WEIGHTS_SQL, ["scheme", "is_fraud"]),
    ("temporal_split", pp.temporal_split, pp.TEMPORAL_SPLIT_SQL, ["claim_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_prep_job_matches_sql(spark, request, folder, name, job, sql, keys):
    path = request.getfixturevalue(folder)
    assert_frames_match(job(spark, path), sql, path, keys, rel=1e-9, abs_tol=1e-9)


def test_stratified_split_sizes(spark, sf001):
    s = pp.stratified_split(spark, sf001)
    lab = pp.labelled(pp.load_current_claims(spark, sf001)).select("claim_id", "is_fraud")
    j = s.join(lab, "claim_id")
    n = lab.count()
    assert s.count() == n and s.select("claim_id").distinct().count() == n
    assert s.where("split = 'test'").count() == math.ceil(0.2 * n)
    for r in j.groupBy("is_fraud").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r.t - 0.2 * r.n) <= 1
    again = pp.stratified_split(spark, sf001)
    assert again.exceptAll(s).count() == 0


def test_random_split_exact(spark, sf001):
    s = pp.random_split(spark, sf001)
    n = s.count()
    assert s.where("split = 'test'").count() == math.ceil(0.2 * n)
