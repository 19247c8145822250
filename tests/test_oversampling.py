import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import neighbours as nb
from riskframe.plans import features
from riskframe.plans import oversampling as ov
from tests.conftest import assert_frames_match, data_dir


@pytest.mark.parametrize("folder", ["small", "sf001"])
def test_exact_neighbours_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_frames_match(ov.minority_nearest_neighbours(spark, path), ov.MINORITY_NEAREST_NEIGHBOURS_SQL,
                        path, ["claim_id", "rank"], rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_neighbours_recall(spark, folder):
    path = data_dir(folder)
    exact = ov.minority_nearest_neighbours(spark, path)
    approx = ov.approx_minority_neighbours(spark, path)
    hit = approx.join(exact, ["claim_id", "neighbour_id"], "inner").count()
    assert hit / exact.count() >= 0.9
    assert approx.where(F.col("claim_id") == F.col("neighbour_id")).count() == 0
    assert approx.groupBy("claim_id").count().agg(F.max("count")).first()[0] <= 5
    pts = nb.feature_points(features.current_claims(spark, path).where("is_fraud is not null"))
    a = pts.select([F.col(c).alias(f"a_{c}") for c in pts.columns])
    b = pts.select([F.col(c).alias(f"b_{c}") for c in pts.columns])
    chk = (approx.join(a, approx.claim_id == a.a_claim_id).join(b, approx.neighbour_id == b.b_claim_id)
           .withColumn("true", F.sqrt(sum((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in nb.FEATURES))))
    assert chk.where(F.abs(F.col("true") - F.col("distance")) > 1e-9).count() == 0


def _edge_points(spark):
    # Small made-up points: two separated minority clusters and a majority block, with ties.
    rows = []
    for i in range(6):
        rows.append((f"p{i}", 1, 100.0 + i, 1.0, 0.0, 20.0, 0.1, 1.0, 1.0, 30.0))
    for i in range(6):
        rows.append((f"q{i}", 1, 5000.0 + 3 * i, 1.0, 0.0, 20.0, 0.1, 1.0, 1.0, 30.0))
    for i in range(60):
        rows.append((f"n{i:02d}", 0, 100.0 + (i % 7), 1.0, 0.0, 20.0, 0.1, 1.0, 1.0, 30.0))
    cols = "claim_id string, is_fraud int, " + ", ".join(f"{c} double" for c in nb.FEATURES)
    return spark.createDataFrame(rows, cols)


def test_smote_rows_lie_between_parents(spark):
    pts = _edge_points(spark)
    out = nb.smote(pts, 0.3)
    syn = out.where("is_synthetic = 1")
    assert syn.count() == math.floor(0.3 * 60 - 12)
    assert out.where("is_synthetic = 0").count() == 72
    near_p = syn.where(F.col("claim_amount") <= 105.0).count()
    near_q = syn.where((F.col("claim_amount") >= 5000.0) & (F.col("claim_amount") <= 5015.0)).count()
    assert near_p + near_q == syn.count()
    again = nb.smote(pts, 0.3)
    assert again.exceptAll(out).count() == 0


def test_adasyn_favours_minority_among_majority(spark):
    pts = _edge_points(spark)
    out = nb.adasyn(pts, 0.3)
    syn = out.where("is_synthetic = 1")
    assert syn.count() > 0
    assert syn.where(F.col("claim_amount") >= 5000.0).count() == 0


def test_adasyn_searches_neighbours_once(spark):
    # What the search found is kept, so reading the result does not search again.
    out = nb.adasyn(_edge_points(spark), 0.3)
    assert "MapInPandas" not in out._jdf.queryExecution().executedPlan().toString()


def test_queries_may_bring_their_coordinates(spark):
    points = _edge_points(spark)
    fraud = points.where("is_fraud = 1")
    given, looked_up = nb.exact_neighbours(points, fraud), nb.exact_neighbours(points, fraud.select("claim_id"))
    assert given.count() == 60 and given.exceptAll(looked_up).count() == 0


def test_oversample_jobs_run(spark, small):
    s = ov.smote_oversample(spark, small)
    lab = features.current_claims(spark, small).where("is_fraud is not null")
    m = lab.where("is_fraud = 0").count()
    p = lab.where("is_fraud = 1").count()
    assert s.where("is_synthetic = 1").count() == max(0, math.floor(0.3 * m - p))
    assert ov.adasyn_oversample(spark, small).where("is_synthetic = 0").count() == lab.count()


def test_approx_provider_sketches(spark, sf001):
    q = features.approx_provider_amount_quantiles(spark, sf001)
    ex = features.provider_amount_stats(spark, sf001).select("provider_id", "prov_median_amount")
    assert q.count() == ex.count()
    d = features.approx_provider_distinct_patients(spark, sf001).join(
        features.provider_patient_mix(spark, sf001).select("provider_id", "prov_unique_patients"), "provider_id")
    assert d.where(F.abs(F.col("approx_patients") - F.col("prov_unique_patients")) > 0.05 * F.col("prov_unique_patients")).count() == 0
    # every returned quantile is an actual amount within 1% rank (at least one position) of the exact rank
    c = features.current_claims(spark, sf001).where("provider_id is not null")
    j = c.join(q, "provider_id")
    ranks = j.groupBy("provider_id", "claims", "approx_median").agg(
        F.count_if(F.col("claim_amount") < F.col("approx_median")).alias("below"),
        F.count_if(F.col("claim_amount") == F.col("approx_median")).alias("equal"))
    tol = F.greatest(F.lit(1.0), 0.01 * F.col("claims"))
    target = 0.5 * F.col("claims")
    bad = ranks.where((F.col("equal") == 0) | (F.col("below") - target > tol) | (target - (F.col("below") + F.col("equal")) > tol))
    assert bad.count() == 0


def test_few_minority_rows_still_get_all_neighbours(spark):
    from riskframe.operators import neighbours
    rows = [(f"c{i}", 1, float(i), 1000.0 * i) for i in range(4)]
    points = spark.createDataFrame(rows, "claim_id string, is_fraud int, claim_amount double, patient_age double")
    found = neighbours.exact_neighbours(points, points.select("claim_id"), 5, ["claim_amount", "patient_age"])
    assert found.count() == 12


def test_exact_neighbours_with_many_boxes_and_repeated_points(spark, monkeypatch):
    monkeypatch.setattr(nb, "BOX_ROWS", 8)
    rng = random.Random(5)
    # Made-up points on a coarse grid, a third of them equal, one not a number.
    rows = [(f"c{i:03d}", 1.0, 1.0) if i % 3 == 0 else (f"c{i:03d}", float(rng.randrange(20)), float(rng.randrange(20)) ** 2)
            for i in range(300)]
    points = spark.createDataFrame([*rows, ("odd", float("nan"), 0.0)], "claim_id string, claim_amount double, deductible double")
    found = nb.exact_neighbours(points, points.where("claim_id < 'c150'").select("claim_id"), 4, ["claim_amount", "deductible"])
    expected = {(q, n + 1, other) for q, x, y in rows[:150] for n, (_, other) in enumerate(sorted(
        (math.sqrt((x - a) ** 2 + (y - b) ** 2), i) for i, a, b in rows if i != q)[:4])}
    assert {(r.claim_id, r["rank"], r.neighbour_id) for r in found.collect()} == expected
