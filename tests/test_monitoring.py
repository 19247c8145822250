"""Score calibration, referral influence and drift of inbound batches against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import calibration, drift, influence
from riskframe.plans import evaluation, features, intake


def plain_calibration(points):
    """Least-squares monotone fit by the max-min formula over all stretches of distinct scores."""
    scores = sorted({s for s, _ in points})
    total, positive = Counter(s for s, _ in points), Counter(s for s, y in points if y)
    mean = lambda i, j: sum(positive[s] for s in scores[i:j + 1]) / sum(total[s] for s in scores[i:j + 1])
    return {s: max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, s in enumerate(scores)}


def test_calibration_equals_a_plain_fit(spark):
    rng = random.Random(1)
    sets = {"example": [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], "one": [(0.5, 1)],
            "ties": [(round(rng.random(), 1), int(rng.random() < 0.4)) for _ in range(60)],
            "random": [(s, int(rng.random() < s)) for s in (rng.random() for _ in range(60))],
            "falling": [(i / 20, int(i < 10)) for i in range(21)]}
    rows = [(m, s, y) for m, points in sets.items() for s, y in points] + [("one", None, 1), ("one", 0.9, None), (None, None, None)]
    scored = spark.createDataFrame(rows, "model_name string, score double, is_fraud int")
    steps = calibration.fit_calibration(scored)
    got = calibration.calibrated(scored.where("score is not null and is_fraud is not null"), steps).collect()
    assert len(got) == sum(map(len, sets.values()))
    wanted = {model: plain_calibration(points) for model, points in sets.items()}
    for r in got:
        assert r.calibrated_probability == pytest.approx(wanted[r.model_name][r.score], abs=1e-12)
    new = spark.createDataFrame([("example", 0.0), ("example", 0.25), ("example", 7.0), ("other", 0.5), ("example", None)],
                                "model_name string, score double")
    assert [r.calibrated_probability for r in calibration.calibrated(new, steps).orderBy("model_name", "score").collect()] == [None, 0.0, 0.5, 1.0, None]


def test_calibrated_logged_scores(spark, sf001):
    got = evaluation.calibrate_scores(spark, sf001).toPandas().sort_values(["model_name", "score"])
    for _, model in got.groupby("model_name"):
        assert model.calibrated_probability.is_monotonic_increasing and model.score.is_unique
        assert (model.calibrated_probability * model.claims).sum() == pytest.approx(model.fraud_claims.sum())


def plain_influence(referrals):
    names = sorted({p for pair in referrals for p in pair})
    at = {p: i for i, p in enumerate(names)}
    sent = Counter(s for s, _ in referrals)
    walk = np.full((len(names), len(names)), 0.0)
    for s, r in referrals:
        walk[at[r], at[s]] += 1 / sent[s]
    for p in names:
        if p not in sent:
            walk[:, at[p]] = 1 / len(names)
    found = np.linalg.solve(np.eye(len(names)) - 0.85 * walk, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, found))


@pytest.mark.parametrize("kind", ["random", "ring", "star", "pair and chain"])
def test_influence_equals_the_linear_solution(spark, kind):
    rng = random.Random(2)
    referrals = {"random": [(f"p{rng.randrange(30)}", f"p{int(30 * rng.random() ** 3)}") for _ in range(150)],
                 "ring": [(f"p{i}", f"p{(i + 1) % 7}") for i in range(7)], "star": [(f"p{i}", "hub") for i in range(40)],
                 "pair and chain": [("a", "b"), ("b", "a"), ("c", "a"), ("d", "c"), ("b", "e")]}[kind]
    rows = referrals + [("p1", "p1"), (None, "p1"), ("p2", None)]
    got = influence.referral_influence(spark.createDataFrame(rows, "referring_provider string, provider_id string")).collect()
    referrals = [(s, r) for s, r in referrals if s != r]
    wanted = plain_influence(referrals)
    assert {r.provider_id: (r.referrals_received, r.referrals_made) for r in got} == {
        p: (sum(r == p for _, r in referrals), sum(s == p for s, _ in referrals)) for p in wanted}
    for r in got:
        assert r.influence == pytest.approx(wanted[r.provider_id], rel=1e-6)


def test_influence_without_referrals(spark):
    assert influence.referral_influence(spark.createDataFrame([("a", None)], "provider_id string, referring_provider string")).collect() == []


def test_influence_of_claims(spark, sf001):
    assert features.referral_influence(spark, sf001).agg(F.sum("influence")).first()[0] == pytest.approx(1)


def plain_drift(past, now):
    """Index of one column's values; texts are already trimmed and in capitals."""
    known = sorted(v for v in past if v is not None)
    if any(isinstance(v, float) for v in past + now):
        cuts = [known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)] if known else []
        past, now = ([None if v is None else sum(c < v for c in cuts) for v in values] for values in (past, now))
    h, b = Counter(past), Counter(now)
    share = lambda counts, key, size: max(0.0001, counts[key] / size)
    return sum((share(b, k, len(now)) - share(h, k, len(past))) * math.log(share(b, k, len(now)) / share(h, k, len(past))) for k in h | b)


def test_drift_equals_a_plain_version(spark):
    rng = random.Random(3)
    number = lambda: rng.choice([None, 0.0, 1.0, -5.0, round(rng.lognormvariate(3, 2), 1)])
    text = lambda: rng.choice([None, "", " tx ", "TX", "ny", "Lab"])
    past = [(number(), None, text()) for _ in range(200)]
    now = [(rng.randrange(3), number(), 2.5, rng.choice([text(), "new"])) for _ in range(90)] + [(3, None, None, None)]
    got = drift.drift(spark.createDataFrame(past, "a double, b double, t string"),
                      spark.createDataFrame(now, "batch_id long, a double, b double, t string"), numbers=["a", "b"], texts=["t"]).collect()
    assert len(got) == 12
    clean = lambda v: v if not isinstance(v, str) else v.strip().upper() or None
    for r in got:
        column = "abt".index(r.column_name)
        old, new = [clean(p[column]) for p in past], [clean(n[column + 1]) for n in now if n[0] == r.batch_id]
        assert r.psi == pytest.approx(plain_drift(old, new), abs=1e-9)
        assert (r.lines, r.null_share, r.history_null_share) == (len(new), pytest.approx(new.count(None) / len(new)), pytest.approx(old.count(None) / 200))


def test_drift_report(spark, sf001):
    got = intake.intake_drift_report(spark, sf001).toPandas()
    assert (got.groupby("batch_id").size() == 12).all() and (got.psi >= 0).all()
