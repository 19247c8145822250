import datetime as dt

import pytest
from pyspark.sql import functions as F
from riskframe.plans import features

COLUMNS = ("claim_id string, provider_id string, patient_id string, claim_date timestamp_ntz, "
           "claim_amount double, approved_amount double, state string, is_fraud int")


def _edge_claims(spark):
    d = dt.datetime
    rows = [("c1", "A", "p1", d(2023, 1, 1), 100.00, 100.00, "CA", 0),
            ("c2", "A", "p1", d(2023, 1, 1), 200.00, 0.00, "CA", 1),
            ("c3", "A", "p2", d(2023, 1, 7), 300.00, None, "TX", 0),
            ("c4", "A", "p3", d(2023, 1, 8), 19.99, 10.00, "CA", 0),
            ("c5", "B", "p1", d(2023, 12, 31), 0.00, 0.00, "CA", 0),
            ("c6", None, "p2", d(2023, 12, 27), 50.00, 50.00, None, 1)]
    df = spark.createDataFrame(rows, COLUMNS)
    from riskframe.sources.tables import CLAIM_COLUMNS
    types = {"claim_version": "int", "batch_id": "bigint", "service_date": "timestamp_ntz",
             "submission_date": "timestamp_ntz", "deductible": "double", "copay": "double",
             "coinsurance": "double", "service_days": "bigint", "num_procedures": "bigint",
             "patient_age": "bigint"}
    missing = {c: F.lit(None).cast(types.get(c, "string")) for c in CLAIM_COLUMNS if c not in df.columns}
    return df.withColumns(missing).select(*CLAIM_COLUMNS)


EXPECTED = {
    "prov_claim_count": [4, 4, 4, 4, 1, 0],
    "prov_approval_rate": [0.5, 0.5, 0.5, 0.5, 0, 0],
    "claim_amount_cents": [0, 0, 0, 98, 0, 0],
    "claim_is_round_number": [1, 1, 1, 0, 1, 0],
    "claim_denied": [0, 1, 0, 0, 1, 0],
    "is_near_holiday": [1, 1, 0, 0, 0, 1],
    "prov_claims_7d": [1, 2, 3, 2, 1, 0],
    "prov_amount_7d": [100, 150, 200, 154.9975, 0, 0],
    "prov_days_since_last_claim": [0, 0, 6, 1, 0, 0],
    "prov_claim_velocity": [0.001001, 0.001001, 0.166667, 1, 0.001001, 0.001001],
    "net_pair_frequency": [2, 2, 1, 1, 1, 0],
    "net_patient_provider_count": [2, 2, 1, 1, 2, 1],
    "net_shared_patient_total": [1, 1, 1, 1, 1, 0],
}


def test_matrix_agrees_with_single_jobs(spark, small):
    m = features.build_feature_matrix(spark, small)
    n = features.current_claims(spark, small).count()
    assert m.count() == n and m.select("claim_id").distinct().count() == n
    for job, cols in [(features.provider_rolling_counts, ["prov_claims_7d", "prov_claims_90d", "prov_velocity_ratio"]),
                      (features.provider_rolling_amount, ["prov_amount_7d", "prov_amount_90d"]),
                      (features.patient_claim_activity, ["patient_claims_30d", "patient_days_since_last_claim"]),
                      (features.shared_patients, ["net_shared_patient_total"]),
                      (features.feature_crosses, [c for c in features.feature_crosses(spark, small).columns if c.startswith("ix_")])]:
        single = job(spark, small).select("claim_id", *cols)
        diff = m.select("claim_id", *cols).exceptAll(single)
        assert diff.count() == 0, (job.__name__, diff.limit(3).collect())
    numeric_nulls = m.select([F.count_if(F.col(f.name).isNull()).alias(f.name) for f in m.schema.fields
                              if f.dataType.simpleString() in ("double", "bigint", "int") and f.name != "is_fraud"])
    assert all(v == 0 for v in numeric_nulls.first().asDict().values())
