"""Small hand-built inputs with known answers (all rows are made up for the tests)."""

import math
from collections import Counter

import pytest

from pyspark.sql import Row

from tarifflow.functions.quantiles import exact_quantiles
from tarifflow.operators import claims as claim_ops
from tarifflow.operators import marts, staging
from tarifflow.sources import raw

POLICY_ROWS = [
    # IDpol, ClaimNb, Exposure, VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Area, Density, Region
    (1000, 2, 0.5, 6, 3, 25, 80, "B1", "REGULAR", "A", 100.0, "R11"),
    (15000, 3, 1.0, 7, 5, 35, 100, "B2", "DIESEL", "B", 500.0, "R24"),
    (24500, 1, 0.75, 8, 2, 22, 120, "B1", "REGULAR", "C", 200.0, "R11"),
    (24501, 4, 1.0, 9, 7, 45, 90, "B3", "DIESEL", "D", 800.0, "R52"),
    (50000, 0, 0.3, 10, 1, 60, 75, "B2", "REGULAR", "E", 50.0, "R24"),
    (100000, 2, 1.0, 11, 4, 30, 110, "B1", "DIESEL", "F", 1000.0, "R11"),
]
CLAIM_ROWS = [(1000, 100.0), (1000, 200.0), (15000, 0.0), (15000, -5.0), (24501, 300.0),
              (50000, 10000.0)]


def _policies(spark, rows=POLICY_ROWS):
    return spark.createDataFrame(rows, raw.POLICY_SCHEMA)


def _claims(spark, rows=CLAIM_ROWS):
    return spark.createDataFrame(rows, raw.CLAIM_SCHEMA)


def test_flagging_boundary(spark):
    out = {r["IDpol"]: (r["ClaimNb"], r["claimnb_corrupted"])
           for r in raw.flag_corrupt_counts(_policies(spark)).collect()}
    assert out == {1000: (0, 1), 15000: (0, 1), 24500: (0, 1), 24501: (4, 0), 50000: (0, 0),
                   100000: (2, 0)}


def test_policy_claim_join_case(spark):
    stg_c = staging.stage_claims(_claims(spark))
    p99 = stg_c.first()["p99_threshold"]
    assert abs(p99 - 9709.0) < 1e-9
    stg_p = staging.stage_policies(raw.flag_corrupt_counts(_policies(spark)))
    ipc = claim_ops.policy_claims(stg_p, claim_ops.claims_per_policy(stg_c))
    got = {r["policy_id"]: (r["claim_nb"], r["has_claim"], r["total_claim_amount"],
                            r["total_claim_amount_raw"], r["avg_claim_amount"], r["n_large_claims"])
           for r in ipc.collect()}
    want = {
        1000: (2, 1, 300.0, 300.0, 150.0, 0),
        15000: (0, 0, 0.0, 0.0, None, 0),
        24500: (0, 0, 0.0, 0.0, None, 0),
        24501: (4, 1, 300.0, 300.0, 300.0, 0),
        50000: (0, 1, 9709.0, 10000.0, 9709.0, 1),
        100000: (2, 0, 0.0, 0.0, None, 0),
    }
    assert set(got) == set(want)
    for k, row in want.items():
        for g, w in zip(got[k], row):
            assert g == w if w is None else g == pytest.approx(w, rel=1e-12), k
    sev = marts.severity_mart(ipc)
    assert sorted(r["policy_id"] for r in sev.collect()) == [1000, 24501, 50000]


def test_flags_at_their_boundaries(spark):
    # Ages 25 and 70, bonus-malus 100, vehicle age 10 and power 8 all give 0.
    row = (7, 0, 1.0, 8, 10, 25, 100, "B1", "REGULAR", "A", 1.0, "R11")
    row2 = (8, 0, 1.0, 8, 10, 70, 100, "B1", "REGULAR", "A", 1.0, "R11")
    stg = staging.stage_policies(raw.flag_corrupt_counts(_policies(spark, [row, row2])))
    ipc = claim_ops.policy_claims(stg, claim_ops.claims_per_policy(
        staging.stage_claims(_claims(spark, [(7, 1.0)]))))
    for r in marts.frequency_mart(ipc).collect():
        assert (r["is_young_driver"], r["is_senior_driver"], r["has_malus"],
                r["is_old_vehicle"], r["is_high_power"]) == (0, 0, 0, 0, 0)
        assert r["log_density"] == 0.0


def test_nulls_nan_and_clamps(spark):
    rows = [
        (30001, None, 2.5, None, None, None, None, None, None, None, float("nan"), None),
        (30002, -1, 0.0005, 4, 0, 18, 400, " b10\t", "diesel ", " c", 0.5, " r24 "),
        (30003, 1, float("nan"), 4, 0, 18, 50, "B1", "REGULAR", "A", 10.0, "R11"),
        (30004, 1, None, 4, 0, 18, 50, "B1", "REGULAR", "A", 10.0, "R11"),
    ]
    df = raw.apply_schema(spark.createDataFrame(rows, raw.POLICY_SCHEMA), raw.POLICY_SCHEMA, "t")
    stg = {r["policy_id"]: r for r in staging.stage_policies(raw.flag_corrupt_counts(df)).collect()}
    assert set(stg) == {30001, 30002}
    a, b = stg[30001], stg[30002]
    assert a["exposure"] == 1.0 and a["claim_nb"] == 0 and a["bonus_malus"] == 150
    assert a["log_density"] == 0.0 and a["veh_brand"] is None
    assert b["exposure"] == 0.001 and b["claim_nb"] == 0 and b["bonus_malus"] == 150
    assert (b["veh_brand"], b["veh_gas"], b["area"], b["region"]) == ("B10", "DIESEL", "C", "r24")


def test_exact_quantiles_bracket_path(spark):
    # Heavy ties plus a spread tail, forced through the bracketing path.
    values = [1128.12] * 3000 + [97.0] * 2000 + [float(i) for i in range(1, 5001)]
    df = spark.createDataFrame([Row(v=v) for v in values]).repartition(7)
    qs = [0.0, 0.25, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, "v", qs, accuracy=100, max_collect=500)
    s = sorted(values)
    for q, g in zip(qs, got):
        h = q * (len(s) - 1)
        lo, hi = math.floor(h), math.ceil(h)
        want = s[lo] + (h - lo) * (s[hi] - s[lo])
        assert abs(g - want) < 1e-9, (q, g, want)


def test_empty_quantiles(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantiles(df, "v", [0.5]) == [None]


def test_policies_without_claims_stay_where_they_are(spark):
    ids = [None, *range(3000), 7, 100]
    policies = spark.createDataFrame([(i,) for i in ids], "policy_id bigint")
    totals = spark.createDataFrame([(i,) for i in range(0, 4000, 100)], "policy_id bigint")
    marked = claim_ops.mark_claimants(policies, totals).collect()
    assert Counter(r["policy_id"] for r in marked) == Counter(ids)
    moved = [r["policy_id"] for r in marked if r["may_have_claims"]]
    assert set(range(0, 3000, 100)) <= set(moved) and moved.count(100) == 2
    assert len(moved) <= 33
