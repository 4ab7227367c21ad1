"""Watching and publishing jobs on small made-up rows and on the test tables."""

import random
from collections import Counter

import pytest

from tarifflow import config
from tarifflow.functions.quantiles import exact_quantiles
from tarifflow.plans import publishing
from tarifflow.sources import raw


def test_bad_deliveries_are_set_aside(spark):
    rest = (6, 3, 40, 50, "B1", "Regular", "A", 10.0, "R11")
    rows = [(30001, 0, 1.0), (30001, 0, 1.0), (30001, 0, 1.0), (30002, 0, 1.0), (30002, 1, 1.0), (30003, None, 1.0),
            (30004, 0, None), (5, None, 1.0)]
    policies = raw.flag_corrupt_counts(spark.createDataFrame([r + rest for r in rows], raw.POLICY_SCHEMA))
    judged = publishing.judged_policies(policies).cache()
    assert Counter((r["IDpol"], r["outcome"]) for r in judged.collect()) == {
        (30001, "kept"): 1, (30001, "repeat"): 2, (30002, "conflict"): 2, (30003, "null_value"): 1, (30004, "null_value"): 1, (5, "kept"): 1}
    claims = spark.createDataFrame([(30001, 9.0), (30001, 9.0), (30002, 5.0), (7, 1.0), (30001, None)], raw.CLAIM_SCHEMA)
    found = publishing.judged_claims(claims, judged.filter("outcome = 'kept'"))
    assert Counter(r["outcome"] for r in found.collect()) == {"kept": 2, "orphan": 2, "null_value": 1}


def test_published_outcomes_add_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r["table_name"], r["outcome"]): r["n_rows"] for r in publishing.publish_checked_marts(spark, folder).collect()}
    for table in ("policies", "claims"):
        assert sum(n for (t, _), n in found.items() if t == table) == spark.read.parquet(f"{folder}/{table}.parquet").count()
    assert found["mart_freq_features", "built"] > found["mart_sev_features", "built"] > 0


def test_quantiles_of_many_ties_and_values(spark):
    values = [5.0] * 4000 + [-float(i) for i in range(3000)] + [10.0 + i / 7 for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    qs = [0.0, 0.1, 0.33, 0.5, 0.999, 1.0]
    ordered = sorted(values)
    for q, got in zip(qs, exact_quantiles(df, "v", qs, max_collect=400)):
        k = int(q * (len(values) - 1))
        upper = ordered[min(k + 1, len(values) - 1)]
        assert got == pytest.approx(ordered[k] + (q * (len(values) - 1) - k) * (upper - ordered[k]))
