"""Tariff reviews against plain computations on small made-up rows and on the test tables."""

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators import drift, encoding, rating, recalibration
from tarifflow.plans import modelling, review
from tarifflow.plans.relations import Relations
from tarifflow.session import store_dir
from tarifflow.sources.store import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_sparse_design_rows_equal_dense_ones(spark):
    levels = {"veh_brand": ["B1", "B2", "B3"], "veh_gas": ["DIESEL"], "area": ["A", "B"], "region": []}
    design = encoding.Design.from_levels(levels, ["veh_power"])
    rows = [("B1", "DIESEL", "A", "R1", 4), ("B3", "DIESEL", "B", "R1", 5), ("unseen", None, None, None, 6)]
    df = spark.createDataFrame(rows, "veh_brand string, veh_gas string, area string, region string, veh_power int")
    for r in df.select("veh_power", design.vector().alias("x"), F.array(*design.places().values()).alias("at")).collect():
        x = [1.0, float(r["veh_power"])] + [0.0] * (len(design.terms()) - 2)
        for at in r["at"]:
            if at >= 0:
                x[at] = 1.0
        assert x == r["x"]


def test_standard_errors_equal_those_of_dense_rows(spark, folder):
    rows = modelling.frequency_training(Relations.load(spark, folder)).limit(2000).cache()
    design = encoding.Design.from_levels(encoding.training_levels(rows), ["veh_power", "log_density"])
    data = rows.select(design.vector().alias("x"), "exposure").collect()
    x, w = np.array([r["x"] for r in data]), np.array([r["exposure"] for r in data])
    found = rating.weighted_products(rows, design, F.col("exposure"))
    assert found == pytest.approx((x * w[:, None]).T @ x)
    assert rating.standard_errors(found) == pytest.approx(np.sqrt(np.diag(np.linalg.inv((x * w[:, None]).T @ x))), rel=1e-6)


def test_balanced_sums_agree_also_where_a_factor_vanishes():
    rng = np.random.default_rng(1)
    places = np.array([(a, 4 + b, 7 + c) for a in range(4) for b in range(3) for c in range(5) if rng.random() < 0.8])
    expected, observed = rng.random(len(places)) + 0.1, rng.poisson(1.5, len(places)).astype(float)
    # All claims of place 0 come from place 4's only other rows, which leaves nothing for these.
    for places, expected, observed in [(places, expected, observed),
                                       (np.array([(0, 2), (1, 2), (1, 3)]), np.ones(3), np.array([2.0, 0.0, 5.0]))]:
        size = places.max() + 1
        scaled = expected * recalibration.balancing_factors(places, expected, observed, size)[places].prod(axis=1)
        for at in range(size):
            held = (places == at).any(axis=1)
            assert scaled[held].sum() == pytest.approx(observed[held].sum(), abs=1e-8)


def test_recalibrated_claims_equal_observed_ones_per_level(spark, folder):
    got = review.recalibrate_tariff(spark, folder)
    root = store_dir(spark, folder)
    factors = {(r["feature"], r["level"]): r["factor"] for r in read_table(spark, root, "recalibration_factors").collect()}
    sums = defaultdict(lambda: [0.0, 0.0])
    prices = {r["policy_id"]: r["recalibrated_freq"] for r in got.collect()}
    assert got.count() == read_table(spark, root, "deployed_prices").count()
    for r in read_table(spark, root, "deployed_prices").collect():
        for f in config.CATEGORICAL_FEATURES:
            held = sums[f, r[f] if (f, r[f]) in factors else None]
            held[0] += prices[r["policy_id"]] * r["exposure"]
            held[1] += r["claim_nb"]
    assert len(sums) > 20 and all(e == pytest.approx(o, abs=1e-6) for e, o in sums.values())
    assert min(factors.values()) >= 0


def scored_rows(spark, n, spread):
    rng = random.Random(4)
    rows = [(i // 2, rng.choice([0.0, 0.0, 900.0]), 0.1, 0.1 + spread * rng.random(), 1000.0, 1000.0 + 400 * rng.random()) for i in range(n)]
    return spark.createDataFrame(rows, "policy_id long, actual_loss_cost double, f_GLM double, f_LGBM double, s_GLM double, s_LGBM double")


def test_drift_matches_plain_distributions(spark):
    rng = random.Random(6)
    months = [datetime.datetime(2024, 1, 31, 23, 59), datetime.datetime(2024, 2, 1)]
    cat = lambda: [rng.choice(["a", "b", "c"]) for _ in config.CATEGORICAL_FEATURES]
    num = lambda k: [rng.choice([0.0, -1.0, 2.5, rng.random() * k]) for _ in config.NUMERIC_FEATURES]
    names = [*config.CATEGORICAL_FEATURES, *config.NUMERIC_FEATURES]
    schema = ", ".join([*[f"{f} string" for f in config.CATEGORICAL_FEATURES], *[f"{f} double" for f in config.NUMERIC_FEATURES]])
    held = [(*cat(), *num(5)) for _ in range(80)] + [(None,) * len(names)]
    asked = [(*cat()[:3], "new", *num(9), rng.choice(months)) for _ in range(60)]
    known = spark.createDataFrame([(f, lv) for f in config.CATEGORICAL_FEATURES for lv in "ab"], "feature string, level string")
    quotes = spark.createDataFrame(asked, schema + ", requested_at timestamp")
    got = {(r["month"], r["feature"]): r for r in drift.quote_drift(spark.createDataFrame(held, schema), quotes, known).collect()}
    assert len(got) == 2 * len(names)
    for month in months:
        for i, f in enumerate(names):
            p, q = [r[i] for r in held[:-1]], [r[i] for r in asked if r[-1] == month]
            r = got[month.date().replace(day=1), f]
            if f in config.CATEGORICAL_FEATURES:
                a, b = Counter(p), Counter(q)
                want = sum(abs(a[v] / len(p) - b[v] / len(q)) for v in {*p, *q}) / 2
                assert r["unknown_share"] == pytest.approx(sum(v not in "ab" for v in q) / len(q))
            else:
                want = max(abs(sum(v <= x for v in p) / len(p) - sum(v <= x for v in q) / len(q)) for x in p + q)
                assert r["unknown_share"] is None
            assert r["drift"] == pytest.approx(want) and r["n_quotes"] == len(q)


def test_review_jobs_on_the_tables(spark, folder):
    factors = review.rating_factors(spark, folder).collect()
    assert {r["model"] for r in factors} == {config.FREQ_GLM, config.SEV_GLM}
    assert all(r["factor_low"] <= r["factor"] <= r["factor_high"] for r in factors if r["std_error"] is not None)
    rows = review.quote_drift(spark, folder).collect()
    assert len(rows) % 15 == 0 and all(0 <= r["drift"] <= 1 for r in rows)
    assert sum(r["win_share"] for r in review.confirm_best_pair(spark, folder).collect()) == pytest.approx(1)
