"""Model scoring, attribution, GLM fits and boosting against brute force."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tarifflow import config
from tarifflow.operators import  evaluation, scoring
from tarifflow.plans.relations import Relations
from tarifflow.sources.model_tables import Booster, Tree, load_bundle


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.001"


def _walk(tree: Tree, x: dict) -> float:
    n = 0
    while tree.nodes[n]["feature"] is not None:
        nd = tree.nodes[n]
        v = x[nd["feature"]]
        left = nd["default_left"] if v is None else v <= nd["threshold"]
        n = nd["left"] if left else nd["right"]
    return tree.nodes[n]["value"]


def test_tree_expressions_match_python_walk(spark, sf001):
    booster = load_bundle(spark, sf001).booster("freq_gbm")
    mart = Relations.load(spark, sf001).mart_freq
    inputs = scoring.tree_inputs(booster)
    rows = mart.select("policy_id", *[inputs[f].alias(f) for f in booster.feature_cols]) \
               .orderBy("policy_id").limit(300).collect()
    scored = {r["policy_id"]: r["raw_score"] for r in
              scoring.with_booster_score(mart, booster).select("policy_id", "raw_score").collect()}
    for r in rows:
        want = booster.base_score + sum(_walk(t, r.asDict()) for t in booster.trees)
        assert scored[r["policy_id"]] == pytest.approx(want, abs=1e-12)


def test_damaged_branches_give_no_score(spark):
    split = {"feature": "veh_power", "threshold": 5.0, "left": 1, "right": 2, "default_left": True, "value": None, "cover": 3}
    leaf = {**dict.fromkeys(split), "value": 0.5}
    df = spark.createDataFrame([(4,), (6,), (None,)], "veh_power int")
    for nodes, want in [({0: split, 1: leaf}, {4: 1.5, 6: None, None: 1.5}),
                        ({0: {**split, "left": None}, 2: leaf}, {4: None, 6: 1.5, None: None}),
                        ({0: {**split, "threshold": None}, 1: {**leaf, "value": None}, 2: leaf}, {4: 1.5, 6: 1.5, None: None})]:
        booster = Booster("b", 1.0, ["veh_power"], {}, [Tree(nodes)])
        assert {r["veh_power"]: r["raw_score"] for r in scoring.with_booster_score(df, booster).collect()} == want


def random_booster(rng, leaf_counts, features=("veh_power", "density", "area")) -> Booster:
    """Trees with the given numbers of leaves, split at random."""
    trees = []
    for leaves in leaf_counts:
        nodes, open_nodes = {}, [0]
        while len(open_nodes) < leaves:
            n = open_nodes.pop(rng.integers(len(open_nodes)))
            left = len(nodes) + len(open_nodes) + 1
            nodes[n] = {"feature": features[rng.integers(len(features))], "threshold": float(rng.integers(-1, 12)), "left": left,
                        "right": left + 1, "default_left": bool(rng.integers(2)), "value": None, "cover": 1}
            open_nodes += [left, left + 1]
        for n in open_nodes:
            nodes[n] = {"feature": None, "threshold": None, "left": None, "right": None, "default_left": None,
                        "value": float(rng.normal()), "cover": 1}
        trees.append(Tree(nodes))
    return Booster("made_up", 0.25, list(features), {"area": {"A": 0, "B": 1, "C": 2}}, trees)


def test_trees_of_any_size_score_like_a_walk(spark):
    """Null, NaN, infinite and unseen values in made-up policies."""
    rng = np.random.default_rng(6)
    densities = [None, float("nan"), float("inf"), -float("inf"), 0.0, 3.0, 3.5, 11.0, 12.0]
    rows = [(i, None if i % 7 == 0 else int(rng.integers(-2, 13)), densities[rng.integers(9)], [None, "A", "B", "C", "Z"][rng.integers(5)])
            for i in range(700)]
    df = spark.createDataFrame(rows, "policy_id long, veh_power int, density double, area string")
    for sizes in ([], [1], [2, 64, 65], [200, 3, 1, 129], rng.integers(1, 16, 300).tolist()):
        booster = random_booster(rng, sizes)
        scored = {r["policy_id"]: r["raw_score"] for r in scoring.with_booster_score(df, booster).collect()}
        for i, power, density, area in rows:
            code = None if area is None else {"A": 0, "B": 1, "C": 2}.get(area, -1)
            want = 0.25
            for tree in booster.trees:
                want += _walk(tree, {"veh_power": power, "density": density, "area": code})
            assert scored[i] == want


def test_rounds_after_the_stop_are_not_evaluated(spark, monkeypatch):
    """Made-up boosters: a tree that helps, a tie, and trees that harm."""
    df = spark.createDataFrame([(5, 2.0)] * 10, "veh_power int, cost double")
    leaf = lambda v: Tree({0: {"feature": None, "value": v}})
    booster = Booster("m", 0.0, ["veh_power"], {}, [leaf(v) for v in [0.5, 0.0, -0.1, -0.1, -0.1, -0.1, 9.0, 9.0, 9.0]])
    asked = []
    whole = evaluation.TreeMasks
    monkeypatch.setattr(evaluation, "TreeMasks", lambda b, first, end: asked.append(first) or whole(b, first, end))
    losses = evaluation.round_losses(df, booster, "cost", "gamma", patience=3)
    raw = np.cumsum([0.5, 0.0, -0.1, -0.1, -0.1, -0.1])
    assert losses == pytest.approx((2 * np.exp(-raw) + raw).tolist()) and asked == [0, 3]
    table = evaluation.early_stopping_table(spark, "m", losses, patience=3).collect()
    assert [(r["round"], r["is_best"]) for r in table] == [(1, True), (2, False), (3, False), (4, False)]
    assert evaluation.round_losses(df.limit(0), booster, "cost", "gamma") == []


def _brute_shap(tree: Tree, features: list, x: dict) -> dict:
    """Shapley values of the cover-weighted conditional expectation, by enumeration."""
    used = sorted({nd["feature"] for nd in tree.nodes.values() if nd["feature"] is not None})

    def v(coalition):
        def rec(n):
            nd = tree.nodes[n]
            if nd["feature"] is None:
                return nd["value"]
            if nd["feature"] in coalition:
                val = x[nd["feature"]]
                left = nd["default_left"] if val is None else val <= nd["threshold"]
                return rec(nd["left"] if left else nd["right"])
            lc, rc = tree.nodes[nd["left"]]["cover"], tree.nodes[nd["right"]]["cover"]
            return (lc * rec(nd["left"]) + rc * rec(nd["right"])) / nd["cover"]
        return rec(0)

    k = len(used)
    out = {f: 0.0 for f in features}
    for f in used:
        others = [g for g in used if g != f]
        for size in range(k):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
                out[f] += w * (v(set(s) | {f}) - v(set(s)))
    return out


@pytest.fixture(scope="module")
def made_up_rows() -> pd.DataFrame:
    """Invented policies with a heavy-tailed cost, a claim count and a brand (B1) without claims."""
    rng = np.random.default_rng(5)
    n = 1200
    rows = pd.DataFrame({f: rng.integers(0, 9, n).astype(float) for f in config.NUMERIC_FEATURES})
    for f in config.CATEGORICAL_FEATURES:
        rows[f] = rng.choice(["B1", "B2", "B3"], n)
    first = config.NUMERIC_FEATURES[0]
    rows["cost"] = np.exp(5 + 0.2 * rows[first] + 1.5 * rng.normal(size=n))
    rows["claims"] = np.where(rows[config.CATEGORICAL_FEATURES[0]] == "B1", 0, rng.poisson(0.3, n))
    rows["hold"] = rng.random(n) < 0.3
    return rows
