"""Hand-worked quantiles, premiums and fit measures; all rows are made up."""

import math

import pytest
from pyspark.sql import functions as F

from tarifflow.functions.quantiles import exact_quantiles_of
from tarifflow.operators import encoding, evaluation

SCORED = "exposure double, actual_loss_cost double, f_GLM double, f_LGBM double, s_GLM double, s_LGBM double"
ROWS = [(1.0, 0.0, 0.1, 0.2, 1000.0, 500.0), (0.5, 400.0, 0.3, 0.1, 2000.0, 1000.0), (1.0, 90.0, 0.2, 0.2, 500.0, 400.0),
        (1.0, 70.0, None, 0.2, 500.0, 400.0)]


def test_quantiles_of_several_columns_in_one_search(spark):
    df = spark.range(6000).select((F.col("id") % 7).alias("few"), (-F.col("id") * F.col("id")).alias("many"),
                                  F.lit(None).cast("double").alias("none"), F.when(F.col("id") == 3, 8.0).alias("one"))
    qs = [0.0, 0.25, 0.999, 1.0]
    found = exact_quantiles_of(df, ["few", "none", "many", "one"], qs, max_collect=500)
    for name, values in (("few", [i % 7 for i in range(6000)]), ("many", [-i * i for i in range(6000)]), ("one", [8.0])):
        values.sort()
        for q, got in zip(qs, found[name]):
            k = math.floor(q * (len(values) - 1))
            upper = values[min(k + 1, len(values) - 1)]
            assert got == pytest.approx(values[k] + (q * (len(values) - 1) - k) * (upper - values[k]))
    assert found["none"] == [None] * 4


def test_quantiles_far_apart_do_not_bring_back_the_values_between_them(spark):
    df = spark.range(20000).select(F.pow("id", F.lit(2)).alias("a"), (3.0 * F.col("id")).alias("b"))
    found = exact_quantiles_of(df, ["a", "b"], [0.25, 0.75, 0.99], max_collect=400)
    at = [q * 19999 for q in (0.25, 0.75, 0.99)]
    assert found["b"] == pytest.approx([3 * x for x in at])
    lower = [math.floor(x) for x in at]
    assert found["a"] == pytest.approx([k * k + (x - k) * (2 * k + 1) for x, k in zip(at, lower)])


def test_models_are_compared_by_hand_worked_values(spark):
    df = spark.createDataFrame([(0, 0.5, 1.0), (2, 1.0, 1.0), (1, None, 1.0)], "claim_nb int, mu_GLM double, mu_LGBM double")
    found = {(r["model"], r["metric"]): r["value"] for r in evaluation.comparison_from(evaluation.frequency_sums(df)).collect()}
    assert found == pytest.approx({("GLM", "rmse"): math.sqrt(1.25 / 2), ("GLM", "deviance"): 2 * (0.5 + 2 * math.log(2) - 1),
                                   ("LGBM", "rmse"): 1.0, ("LGBM", "deviance"): 2 * (1 + 2 * math.log(2) - 1)})
    df = spark.createDataFrame([(100.0, 200.0, 100.0), (50.0, 100.0, 100.0)], "avg_claim_amount double, mu_GLM double, mu_LGBM double")
    found = {(r["model"], r["metric"]): r["value"] for r in evaluation.comparison_from(evaluation.severity_sums(df)).collect()}
    assert found == pytest.approx({("GLM", "log_rmse"): math.log(2), ("GLM", "deviance"): 4 * (math.log(2) - 0.5),
                                   ("LGBM", "log_rmse"): math.log(2) / math.sqrt(2), ("LGBM", "deviance"): 2 * (math.log(2) - 0.5)})


def test_thousands_of_levels_are_coded(spark):
    """Levels sort by code point; the holdout has unseen and missing ones."""
    train = spark.range(20000).select(F.concat(F.lit("L"), F.col("id") % 5000).alias("brand"), F.lit("x").alias("gas"))
    rows = [("L4999", "x"), ("L0", "é"), ("M", None), (None, "x")]
    coded = encoding.with_level_codes(spark.createDataFrame(rows, "brand string, gas string"),
                                      encoding.level_table(train, ["brand", "gas"]), ["brand", "gas"])
    order = sorted(f"L{i}" for i in range(5000))
    assert {(r["brand"], r["gas"]): (r["brand_code"], r["gas_code"]) for r in coded.collect()} == {
        ("L4999", "x"): (order.index("L4999"), 0), ("L0", "é"): (0, -1), ("M", None): (-1, None), (None, "x"): (None, 0)}
