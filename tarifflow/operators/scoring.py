"""Scoring with deployed GLMs and tree ensembles.

A GLM becomes ``exp`` of a linear expression in whole-stage generated code.  A
tree ensemble, whatever its size, is compiled to leaf masks that score Arrow
batches of its features.  Neither needs a shuffle, and both score a single
quote exactly as they score a whole portfolio.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators.tree_masks import TreeMasks
from tarifflow.sources.model_tables import Booster, Glm

# Map key standing for a NULL category, so a lookup reads its column once.
NULL_KEY = "\u0000"


def _level_map(mapping: dict) -> Column:
    items = []
    for level, value in sorted(mapping.items()):
        items += [F.lit(level), F.lit(float(value))]
    return F.create_map(*items) if items else None


def level_value(c: Column, mapping: dict, default: float) -> Column:
    """``mapping[c]`` or ``default`` when no level matches (NULL included).

    A single map lookup references the column once, so an expensive cleaned
    column is never copied into a chain of comparisons by the optimizer.
    """
    m = _level_map(mapping)
    if m is None:
        return F.lit(float(default))
    return F.coalesce(F.try_element_at(m, c), F.lit(float(default)))


def level_code(c: Column, mapping: dict) -> Column:
    """Ordinal code as double: -1 for an unseen level, NULL for a NULL level."""
    m = _level_map({**mapping, NULL_KEY: float("nan")})
    code = F.coalesce(F.try_element_at(m, F.coalesce(c, F.lit(NULL_KEY))), F.lit(-1.0))
    return F.nanvl(code, F.lit(None).cast("double"))


def glm_linear_predictor(glm: Glm) -> Column:
    """const + numeric terms + the estimate of each category's level (0 if none)."""
    terms = [F.lit(float(glm.const))]
    for feature, est in glm.numeric.items():
        terms.append(F.col(feature).cast("double") * F.lit(float(est)))
    for feature, levels in glm.levels.items():
        terms.append(level_value(F.col(feature), levels, 0.0))
    return reduce(lambda a, b: a + b, terms)


def tree_inputs(booster: Booster) -> dict[str, Column]:
    """Numeric features as doubles; categories as codes (-1 unseen, NULL kept)."""
    out = {}
    for f in booster.feature_cols:
        c = F.col(f)
        if f in booster.levels or f in config.CATEGORICAL_FEATURES:
            out[f] = level_code(c, booster.levels.get(f, {}))
        else:
            out[f] = c.cast("double")
    return out


def feature_struct(booster: Booster) -> Column:
    """The booster's inputs as one column for a scorer, where NaN stands for a missing value.

    A value that is itself NaN exceeds every threshold, as infinity does.
    """
    inputs = tree_inputs(booster)
    return F.struct(*[F.nanvl(inputs[f], F.lit(float("inf"))).alias(f"x{i}") for i, f in enumerate(booster.feature_cols)])


def added_scores(spark: SparkSession, trees: TreeMasks, raw: Column, features: Column) -> Column:
    """``raw`` plus the leaf values of all trees.  Only these inputs leave the JVM, and one score comes back."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def add(raw: pd.Series, x: pd.DataFrame) -> pd.Series:
        return pd.Series(shared.value.add_scores(x.to_numpy(dtype=float, na_value=np.nan), raw.to_numpy()))

    return add(raw, features)


def with_booster_score(df: DataFrame, booster: Booster, out: str = "raw_score") -> DataFrame:
    """Append the raw (log-scale) booster score as column ``out``."""
    score = added_scores(df.sparkSession, TreeMasks(booster), F.lit(float(booster.base_score)), feature_struct(booster))
    return df.withColumn(out, score)


def predict_glm_frequency(mart: DataFrame, glm: Glm) -> DataFrame:
    xb = glm_linear_predictor(glm)
    return mart.select("policy_id", F.exp(xb).alias("annual_rate"),
                       F.exp(xb + F.col("log_exposure")).alias("expected_claims"))


def predict_glm_severity(mart: DataFrame, glm: Glm) -> DataFrame:
    return mart.select("policy_id", F.exp(glm_linear_predictor(glm)).alias("expected_cost"))


def predict_boosted_frequency(mart: DataFrame, booster: Booster) -> DataFrame:
    s = with_booster_score(mart, booster)
    return s.select("policy_id", F.exp("raw_score").alias("annual_rate"),
                    (F.exp("raw_score") * F.col("exposure")).alias("expected_claims"))


def predict_boosted_severity(mart: DataFrame, booster: Booster) -> DataFrame:
    s = with_booster_score(mart, booster)
    return s.select("policy_id", F.exp("raw_score").alias("expected_cost"))


def with_all_predictions(mart: DataFrame, freq_glm: Glm, freq_gbm: Booster,
                         sev_glm: Glm, sev_gbm: Booster) -> DataFrame:
    """Add f_GLM, f_LGBM (annual rates) and s_GLM, s_LGBM (costs) in one pass."""
    df = mart.withColumns({
        "f_GLM": F.exp(glm_linear_predictor(freq_glm)),
        "s_GLM": F.exp(glm_linear_predictor(sev_glm)),
    })
    df = with_booster_score(df, freq_gbm, "_f_raw")
    df = with_booster_score(df, sev_gbm, "_s_raw")
    return df.withColumn("f_LGBM", F.exp("_f_raw")).withColumn(
        "s_LGBM", F.exp("_s_raw")).drop("_f_raw", "_s_raw")


def pair_scores(df: DataFrame, bundle, combination: str) -> DataFrame:
    """Only the pair's two models: annual frequency and cost per claim."""
    freq_kind, sev_kind = combination.split(" x ")
    if freq_kind == "GLM":
        df = df.withColumn("expected_claim_freq",
                           F.exp(glm_linear_predictor(bundle.glm(config.FREQ_GLM))))
    else:
        df = with_booster_score(df, bundle.booster(config.FREQ_GBM), "_f_raw").withColumn(
            "expected_claim_freq", F.exp("_f_raw")).drop("_f_raw")
    if sev_kind == "GLM":
        df = df.withColumn("expected_claim_cost",
                           F.exp(glm_linear_predictor(bundle.glm(config.SEV_GLM))))
    else:
        df = with_booster_score(df, bundle.booster(config.SEV_GBM), "_s_raw").withColumn(
            "expected_claim_cost", F.exp("_s_raw")).drop("_s_raw")
    return df
