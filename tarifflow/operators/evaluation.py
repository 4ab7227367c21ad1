"""Holdout comparison of GLM and booster, and round-by-round holdout loss."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions import metrics
from tarifflow.operators.scoring import added_scores, feature_struct
from tarifflow.operators.tree_masks import TreeMasks
from tarifflow.sources.model_tables import Booster


def _sums(holdout: DataFrame, target: str, y: Column, squares, deviance) -> DataFrame:
    both = F.col("mu_GLM").isNotNull() & F.col("mu_LGBM").isNotNull()
    models = ["GLM", "LGBM"]
    stats = holdout.filter(both).agg(F.count(F.lit(1)).alias("n"), *[
        F.sum(measure(y, f"mu_{m}")).alias(f"{name}_{m}") for m in models for name, measure in (("squares", squares), ("deviance", deviance))])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(target).alias("target"), F.lit(m).alias("model"), F.col("n"), F.col(f"squares_{m}").alias("squares"),
                 F.col(f"deviance_{m}").alias("deviance")) for m in models])))


def frequency_sums(holdout: DataFrame) -> DataFrame:
    """Sums per model that say all about its fit; those of several batches can be added.

    ``holdout`` has claim_nb, mu_GLM and mu_LGBM (expected claims).
    """
    return _sums(holdout, "frequency", F.col("claim_nb").cast("double"), metrics.squared_error, metrics.poisson_unit_deviance)


def severity_sums(holdout: DataFrame) -> DataFrame:
    """As ``frequency_sums``, of avg_claim_amount, mu_GLM and mu_LGBM (expected costs)."""
    return _sums(holdout, "severity", F.col("avg_claim_amount"), metrics.squared_log_error, metrics.gamma_unit_deviance)


def comparison_from(sums: DataFrame) -> DataFrame:
    """RMSE (of logarithms for severity) and deviance per target and model over everything summed."""
    error = F.when(F.col("target") == "frequency", "rmse").otherwise("log_rmse")
    total = sums.groupBy("target", "model").agg(
        F.sqrt(F.try_divide(F.sum("squares"), F.sum("n"))).alias("error"), F.sum("deviance").alias("deviance"))
    return total.select("target", "model", F.inline(F.array(
        F.struct(error.alias("metric"), F.col("error").alias("value")),
        F.struct(F.lit("deviance").alias("metric"), F.col("deviance").alias("value")))))


def _losses_after(rows: DataFrame, inputs: list[str], trees: TreeMasks, n_trees: int, family: str) -> list[float]:
    """Mean loss of the rows after each of the trees is added to their score ``raw``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, n = np.zeros(n_trees), 0
        for batch in batches:
            y, raw = batch["y"].to_numpy(), batch["raw"].to_numpy()
            n += len(batch)
            for i, values in enumerate(trees.leaf_values(batch[inputs].to_numpy(dtype=float, na_value=np.nan))):
                raw = raw + values
                # mu - y ln mu, or y / mu + ln mu
                sums[i] += (np.exp(raw) - y * raw if family == "poisson" else y * np.exp(-raw) + raw).sum()
        if n:
            yield pd.DataFrame({"i": np.arange(n_trees), "loss": sums, "n": n})

    means = rows.mapInPandas(run, "i int, loss double, n long").groupBy("i").agg((F.sum("loss") / F.sum("n")).alias("loss"))
    return [r["loss"] for r in means.orderBy("i").collect()]


def round_losses(df: DataFrame, booster: Booster, label: str, family: str, patience: int = 30) -> list[float]:
    """Mean holdout loss after each round, up to the block of ``patience`` rounds in which fitting stops.

    Each block of trees continues from the scores of the one before, and trees after the stop are
    never evaluated.  Without holdout rows there are no losses.
    """
    inputs = [f"x{i}" for i in range(len(booster.feature_cols))]
    rows = (df.filter(F.col(label).isNotNull())
            .select(F.col(label).cast("double").alias("y"), F.lit(booster.base_score).alias("raw"), feature_struct(booster).alias("x"))
            .select("y", "raw", "x.*").persist())
    spark, losses = df.sparkSession, []
    for first in range(0, len(booster.trees), patience):
        trees = TreeMasks(booster, first, first + patience)
        found = _losses_after(rows, inputs, trees, len(booster.trees[first:first + patience]), family)
        losses += found
        if not found or stop_rounds(losses, patience)[0] < len(losses):
            break
        before, rows = rows, rows.withColumn("raw", added_scores(spark, trees, F.col("raw"), F.struct(*inputs))).persist()
        rows.count()
        before.unpersist()
    rows.unpersist()
    return losses


def stop_rounds(losses: list[float], patience: int = 30) -> tuple[int, int]:
    """(rounds evaluated, best round) under early stopping with ``patience``."""
    best_round, best = 0, None
    evaluated = 0
    for r, loss in enumerate(losses, start=1):
        evaluated = r
        if best is None or loss < best:
            best, best_round = loss, r
        elif r - best_round >= patience:
            break
    return evaluated, best_round


def early_stopping_table(spark: SparkSession, model: str, losses: list[float],
                         patience: int = 30) -> DataFrame:
    evaluated, best_round = stop_rounds(losses, patience)
    rows = [(model, r, float(losses[r - 1]), r == best_round) for r in range(1, evaluated + 1)]
    return spark.createDataFrame(rows, "model string, round int, holdout_loss double, is_best boolean")
