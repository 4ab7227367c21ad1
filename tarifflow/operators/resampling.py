"""Model pairs compared on resampled policies.

A resample draws as many policies as there are, with replacement, and takes all
rows of each draw.  Policies lie in groups by a hash of their id.  How many
draws fall into each group is drawn first, then every group draws on its own,
so resamples are exact and no task holds more than one group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators import premium

# Policies of one group, and the most groups; both only share out the work.
GROUP_POLICIES = 20_000
MOST_GROUPS = 4096
RESULT = "combination string, rmse double, rmse_gap double, win_share double, gap_sd double"


def policy_errors(scored: DataFrame) -> DataFrame:
    """Per policy, its rows and the summed squared premium error of each pair."""
    gap = lambda c: F.pow(F.col("actual_loss_cost") - premium.pair_premium(c), 2)
    return premium.all_pairs_present(scored).groupBy("policy_id").agg(
        F.count("*").alias("n_rows"), *[F.sum(gap(c)).alias(f"squares{i}") for i, c in enumerate(config.COMBINATIONS)])


def resampled_sums(errors: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Per resample, the sums of all columns of ``errors`` but policy_id over the policies drawn."""
    names = [c for c in errors.columns if c != "policy_id"]
    groups = min(MOST_GROUPS, 1 + errors.count() // GROUP_POLICIES)
    grouped = errors.withColumn("part", F.pmod(F.xxhash64("policy_id"), F.lit(groups)).cast("int"))
    sizes = np.zeros(groups, dtype=int)
    for part, n in grouped.groupBy("part").count().collect():
        sizes[part] = n
    draws = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / max(1, sizes.sum()), size=resamples)
    shared = errors.sparkSession.sparkContext.broadcast(draws)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        values = rows.sort_values("policy_id")[names].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, part])
        times = (np.bincount(rng.integers(0, len(values), n), minlength=len(values)) for n in shared.value[:, part])
        sums = pd.DataFrame([t @ values for t in times], columns=names)
        return sums.assign(resample=range(resamples))

    schema = ", ".join(["resample int", *[f"{n} double" for n in names]])
    return (grouped.groupBy("part").applyInPandas(draw, schema).groupBy("resample")
            .agg(*[F.sum(n).alias(n) for n in names]))


def confirm_best_pair(scored: DataFrame, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """Per pair: its RMSE, how far it is behind, how often it wins and how much the gap varies.

    Without rows all numbers are null.
    """
    spark = scored.sparkSession
    errors = policy_errors(scored)
    columns = ["n_rows", *[f"squares{i}" for i in range(len(config.COMBINATIONS))]]
    whole = errors.agg(*[F.sum(c) for c in columns]).first()
    if not whole[0]:
        return spark.createDataFrame([(c, None, None, None, None) for c in config.COMBINATIONS], RESULT)
    rmse = np.sqrt(np.array(whole[1:]) / whole[0])
    # One row a resample, whatever the number of policies.
    drawn = np.array([tuple(r) for r in resampled_sums(errors, resamples, seed).select(*columns).collect()])
    again = np.sqrt(drawn[:, 1:] / drawn[:, :1])
    best = rmse.argmin()
    wins = np.bincount(again.argmin(axis=1), minlength=len(rmse)) / resamples
    spread = (again - again[:, [best]]).std(axis=0)
    return spark.createDataFrame(list(zip(config.COMBINATIONS, *[v.tolist() for v in (rmse, rmse - rmse[best], wins, spread)])), RESULT)
