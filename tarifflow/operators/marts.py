"""Frequency and severity modelling tables and the shared holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.columns import derived_features, is_holdout

FEATURE_SELECT = [
    "veh_power", "veh_age", "veh_brand", "veh_gas", "driv_age", "bonus_malus",
    "age_x_bonus", "area", "log_density", "region", "is_young_driver",
    "is_senior_driver", "has_malus", "is_old_vehicle", "is_high_power",
]


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(derived_features())


def frequency_mart(policy_claims: DataFrame) -> DataFrame:
    """Every staged policy with claim count, exposure offset and the features."""
    return _with_features(policy_claims).select(
        "policy_id", "claim_nb", "exposure",
        F.log("exposure").alias("log_exposure"),
        *FEATURE_SELECT, "claimnb_corrupted",
    )


def severity_mart(policy_claims: DataFrame) -> DataFrame:
    """Policies with a positive average claim, their totals and the features."""
    avg = F.col("avg_claim_amount")
    return (_with_features(policy_claims)
            .filter((F.col("has_claim") == 1) & avg.isNotNull() & (avg > 0))
            .select("policy_id", "avg_claim_amount", "total_claim_amount", "claim_nb",
                    *FEATURE_SELECT, "n_large_claims",
                    F.when(F.col("n_large_claims") > 0, F.lit(1)).otherwise(F.lit(0))
                     .alias("has_large_claim")))


def with_split(df: DataFrame, key: str = "policy_id", seed: int = config.SPLIT_SEED,
               percent: int = config.HOLDOUT_PERCENT) -> DataFrame:
    """Add ``is_holdout``; the side depends on the key only, shared by both marts."""
    return df.withColumn("is_holdout", is_holdout(key, seed, percent))


def complete_features(df: DataFrame, features=config.FEATURES) -> DataFrame:
    """Rows with no NULL among the model features."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.filter(cond)


def claim_rate_label(freq_mart: DataFrame) -> DataFrame:
    """Claims per year at risk, the boosted frequency label."""
    return freq_mart.select("policy_id",
                            (F.col("claim_nb") / F.col("exposure")).alias("claim_rate"))
