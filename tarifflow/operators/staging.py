"""Staged policies and claims: filtering, clamping and the large-claim cap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.columns import (capped_bonus_malus, clamped_exposure,
                                         clean_code, log_density)
from tarifflow.functions.quantiles import exact_quantiles


def normalize_categories(policies: DataFrame) -> DataFrame:
    """Trim all edge white space; upper-case brand, fuel and area, not region."""
    return policies.select(
        "IDpol",
        clean_code("VehBrand").alias("veh_brand"),
        clean_code("VehGas").alias("veh_gas"),
        clean_code("Area").alias("area"),
        clean_code("Region", upper=False).alias("region"),
    )


def stage_policies(flagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Policies at risk with clamped values, cleaned codes and log density.

    ``flagged`` is the raw policy relation after the corrupt-count flagging.
    Rows keep their multiplicity; a NULL exposure drops the row.  Columns
    named in ``keep`` pass through unchanged after the staged ones.
    """
    return (flagged
            .filter(F.col("Exposure") > 0)
            .select(
                F.col("IDpol").alias("policy_id"),
                clamped_exposure("Exposure").alias("exposure"),
                F.coalesce(F.greatest(F.col("ClaimNb"), F.lit(0)), F.lit(0)).alias("claim_nb"),
                F.col("claimnb_corrupted"),
                F.col("VehPower").alias("veh_power"),
                F.col("VehAge").alias("veh_age"),
                clean_code("VehBrand").alias("veh_brand"),
                clean_code("VehGas").alias("veh_gas"),
                F.col("DrivAge").alias("driv_age"),
                capped_bonus_malus("BonusMalus").alias("bonus_malus"),
                clean_code("Area").alias("area"),
                log_density("Density").alias("log_density"),
                clean_code("Region", upper=False).alias("region"),
                *keep,
            ))


def positive_claims(claims: DataFrame) -> DataFrame:
    """Claims with a positive amount (NULL, NaN, zero and negative dropped)."""
    amount = F.col("ClaimAmount")
    return claims.filter(amount.isNotNull() & ~F.isnan(amount) & (amount > 0))


def claim_percentile(claims: DataFrame,
                     q: float = config.LARGE_CLAIM_QUANTILE) -> float | None:
    """Exact interpolated quantile of positive claim amounts (None if none)."""
    return exact_quantiles(positive_claims(claims), "ClaimAmount", [q])[0]


def stage_claims(claims: DataFrame, p99: float | None = None) -> DataFrame:
    """Positive claims capped at the p99 threshold, with a large-claim flag.

    The threshold is one scalar, computed by a distributed selection and
    attached as a literal, so no join is needed to put it on every row.
    """
    if p99 is None:
        p99 = claim_percentile(claims)
    thr = F.lit(p99).cast("double")
    raw = F.col("ClaimAmount")
    return positive_claims(claims).select(
        F.col("IDpol").alias("policy_id"),
        raw.alias("claim_amount_raw"),
        F.least(raw, thr).alias("claim_amount"),
        F.when(raw > thr, F.lit(1)).otherwise(F.lit(0)).alias("is_large_claim"),
        thr.alias("p99_threshold"),
    )
