"""The layered relations from raw extracts to the two feature marts.

raw_freq / raw_sev -> stg_policies / stg_claims -> int_policy_claims ->
mart_freq_features / mart_sev_features.  Built lazily; only the claim cap
is computed eagerly because every staged claim needs the same scalar.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.operators import claims as claim_ops
from tarifflow.operators import marts, staging
from tarifflow.sources import raw


def raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """raw_freq (flagged, with the delivered count kept) and raw_sev."""
    policies = raw.load_policies(spark, data_dir)
    return raw.flag_corrupt_counts(policies), raw.load_claims(spark, data_dir)


@dataclass
class Relations:
    raw_freq: DataFrame
    raw_sev: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Relations":
        return cls(*raw_tables(spark, data_dir))

    @cached_property
    def p99(self) -> float | None:
        return staging.claim_percentile(self.raw_sev)

    @property
    def stg_policies(self) -> DataFrame:
        return staging.stage_policies(self.raw_freq)

    @property
    def stg_claims(self) -> DataFrame:
        return staging.stage_claims(self.raw_sev, self.p99)

    @property
    def claim_totals(self) -> DataFrame:
        return claim_ops.claims_per_policy(self.stg_claims)

    @property
    def int_policy_claims(self) -> DataFrame:
        return claim_ops.policy_claims(self.stg_policies, self.claim_totals)

    @property
    def mart_freq(self) -> DataFrame:
        return marts.frequency_mart(self.int_policy_claims)

    @property
    def mart_sev(self) -> DataFrame:
        return marts.severity_mart(self.int_policy_claims)

    def split_freq(self) -> DataFrame:
        return marts.with_split(self.mart_freq)

    def split_sev(self) -> DataFrame:
        return marts.with_split(self.mart_sev)


@dataclass
class StoredMarts:
    """Both marts as stored; jobs that read them many times don't repeat the joins below them."""

    mart_freq: DataFrame
    mart_sev: DataFrame

    def split_freq(self) -> DataFrame:
        return marts.with_split(self.mart_freq)

    def split_sev(self) -> DataFrame:
        return marts.with_split(self.mart_sev)


def delivered_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged policies carrying the claim count as delivered (before zeroing)."""
    policies = raw.load_policies(spark, data_dir).withColumn(
        "delivered_claim_nb", F.col("ClaimNb"))
    return staging.stage_policies(raw.flag_corrupt_counts(policies),
                                  keep=("delivered_claim_nb",))
