"""Per-policy claim totals and the policy-claim join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow import config

# Bits that tell policies without claims: few of these pass for others up to tens of millions of claimants.
CLAIM_BITS = 2**27


def claims_per_policy(staged_claims: DataFrame) -> DataFrame:
    """Count and sum staged claims per policy.

    All aggregates are algebraic, so Spark combines them map-side before the
    shuffle; a policy holding a large share of the claims (a fleet) reaches
    the reducer as one partial row per map task, not as its raw rows.
    """
    return staged_claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.sum("claim_amount_raw").alias("total_claim_amount_raw"),
        F.avg("claim_amount").alias("avg_claim_amount"),
        F.max("claim_amount_raw").alias("max_claim_amount"),
        F.sum("is_large_claim").cast("bigint").alias("n_large_claims"),
    )


def mark_claimants(policies: DataFrame, totals: DataFrame) -> DataFrame:
    """``policies`` with ``may_have_claims``, which is false only for ids that ``totals`` doesn't hold.

    Every id in ``totals`` sets one of ``CLAIM_BITS`` bits, kept as numbers of 64 bits.  Their table
    has a bounded size, so it goes to the policies and these stay where they are.
    """
    place = F.pmod(F.xxhash64(F.col("policy_id").cast("bigint")), F.lit(CLAIM_BITS))
    number, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    bits = totals.groupBy(number.alias("_number")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    return policies.withColumn("_number", number).join(F.broadcast(bits), "_number", "left").select(
        *policies.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias("may_have_claims"))


def policy_claims(staged_policies: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join of staged policies to claim totals, recount and fill.

    Flagged policies take the recovered claim count (0 if none); the others
    keep their own.  Claims of unknown policies vanish in the left join.
    Most policies have no claims and aren't moved for the join.
    """
    t = totals.withColumn("_matched", F.lit(1))
    marked = mark_claimants(staged_policies, totals)
    j = marked.filter("may_have_claims").join(t, "policy_id", "left").unionByName(
        marked.filter("not may_have_claims"), allowMissingColumns=True)
    matched = F.col("_matched").isNotNull()
    return j.select(
        "policy_id", "exposure", "claimnb_corrupted",
        F.when(F.col("claimnb_corrupted") == 1, F.coalesce(F.col("n_claims"), F.lit(0)))
         .otherwise(F.col("claim_nb")).cast("bigint").alias("claim_nb"),
        F.coalesce(F.col("total_claim_amount"), F.lit(0.0)).alias("total_claim_amount"),
        F.coalesce(F.col("total_claim_amount_raw"), F.lit(0.0)).alias("total_claim_amount_raw"),
        F.col("avg_claim_amount"),
        F.col("max_claim_amount"),
        F.coalesce(F.col("n_large_claims"), F.lit(0)).cast("bigint").alias("n_large_claims"),
        F.when(matched, F.lit(1)).otherwise(F.lit(0)).alias("has_claim"),
        "veh_power", "veh_age", "veh_brand", "veh_gas", "driv_age",
        "bonus_malus", "area", "log_density", "region",
    )


def reconcile_claim_count(staged: DataFrame, staged_claims: DataFrame,
                          id_max: int = config.CORRUPT_ID_MAX) -> DataFrame:
    """Delivered against recovered claim counts for the unreliable block.

    ``staged`` is the staged policy relation carrying ``delivered_claim_nb``
    (the count before zeroing), so repeated ids keep their own values.  Only
    claims of ids in the block are counted, which keeps the shuffle small.
    """
    n = (staged_claims.filter(F.col("policy_id") <= F.lit(id_max))
         .groupBy("policy_id").agg(F.count(F.lit(1)).alias("recounted_claim_nb")))
    return (staged.filter(F.col("claimnb_corrupted") == 1)
            .join(n, "policy_id", "left")
            .select("policy_id", "delivered_claim_nb",
                    F.coalesce(F.col("recounted_claim_nb"), F.lit(0)).cast("bigint")
                     .alias("recounted_claim_nb")))


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claim rows whose IDpol matches no policy row (anti join)."""
    ids = policies.select("IDpol")
    return claims.join(ids, "IDpol", "left_anti").select("IDpol", "ClaimAmount")
