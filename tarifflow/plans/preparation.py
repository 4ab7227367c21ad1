"""Data-preparation jobs: ingest, staging, marts, profiles and data tests.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the delivered
``policies`` and ``claims`` extracts as ``<name>.parquet``.  Jobs that store
tables write under ``store`` (default: the session's store folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.quantiles import exact_quantiles
from tarifflow.operators import claims as claim_ops
from tarifflow.operators import marts, quality, staging
from tarifflow.plans.relations import Relations, delivered_staged
from tarifflow.session import store_dir
from tarifflow.sources import raw
from tarifflow.sources.store import read_table, row_counts, write_table


# --- ingest -----------------------------------------------------------------

def ingest_raw_tables(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Read both extracts, flag the unreliable block, store raw_freq and raw_sev."""
    root = store or store_dir(spark, data_dir)
    rel = Relations.load(spark, data_dir)
    counts = {"raw_freq": write_table(rel.raw_freq, root, "raw_freq"),
              "raw_sev": write_table(rel.raw_sev, root, "raw_sev")}
    return row_counts(spark, counts)


def flag_corrupt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.flag_corrupt_counts(raw.load_policies(spark, data_dir)).select(
        "IDpol", "ClaimNb", "claimnb_corrupted")


def write_policies_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the policy extract as delivered under the name 'policies' and report the rows."""
    root = store or store_dir(spark, data_dir)
    n = write_table(spark.read.parquet(raw.table_path(data_dir, "policies")), root, "policies")
    return row_counts(spark, {"policies": n})


# --- staging and marts ----------------------------------------------------

def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.normalize_categories(raw.load_policies(spark, data_dir))


def stage_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Relations.load(spark, data_dir).stg_policies


def claim_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    p99 = staging.claim_percentile(raw.load_claims(spark, data_dir))
    return spark.createDataFrame([(p99,)], "p99 double")


def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return Relations.load(spark, data_dir).stg_claims


def claims_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return Relations.load(spark, data_dir).claim_totals


def reconcile_claim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = Relations.load(spark, data_dir)
    return claim_ops.reconcile_claim_count(delivered_staged(spark, data_dir), rel.stg_claims)


def policy_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return Relations.load(spark, data_dir).int_policy_claims


def frequency_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return Relations.load(spark, data_dir).mart_freq


def severity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return Relations.load(spark, data_dir).mart_sev


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Relations.load(spark, data_dir).split_freq().select("policy_id", "is_holdout")


def claim_rate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.claim_rate_label(Relations.load(spark, data_dir).mart_freq)


def build_marts(rel: Relations, root: str) -> dict[str, int]:
    """Staging as views, then store the joined relation and both marts.

    Policies are read once for it; claims, the far smaller extract, once more to count them.
    The marts are built from the stored join, which cuts the lineage.
    """
    spark = rel.raw_freq.sparkSession
    stg_p, stg_c = rel.stg_policies, rel.stg_claims
    stg_p.createOrReplaceTempView("stg_policies")
    stg_c.createOrReplaceTempView("stg_claims")
    joined = claim_ops.policy_claims(stg_p, claim_ops.claims_per_policy(stg_c))
    counts = {"int_policy_claims": write_table(joined, root, "int_policy_claims")}
    # The join keeps each staged policy once.
    counts["stg_policies"] = counts["int_policy_claims"]
    counts["stg_claims"] = stg_c.count()
    stored = read_table(spark, root, "int_policy_claims")
    counts["mart_freq_features"] = write_table(marts.frequency_mart(stored), root,
                                               "mart_freq_features")
    counts["mart_sev_features"] = write_table(marts.severity_mart(stored), root,
                                              "mart_sev_features")
    return counts


def build_feature_marts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The cleaning chain from raw extracts to both marts, storing each table."""
    root = store or store_dir(spark, data_dir)
    counts = build_marts(Relations.load(spark, data_dir), root)
    order = ["stg_policies", "stg_claims", "int_policy_claims",
             "mart_freq_features", "mart_sev_features"]
    return row_counts(spark, {k: counts[k] for k in order})


# --- profiles -------------------------------------------------------------

def profile_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    p = raw.load_policies(spark, data_dir)
    return p.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(config.POLICY_COLUMNS)).alias("n_columns"),
        F.min("ClaimNb").alias("min_claim_nb"), F.max("ClaimNb").alias("max_claim_nb"),
        F.min("Exposure").alias("min_exposure"), F.max("Exposure").alias("max_exposure"),
        F.count_if(F.col("IDpol") <= config.CORRUPT_ID_MAX).alias("n_corrupt"),
    )


def profile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    c = raw.load_claims(spark, data_dir)
    return c.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(config.CLAIM_COLUMNS)).alias("n_columns"),
        F.min("ClaimAmount").alias("min_amount"), F.max("ClaimAmount").alias("max_amount"),
        F.count_distinct("IDpol").alias("n_policies"),
    )


def profile_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Relations.load(spark, data_dir).mart_freq
    return m.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("claim_nb").cast("double")).alias("mean_claim_nb"),
        F.avg(F.when(F.col("claim_nb") == 0, 1.0).otherwise(0.0)).alias("share_no_claim"),
    )


def profile_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Relations.load(spark, data_dir).mart_sev.select("avg_claim_amount").cache()
    try:
        stats = m.agg(F.count(F.lit(1)).alias("n"), F.avg("avg_claim_amount").alias("mean"),
                      F.max("avg_claim_amount").alias("max")).first()
        median = exact_quantiles(m, "avg_claim_amount", [0.5])[0]
    finally:
        m.unpersist()
    return spark.createDataFrame(
        [(stats["n"], stats["mean"], median, stats["max"])],
        "n_rows bigint, mean_avg_claim double, median_avg_claim double, max_avg_claim double")


# --- data tests -------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = Relations.load(spark, data_dir)
    freq = quality.null_rows(rel.raw_freq, "raw_freq", ["IDpol", "Exposure", "ClaimNb"], "IDpol")
    sev = quality.null_rows(rel.raw_sev, "raw_sev", ["IDpol", "ClaimAmount"], "IDpol")
    return freq.unionByName(sev)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(raw.load_policies(spark, data_dir), "IDpol")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    ipc = Relations.load(spark, data_dir).int_policy_claims
    return quality.unaccepted_values(ipc, "has_claim", [0, 1])


def check_orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_ops.orphan_claims(raw.load_claims(spark, data_dir),
                                   raw.load_policies(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build and store the marts, then run all 29 declared tests."""
    root = store or store_dir(spark, data_dir)
    rel = Relations.load(spark, data_dir)
    build_marts(rel, root)
    relations = {
        "raw_freq": rel.raw_freq, "raw_sev": rel.raw_sev,
        "stg_policies": rel.stg_policies, "stg_claims": rel.stg_claims,
        "int_policy_claims": read_table(spark, root, "int_policy_claims"),
        "mart_freq_features": read_table(spark, root, "mart_freq_features"),
        "mart_sev_features": read_table(spark, root, "mart_sev_features"),
    }
    return quality.quality_report(relations)
