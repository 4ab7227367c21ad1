"""Publishing marts that pass every data test, with bad deliveries set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.operators import quality
from tarifflow.plans.preparation import build_marts
from tarifflow.plans.relations import Relations
from tarifflow.session import store_dir
from tarifflow.sources.store import read_table, write_group, write_table

MARTS = ["mart_freq_features", "mart_sev_features"]


def judged_policies(policies: DataFrame) -> DataFrame:
    """Every row with its ``outcome``: null_value, repeat, conflict or kept.

    Equal rows are counted first and written out again after, so a row delivered very often
    never meets in one task.
    """
    missing = F.col("IDpol").isNull() | F.col("Exposure").isNull() | F.col("ClaimNb").isNull()
    distinct = policies.filter(~missing).groupBy(*policies.columns).agg(F.count("*").alias("copies"))
    several = distinct.groupBy("IDpol").agg((F.count("*") > 1).alias("several"))
    first = F.when(F.col("several"), "conflict").otherwise("kept")
    outcomes = F.concat(F.array(first), F.array_repeat(F.lit("repeat"), (F.col("copies") - 1).cast("int")))
    judged = distinct.join(several, "IDpol").select(*policies.columns, F.explode(outcomes).alias("outcome"))
    return judged.unionByName(policies.filter(missing).withColumn("outcome", F.lit("null_value")))


def judged_claims(claims: DataFrame, kept_policies: DataFrame) -> DataFrame:
    """Every row with its ``outcome``: null_value, orphan or kept.  Equal rows are separate claims."""
    known = kept_policies.select("IDpol", F.lit(True).alias("known"))
    outcome = F.when(F.col("ClaimAmount").isNull(), "null_value").when(F.col("known"), "kept").otherwise("orphan")
    return claims.join(known, "IDpol", "left").select(*claims.columns, outcome.alias("outcome"))


def publish_checked_marts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Set aside rows that break the raw data tests, rebuild both marts from the rest, and replace
    the published marts once all declared tests pass; otherwise they stay and an error names the tests."""
    root = store or store_dir(spark, data_dir)
    delivered = Relations.load(spark, data_dir)
    write_table(judged_policies(delivered.raw_freq), root, "judged_policies")
    policies = read_table(spark, root, "judged_policies")
    kept = policies.filter("outcome = 'kept'").drop("outcome")
    write_table(judged_claims(delivered.raw_sev, kept), root, "judged_claims")
    claims = read_table(spark, root, "judged_claims")

    rel, trial = Relations(kept, claims.filter("outcome = 'kept'").drop("outcome")), f"{root}/unpublished"
    counts = build_marts(rel, trial)
    rebuilt = {name: read_table(spark, trial, name) for name in ["int_policy_claims", *MARTS]}
    report = quality.quality_report({"raw_freq": rel.raw_freq, "raw_sev": rel.raw_sev, "stg_policies": rel.stg_policies,
                                     "stg_claims": rel.stg_claims, **rebuilt})
    failed = [f"{r['table_name']}.{r['column_name']} {r['check_name']}" for r in report.filter("failures > 0").collect()]
    if failed:
        raise ValueError(f"marts not published, failed tests: {', '.join(failed)}")
    write_group({name: rebuilt[name] for name in MARTS}, root, "published_marts")
    outcomes = [df.groupBy("outcome").agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "outcome", "n_rows")
                for name, df in (("policies", policies), ("claims", claims))]
    built = spark.createDataFrame([(m, "built", counts[m]) for m in MARTS], "table_name string, outcome string, n_rows bigint")
    return outcomes[0].unionByName(outcomes[1]).unionByName(built)
