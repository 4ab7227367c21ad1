"""Sketch-based summaries for very large tables.

Each is one pass with a mergeable sketch combined by partial aggregation:
no sort, no single-task buffer of all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators import premium, staging
from tarifflow.plans.pricing import _predict_all
from tarifflow.plans.relations import Relations
from tarifflow.sources import raw
from tarifflow.sources.model_tables import load_bundle

# Quantile sketch accuracy: rank error at most n / ACCURACY (here 0.0001 n).
ACCURACY = 10_000
# Target relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_claim_percentile(spark: SparkSession, data_dir: str,
                            q: float = config.LARGE_CLAIM_QUANTILE) -> DataFrame:
    pos = staging.positive_claims(raw.load_claims(spark, data_dir))
    return pos.agg(F.percentile_approx("ClaimAmount", q, ACCURACY).alias("p99"))


def approx_distinct_claimed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = raw.load_claims(spark, data_dir)
    return c.agg(F.approx_count_distinct("IDpol", DISTINCT_RSD).alias("n_policies"))


def approx_premium_quantiles(spark: SparkSession, data_dir: str,
                             combination: str = "GLM x GLM",
                             qs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    preds = _predict_all(Relations.load(spark, data_dir).mart_freq, load_bundle(spark, data_dir))
    values = preds.select(premium.pair_premium(combination).alias("p")).agg(
        F.percentile_approx("p", list(qs), ACCURACY).alias("v"))
    return values.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))))
