"""Quote jobs over the request log with the deployed bundle.

``data_dir`` holds ``quote_requests`` and the four model tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifflow import config
from tarifflow.functions.columns import risk_tier as tier
from tarifflow.operators import quoting
from tarifflow.session import store_dir
from tarifflow.sources.model_tables import load_bundle
from tarifflow.sources.requests import load_requests
from tarifflow.sources.store import read_table, write_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    v = quoting.validate_requests(load_requests(spark, data_dir))
    return v.select("request_id", "received_at", v["_exposure"].alias("exposure"),
                    "is_valid", "errors")


def quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return quoting.quote_features(load_requests(spark, data_dir))


def price_requests(spark: SparkSession, data_dir: str,
                   combination: str = config.DEFAULT_COMBINATION) -> DataFrame:
    feats = quoting.quote_features(load_requests(spark, data_dir))
    p = quoting.price(feats, load_bundle(spark, data_dir), combination)
    return p.select("request_id", "received_at", "expected_claim_freq",
                    "expected_claim_cost", "pure_premium_annual")


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    p = price_requests(spark, data_dir)
    return p.select("request_id", "received_at", "pure_premium_annual",
                    tier("pure_premium_annual").alias("risk_tier"))


def quote_batch(spark: SparkSession, data_dir: str, combination: str = config.DEFAULT_COMBINATION,
                store: str | None = None) -> DataFrame:
    """Quote every request, store the results and their summary."""
    root = store or store_dir(spark, data_dir)
    bundle = load_bundle(spark, data_dir)        # loaded once for the batch
    quotes = quoting.quote_batch(load_requests(spark, data_dir), bundle, combination)
    write_table(quotes, root, "quote_results")
    stored = read_table(spark, root, "quote_results")
    write_table(quoting.quote_summary(stored), root, "quote_summary")
    return stored


def quote_summary(spark: SparkSession, data_dir: str,
                  combination: str = config.DEFAULT_COMBINATION) -> DataFrame:
    quotes = quoting.quote_batch(load_requests(spark, data_dir), load_bundle(spark, data_dir),
                                 combination)
    return quoting.quote_summary(quotes)
