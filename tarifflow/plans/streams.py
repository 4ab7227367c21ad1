"""Streaming quote jobs over the request log in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifflow import config
from tarifflow.session import store_dir
from tarifflow.sources.model_tables import load_bundle
from tarifflow.sources.requests import requests_path
from tarifflow.streaming import quotes


def quote_stream(spark: SparkSession, data_dir: str, combination: str = config.DEFAULT_COMBINATION,
                 store: str | None = None) -> DataFrame:
    bundle = load_bundle(spark, data_dir)        # loaded once at start
    return quotes.quote_stream(spark, requests_path(data_dir), bundle, store or store_dir(spark, data_dir),
                               combination)


def quote_stream_daily_summary(spark: SparkSession, data_dir: str,
                               combination: str = config.DEFAULT_COMBINATION,
                               store: str | None = None) -> DataFrame:
    bundle = load_bundle(spark, data_dir)
    return quotes.quote_stream_daily_summary(spark, requests_path(data_dir), bundle,
                                             store or store_dir(spark, data_dir), combination)
