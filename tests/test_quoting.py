"""Quote validation, tiers, rounding and summaries on made-up requests."""

import datetime

import pytest
from pyspark.sql import functions as F

from tarifflow.functions.columns import risk_tier

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)


def test_risk_tier_boundaries(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, 50.0, 99.99, 100.0, 150.0, 199.99, 200.0,
                                                500.0, 10000.0]], "p double")
    tiers = [r[0] for r in df.select(risk_tier("p")).collect()]
    assert tiers == ["LOW"] * 3 + ["MEDIUM"] * 3 + ["HIGH"] * 3


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (2.665,)], "x double")
    assert [r[0] for r in df.select(F.round("x", 2)).collect()] == [2.68, 2.67]
