"""How far a month's quote requests have moved from the insured portfolio.

Both sides are counted by value first.  Two distribution functions differ most
at or just below a value of the month's requests, so the portfolio is looked up
at those values only and never repeated for each month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow import config


def utc_month(time: Column) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def value_counts(df: DataFrame, features: list[str], kind: str, *keys: str) -> DataFrame:
    """(keys, feature, value, n) of all non-null values."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in features])
    return (df.select(*keys, F.inline(pairs)).filter("value is not null")
            .groupBy(*keys, "feature", "value").agg(F.count("*").alias("n")))


def with_shares(counts: DataFrame, *keys: str) -> DataFrame:
    """Add ``under`` and ``upto``: the shares of rows with a lower value, and with this or a lower one.

    Counts are added up within spans of values and over the spans, so no feature is sorted in one task.
    """
    counts = counts.withColumn("span", F.floor(100 * F.signum("value") * F.log1p(F.abs("value"))))
    earlier = lambda *k: Window.partitionBy(*k).rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.groupBy(*keys, "span").agg(F.sum("n").alias("in_span")).select(
        *keys, "span", F.sum("in_span").over(Window.partitionBy(*keys)).alias("total"),
        F.coalesce(F.sum("in_span").over(earlier(*keys).orderBy("span")), F.lit(0)).alias("before"))
    lower = F.coalesce(F.sum("n").over(earlier(*keys, "span").orderBy("value")), F.lit(0))
    below = F.col("before") + F.col("lower")
    return (counts.withColumn("lower", lower).join(spans, [*keys, "span"])
            .select(*keys, "value", "n", F.try_divide(below, "total").alias("under"),
                    F.try_divide(below + F.col("n"), "total").alias("upto")))


def numeric_drift(portfolio: DataFrame, quotes: DataFrame) -> DataFrame:
    """Largest difference between the two distribution functions, per month and numeric feature."""
    asked = value_counts(quotes, config.NUMERIC_FEATURES, "double", "month")
    points = asked.select("feature", "value", F.lit(0).cast("long").alias("n"))
    held = (value_counts(portfolio, config.NUMERIC_FEATURES, "double").unionByName(points.distinct())
            .groupBy("feature", "value").agg(F.sum("n").alias("n")))
    there = with_shares(held, "feature").select("feature", "value", F.col("under").alias("held_under"), F.col("upto").alias("held_upto"))
    gap = F.greatest(F.abs(F.col("under") - F.col("held_under")), F.abs(F.col("upto") - F.col("held_upto")))
    return (with_shares(asked, "month", "feature").join(there, ["feature", "value"]).groupBy("month", "feature")
            .agg(F.sum("n").alias("n_quotes"), F.max(gap).alias("drift"), F.lit(None).cast("double").alias("unknown_share")))


def category_drift(portfolio: DataFrame, quotes: DataFrame, known: DataFrame) -> DataFrame:
    """Share of rows that would have to change level, and share of requests with a level not in ``known``."""
    share = lambda *keys: F.col("n") / F.sum("n").over(Window.partitionBy(*keys))
    held = (value_counts(portfolio, config.CATEGORICAL_FEATURES, "string").withColumn("held", share("feature"))
            .select("feature", "value", "held"))
    any_held = held.select("feature").distinct().withColumn("any_held", F.lit(True))
    levels = known.select("feature", F.col("level").alias("value")).distinct().withColumn("is_known", F.lit(True))
    asked = value_counts(quotes, config.CATEGORICAL_FEATURES, "string", "month").withColumn("asked", share("month", "feature"))
    common = F.least("asked", F.coalesce("held", F.lit(0.0)))
    return (asked.join(held, ["feature", "value"], "left").join(levels, ["feature", "value"], "left").join(any_held, "feature", "left")
            .groupBy("month", "feature")
            .agg(F.sum("n").alias("n_quotes"), F.when(F.max("any_held"), F.greatest(F.lit(0.0), 1 - F.sum(common))).alias("drift"),
                 (F.sum(F.when(F.col("is_known").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("unknown_share")))


def quote_drift(portfolio: DataFrame, quotes: DataFrame, known: DataFrame) -> DataFrame:
    """Drift of every model feature per month; ``quotes`` carries the features and requested_at."""
    quotes = quotes.withColumn("month", utc_month(F.col("requested_at")))
    return (numeric_drift(portfolio, quotes).unionByName(category_drift(portfolio, quotes, known))
            .select("month", "feature", "n_quotes", "drift", "unknown_share"))
