"""Streaming quotes: stateless pricing to an append sink, and daily summaries.

Both read the request log with Structured Streaming.  Pricing is stateless
(each row is quoted on its own, exactly as in the batch job), so the stream
scales with the input partitions and needs no shuffle.  The file sink and
the checkpoint give exactly-once output across stops and restarts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators import quoting
from tarifflow.sources.model_tables import Bundle
from tarifflow.sources.requests import stream_requests
from tarifflow.sources.store import read_table, write_table

# Requests received more than this long after they were sent are left out
# of the daily summary.
LATENESS_LIMIT = "4 days"


def _job_dir(root: str, name: str, source: str) -> str:
    tag = hashlib.md5(source.encode()).hexdigest()[:10]
    return f"{root.rstrip('/')}/{name}_{tag}"


def start_quote_stream(spark: SparkSession, source: str, bundle: Bundle, root: str,
                       combination: str = config.DEFAULT_COMBINATION,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the pricing stream; returns (query, sink folder).

    The bundle is turned into scoring expressions once, when the query is
    defined; every micro-batch reuses them.
    """
    base = _job_dir(root, "quote_stream", source)
    quotes = quoting.quote_batch(stream_requests(spark, source, max_files_per_trigger),
                                 bundle, combination)
    writer = (quotes.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{base}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(f"{base}/results"), f"{base}/results"


def quote_stream(spark: SparkSession, source: str, bundle: Bundle, root: str,
                 combination: str = config.DEFAULT_COMBINATION,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the pricing stream over everything available and read the sink."""
    query, sink = start_quote_stream(spark, source, bundle, root, combination,
                                     max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(sink)


def daily_summary(quotes: DataFrame) -> DataFrame:
    """Per UTC request day: requests, invalid ones, mean premium, tiers.

    Requests received more than four days after they were sent are dropped
    by an explicit per-row rule, so the result does not depend on how the
    input was cut into micro-batches.
    """
    on_time = quotes.filter(F.col("received_at") <= F.col("requested_at") + F.expr(
        f"INTERVAL {LATENESS_LIMIT}"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000))
                                .cast("int"))
    ok = F.col("error").isNull()
    return (on_time.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~ok).alias("n_invalid"),
        F.avg(F.when(ok, F.col("pure_premium_annual"))).alias("mean_premium"),
        F.count_if(ok & (F.col("risk_tier") == "LOW")).alias("n_low"),
        F.count_if(ok & (F.col("risk_tier") == "MEDIUM")).alias("n_medium"),
        F.count_if(ok & (F.col("risk_tier") == "HIGH")).alias("n_high"),
    ))


def quote_stream_daily_summary(spark: SparkSession, source: str, bundle: Bundle, root: str,
                               combination: str = config.DEFAULT_COMBINATION,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-day summary with restartable state.

    The aggregation state is one row per request day, so it is bounded by the
    calendar, not by the data.  Each micro-batch replaces the stored summary
    with the complete current result, which makes a replayed batch harmless.
    """
    base = _job_dir(root, "quote_daily", source)
    requests = stream_requests(spark, source, max_files_per_trigger)
    quotes = quoting.quote_batch(requests, bundle, combination, keep=("requested_at",))
    summary = daily_summary(quotes)

    def replace(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, base, "summary")

    query = (summary.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{base}/_checkpoint")
             .foreachBatch(replace).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_table(spark, base, "summary")
