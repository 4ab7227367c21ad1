"""Declared data tests: not-null, unique, accepted values and orphans.

Each check returns the offending rows (no rows is a pass).  The report form
scans each relation once for all its not-null tests and once per unique key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, table: str, columns: list[str], key: str) -> DataFrame:
    """One row per (row, declared column) where the value is NULL, in one scan."""
    failing = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (df.select(F.col(key), F.explode(failing).alias("column_name"))
              .select(F.lit(table).alias("table_name"), "column_name", F.col(key)))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values that occur on more than one row, with their count."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .filter(F.col("n_rows") > 1))


def unaccepted_values(df: DataFrame, column: str, accepted: list) -> DataFrame:
    """Distinct non-NULL values outside the accepted set, with their row count."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*accepted)).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n_rows")))


def _test_rows(table: str, df: DataFrame, not_null: list[str],
               unique: list[str], accepted: dict[str, list]) -> list[DataFrame]:
    parts = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit("not_null").alias("check_name"),
                     F.col(c).cast("bigint").alias("failures"))
            for c in not_null])).alias("t")).select("t.*"))
    for c in unique:
        parts.append(duplicate_keys(df, c).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit("unique").alias("check_name"), F.col("failures").cast("bigint")))
    for c, values in accepted.items():
        parts.append(unaccepted_values(df, c, values).agg(
            F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit("accepted_values").alias("check_name"), F.col("failures").cast("bigint")))
    return parts


# The declared tests per relation: not-null columns, unique keys, accepted sets.
DECLARED_TESTS = {
    "raw_freq": (["IDpol", "Exposure", "ClaimNb"], ["IDpol"], {}),
    "raw_sev": (["IDpol", "ClaimAmount"], [], {}),
    "stg_policies": (["policy_id", "exposure", "claim_nb", "bonus_malus", "log_density"],
                     ["policy_id"], {}),
    "stg_claims": (["policy_id", "claim_amount", "claim_amount_raw"], [], {}),
    "int_policy_claims": (["policy_id", "claim_nb", "exposure", "has_claim"], ["policy_id"],
                          {"has_claim": [0, 1]}),
    "mart_freq_features": (["policy_id", "claim_nb", "exposure", "log_exposure"],
                           ["policy_id"], {}),
    "mart_sev_features": (["policy_id", "avg_claim_amount"], ["policy_id"], {}),
}


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """All declared tests as rows of (table, column, check, failures)."""
    parts = []
    for table, (not_null, unique, accepted) in DECLARED_TESTS.items():
        parts += _test_rows(table, relations[table], not_null, unique, accepted)
    return reduce(DataFrame.unionByName, parts)
