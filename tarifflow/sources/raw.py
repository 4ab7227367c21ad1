"""Readers for the delivered policy and claim extracts.

Both extracts are read whole with a declared schema.  Header names are
trimmed of white space first, so a padded header still finds its column;
values are then cast by name, NaN becomes NULL and a missing input or
column is an error.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifflow import config
from tarifflow.functions.columns import nan_to_null, strip_edges

POLICY_SCHEMA = T.StructType([
    T.StructField("IDpol", T.LongType()),
    T.StructField("ClaimNb", T.IntegerType()),
    T.StructField("Exposure", T.DoubleType()),
    T.StructField("VehPower", T.IntegerType()),
    T.StructField("VehAge", T.IntegerType()),
    T.StructField("DrivAge", T.IntegerType()),
    T.StructField("BonusMalus", T.IntegerType()),
    T.StructField("VehBrand", T.StringType()),
    T.StructField("VehGas", T.StringType()),
    T.StructField("Area", T.StringType()),
    T.StructField("Density", T.DoubleType()),
    T.StructField("Region", T.StringType()),
])

CLAIM_SCHEMA = T.StructType([
    T.StructField("IDpol", T.LongType()),
    T.StructField("ClaimAmount", T.DoubleType()),
])

# Options that keep text values exactly as delivered.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "enforceSchema": "false",
}


def stripped_header(name: str) -> str:
    """A header name with Unicode white space removed at both ends."""
    return name.strip()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its header name stripped of edge white space."""
    return df.toDF(*[stripped_header(c) for c in df.columns])


def _cast(c: Column, source_type: str, dtype: T.DataType) -> Column:
    """Cast one delivered column to its declared type; NaN becomes NULL."""
    if isinstance(dtype, T.StringType):
        return c.cast("string")
    if source_type == dtype.simpleString():
        return nan_to_null(c) if isinstance(dtype, T.DoubleType) else c
    if source_type == "string":
        d = nan_to_null(c.try_cast("double"))
    else:
        d = nan_to_null(c.cast("double"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Text such as "7.0" parses through a double and must be whole.
        whole = F.when(d == F.floor(d), d.cast(dtype.simpleString()))
        return F.coalesce(c.try_cast(dtype.simpleString()), whole) if source_type == "string" else whole
    return d


def apply_schema(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Select the declared columns by (trimmed) name and cast them."""
    df = normalize_headers(df)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{source}: missing expected columns {missing}")
    types = dict(df.dtypes)
    cols = [_cast(F.col(f"`{f.name}`"), types[f.name], f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols)


def _require(path: str, source: str) -> None:
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"{source}: input not found: {path}")


def read_extract(spark: SparkSession, path: str, schema: T.StructType,
                 source: str) -> DataFrame:
    """Read a delivered extract (Parquet, or headed CSV when the path says so)."""
    _require(path, source)
    if path.lower().endswith((".csv", ".csv/")) or os.path.isdir(path) and \
            any(n.endswith(".csv") for n in os.listdir(path)):
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
    else:
        raw = spark.read.parquet(path)
    return apply_schema(raw, schema, source)


def read_policies(spark: SparkSession, path: str) -> DataFrame:
    return read_extract(spark, path, POLICY_SCHEMA, "policies")


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    return read_extract(spark, path, CLAIM_SCHEMA, "claims")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_policies(spark, table_path(data_dir, "policies"))


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_claims(spark, table_path(data_dir, "claims"))


def flag_corrupt_counts(policies: DataFrame,
                        id_max: int = config.CORRUPT_ID_MAX) -> DataFrame:
    """Flag the unreliable id block and zero its delivered claim counts."""
    flagged = F.col("IDpol") <= F.lit(id_max)
    return policies.withColumns({
        "claimnb_corrupted": F.when(flagged, F.lit(1)).otherwise(F.lit(0)),
        "ClaimNb": F.when(flagged, F.lit(0)).otherwise(F.col("ClaimNb")),
    })


__all__ = [
    "POLICY_SCHEMA", "CLAIM_SCHEMA", "normalize_headers", "apply_schema",
    "read_policies", "read_claims", "load_policies", "load_claims",
    "flag_corrupt_counts", "table_path", "strip_edges",
]
