"""Intermediate tables that several steps read: written once to the shared
checkpoint folder, so that a lost executor costs no recomputation of them.
The files live as long as that folder does, or to the end of a ``scratch_tables`` block."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.session import checkpoint_dir


# Paths stored since each open block of scratch tables began.
_open_blocks: list[list[str]] = []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this process wrote to a ``new_path``."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Tables stored inside the block are removed at its end, so nothing that reads them may outlive it."""
    _open_blocks.append([])
    try:
        yield
    finally:
        for path in _open_blocks.pop():
            remove(spark, path)


def new_path(spark: SparkSession) -> str:
    """A path under the shared checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and reread."""
    path = new_path(df.sparkSession)
    if _open_blocks:
        _open_blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build`` stored, without the tables that it stored on its way."""
    path = new_path(spark)
    with scratch_tables(spark):
        df = build()
        df.write.parquet(path)
    if _open_blocks:
        _open_blocks[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each doc_id; only rows that repeat an id are moved."""
    repeated = stored(documents.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1").select("doc_id"))
    return documents.join(repeated, "doc_id", "left_anti").unionByName(
        documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
