"""Stored tables keep rows, types and exact doubles; rows are made up."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarifflow.sources.store import read_group, read_table, write_group, write_table


def test_roundtrip_replace_and_empty(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    rows = [(1, 1.23456789, "a"), (2, float("nan"), None), (2, float("nan"), None), (3, -0.0, "")]
    df = spark.createDataFrame(rows, "id bigint, x double, s string")
    assert write_table(df, root, "t") == 4
    back = read_table(spark, root, "t")
    assert back.schema == df.schema
    got = sorted((r["id"], repr(r["x"]), r["s"]) for r in back.collect())
    assert got == sorted((i, repr(x), s) for i, x, s in rows)
    assert math.copysign(1, [r for r in back.collect() if r["id"] == 3][0]["x"]) == -1
    assert write_table(df.limit(2), root, "t") == 2
    assert read_table(spark, root, "t").count() == 2
    empty = spark.createDataFrame([], df.schema)
    assert write_table(empty, root, "t") == 0
    back = read_table(spark, root, "t")
    assert back.count() == 0 and back.schema == df.schema


def test_failed_write_leaves_the_old_table(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    write_table(spark.range(5), root, "t")
    broken = spark.range(100).repartition(4).withColumn("id", F.when(F.col("id") == 77, F.raise_error(F.lit("cut off"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="cut off"):
        write_table(broken, root, "t")
    assert read_table(spark, root, "t").count() == 5
    with pytest.raises(Exception, match="cut off"):
        write_group({"a": spark.range(1), "b": broken}, root, "t")
    assert read_table(spark, root, "t").count() == 5
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "other")


def test_table_can_be_replaced_by_a_change_of_itself(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    write_table(spark.range(6), root, "t")
    for left in (5, 4, 3, 2):
        before = read_table(spark, root, "t")
        assert write_table(before.filter(F.col("id") < left), root, "t") == left
        assert before.count() == left + 1  # a reader that has begun keeps its version
    assert len([p for p in os.listdir(f"{root}/t") if p.endswith(".committed")]) == 2


def test_changed_table_of_a_group_is_noticed(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    rows = [("a", 1.5, None, {"k": "v"}), ("b", 0.0, [1], {}), ("b", 0.0, [1], {})]
    df = spark.createDataFrame(rows, "s string, x double, l array<int>, m map<string,string>")
    assert write_group({"one": df, "two": spark.range(3)}, root, "g") == {"one": 3, "two": 3}
    assert sorted(read_group(spark, root, "g")) == ["one", "two"]
    version = next(p for p in os.listdir(f"{root}/g") if not p.startswith(".") and not p.endswith(".committed"))
    for changed in (df.limit(2), df.withColumn("x", -F.col("x")), df.replace("a", "A", ["s"]), df.union(df.limit(1))):
        other = spark.createDataFrame(changed.collect(), df.schema)
        other.write.mode("overwrite").parquet(f"{root}/g/{version}/one")
        with pytest.raises(ValueError, match="one"):
            read_group(spark, root, "g")
    df.write.mode("overwrite").parquet(f"{root}/g/{version}/one")
    assert read_group(spark, root, "g")["one"].count() == 3
