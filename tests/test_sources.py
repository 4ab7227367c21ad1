"""Stored tables by data folder, delivered values kept, and large ids."""

import math

from tarifflow.plans import preparation
from tarifflow.session import store_dir
from tarifflow.sources import raw
from tarifflow.sources.store import read_table


def test_each_data_folder_has_its_own_store(spark):
    assert store_dir(spark, "/data/a") == store_dir(spark, "/data/a/") != store_dir(spark, "/data/b")


def _policies(folder, spark, rows):
    columns = ("IDpol long, ClaimNb int, Exposure double, VehPower int, VehAge int, DrivAge int, BonusMalus int, "
               "VehBrand string, VehGas string, Area string, Density double, Region string")
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/policies.parquet")


def test_stored_policies_keep_nan_and_null(spark, tmp_path):
    _policies(tmp_path, spark, [(1, 0, math.nan, 5, 1, 40, 50, "B1", "Diesel", "A", 10.0, "R24"),
                                (2, 0, None, 5, 1, 40, 50, "B1", "Diesel", "A", 10.0, "R24")])
    preparation.write_policies_table(spark, str(tmp_path), str(tmp_path / "store"))
    stored = {r["IDpol"]: r["Exposure"] for r in read_table(spark, str(tmp_path / "store"), "policies").collect()}
    assert math.isnan(stored[1]) and stored[2] is None


def test_marts_without_positive_claims(spark, tmp_path):
    _policies(tmp_path, spark, [(30000, 0, 1.0, 5, 1, 40, 50, "B1", "Diesel", "A", 10.0, "R24")])
    spark.createDataFrame([(30000, -5.0)], "IDpol long, ClaimAmount double").write.parquet(f"{tmp_path}/claims.parquet")
    counts = {r["table_name"]: r["row_count"] for r in preparation.build_feature_marts(
        spark, str(tmp_path)).collect()}
    assert counts["stg_claims"] == 0 and counts["mart_freq_features"] == 1 and counts["mart_sev_features"] == 0


def test_large_text_ids_are_exact(spark, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text("IDpol,ClaimAmount\n9007199254740993,1.5\n7.0,2\n")
    assert {r["IDpol"] for r in raw.read_claims(spark, str(path)).collect()} == {9007199254740993, 7}
