"""Stored tables: named Parquet tables under a store root, replaced as a whole.

Every write goes to a new version folder, and an empty marker file beside it is
created last.  Readers take the newest version that has a marker, so a write
that fails or is cut off leaves the old table as it was, and several tables
written as one group change together.  The version before the newest is kept
for readers that have already begun; older ones are removed if this process
wrote them.

The rows are counted, and a digest of their content is taken, while they are
written, so no second pass over the data is needed.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MARKER = ".committed"
KEPT_VERSIONS = 2
CONTENTS = "stored_contents"
_written: dict[str, list[str]] = defaultdict(list)


def _file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _remove_version(spark: SparkSession, folder: str) -> None:
    for path in (folder + MARKER, folder):
        fs, p = _file_system(spark, path)
        fs.delete(p, True)


def _current(spark: SparkSession, root: str, group: str) -> str:
    """Folder of the newest complete version of a table or group."""
    place = f"{root.rstrip('/')}/{group}"
    fs, p = _file_system(spark, place)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    complete = [n.removesuffix(MARKER) for n in names if n.endswith(MARKER)]
    if not complete:
        raise FileNotFoundError(f"no stored table {group!r} under {root}")
    return f"{place}/{max(complete)}"


def content_digest(df: DataFrame) -> Column:
    """Aggregate that changes when any value, row or number of repeats changes, but not with the order of rows."""
    values = []
    for name, kind in df.dtypes:
        c = F.col(f"`{name}`")
        if kind in ("double", "float"):
            c = c.cast("string")        # keeps -0.0 and 0.0 apart
        elif kind.startswith("map"):
            c = F.sort_array(F.map_entries(c))
        values += [c, c.isNull()]
    return F.coalesce(F.sum(F.xxhash64(*values).cast("decimal(38,0)")), F.lit(0)).cast("string")


def _write(df: DataFrame, path: str, *measures: Column) -> dict:
    seen = Observation(f"write_{uuid.uuid4().hex}")
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *measures).write.parquet(path)
    return seen.get


def _replace(spark: SparkSession, root: str, group: str, write) -> dict:
    """Let ``write`` fill a new version folder, then make that version the current one."""
    place = f"{root.rstrip('/')}/{group}"
    folder = f"{place}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    try:
        out = write(folder)
        fs, marker = _file_system(spark, folder + MARKER)
        fs.create(marker, False).close()
    except BaseException:
        _remove_version(spark, folder)
        raise
    _written[place].append(folder)
    while len(_written[place]) > KEPT_VERSIONS:
        _remove_version(spark, _written[place].pop(0))
    return out


def write_table(df: DataFrame, root: str, name: str) -> int:
    """Replace table ``name`` under ``root`` with ``df``; return rows stored.

    An empty input stores an empty table that keeps the input's schema.
    """
    return int(_replace(df.sparkSession, root, name, lambda folder: _write(df, f"{folder}/{name}"))["rows"])


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a stored table, whole or projected; a missing table is an error."""
    df = spark.read.parquet(f"{_current(spark, root, name)}/{name}")
    return df.select(*columns) if columns else df


def write_group(tables: dict[str, DataFrame], root: str, group: str) -> dict[str, int]:
    """Replace all tables of a group at once, with a digest of each; return rows stored."""
    spark = next(iter(tables.values())).sparkSession

    def write(folder: str) -> dict[str, dict]:
        seen = {name: _write(df, f"{folder}/{name}", content_digest(df).alias("digest")) for name, df in tables.items()}
        rows = [(name, s["rows"], s["digest"]) for name, s in seen.items()]
        spark.createDataFrame(rows, "table_name string, n_rows bigint, digest string").coalesce(1).write.parquet(f"{folder}/{CONTENTS}")
        return seen

    return {name: int(s["rows"]) for name, s in _replace(spark, root, group, write).items()}


def read_group(spark: SparkSession, root: str, group: str, checked: bool = True) -> dict[str, DataFrame]:
    """All tables of a group's current version; with ``checked``, an error names those whose
    content isn't what was written."""
    folder = _current(spark, root, group)
    contents = spark.read.parquet(f"{folder}/{CONTENTS}").collect()
    tables = {r["table_name"]: spark.read.parquet(f"{folder}/{r['table_name']}") for r in contents}
    if checked:
        changed = []
        for r in contents:
            df = tables[r["table_name"]]
            found = df.agg(F.count(F.lit(1)).alias("n"), content_digest(df).alias("digest")).first()
            if (found["n"], found["digest"]) != (r["n_rows"], r["digest"]):
                changed.append(r["table_name"])
        if changed:
            raise ValueError(f"stored content has changed: {group} {', '.join(sorted(changed))}")
    return tables


def row_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A small (table_name, row_count) report."""
    return spark.createDataFrame(list(counts.items()),
                                 "table_name string, row_count bigint")
