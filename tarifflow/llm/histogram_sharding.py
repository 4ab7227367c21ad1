"""Shards of nearly equal bytes by histogram sort, from Spark expressions only.

Every row gets a 63-bit key: mostly a hash of its text, so that equal texts
lie together, then a hash of its id, so that even one text that fills a third
of the corpus can be divided.  Splitters between shards are found by counting
exact bytes below equally spaced probes, all splitters and all partitions at
once, and narrowing the probes around each splitter until its shard boundary is
within tolerance.  Only these sums reach the driver.  Then each row knows its
shard, and one exchange brings the rows, with all their columns, to their
shards and numbers them there.

Defined results: a null text has no bytes; every row counts one byte besides
its text, so empty texts are spread too; rows with the same id and text are all
kept and have the same key, so they stay together; a boundary that only a single
key could improve is final; an empty table gives an empty result.  Other
columns pass through; existing ``shard`` and ``slot`` columns are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.llm.storage import stored

ID_BITS = 24
KEYS = 2**63


@dataclass(frozen=True)
class Balance:
    """``tolerance`` is a share of one shard's bytes; ``probes`` are set for each splitter and pass.

    Rows are numbered in groups of about ``group_rows`` rows and ``group_bytes`` bytes at most.
    """

    tolerance: float = 0.002
    probes: int = 64
    group_rows: int = 100_000
    group_bytes: int = 1 << 26


def sort_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    head = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), ID_BITS + 1), ID_BITS)
    return head.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(2**ID_BITS - 1)))


def find_splitters(sizes: DataFrame, shards: int, how: Balance = Balance()) -> tuple[list[int], int, int]:
    """Smallest key of each shard but the first, and the numbers of rows and bytes, from (key, size) rows."""
    total, rows = sizes.agg(F.sum("size"), F.count("*")).first()
    targets = [(total or 0) * i / shards for i in range(1, shards)]
    # For each splitter: a range of keys that holds it and the bytes below that range.
    ranges = {i: (0, KEYS, 0) for i in range(len(targets))}
    found: dict[int, int] = {i: KEYS - 1 for i in ranges} if not total else {}
    while len(found) < len(targets):
        todo = sorted({ranges[i][:2] for i in ranges if i not in found})
        cell = F.lit(None).cast("string")
        steps = {}
        for low, high in todo:
            step = steps[low, high] = max(1, -(-(high - low) // how.probes))
            place = F.expr(f"(key - {low}L) div {step}L").cast("string")
            cell = F.when(F.col("key").between(low, high - 1), F.concat(F.lit(f"{low}:"), place)).otherwise(cell)
        sums = {r["cell"]: r["bytes"] for r in sizes.groupBy(cell.alias("cell")).agg(F.sum("size").alias("bytes"))
                .filter("cell is not null").collect()}
        for i, target in enumerate(targets):
            if i in found:
                continue
            low, high, below = ranges[i]
            step, at = steps[low, high], low
            while at < high:
                inside = sums.get(f"{low}:{(at - low) // step}", 0)
                if below + inside >= target:
                    break
                below, at = below + inside, at + step
            near = min((abs(below - target), at), (abs(below + inside - target), at + step))
            if near[0] <= how.tolerance * total / shards or step == 1:
                found[i] = min(near[1], KEYS - 1)
            else:
                ranges[i] = (at, min(at + step, high), below)
    return [found[i] for i in range(len(targets))], rows, total or 0


def shard(documents: DataFrame, shards: int = 8, how: Balance = Balance()) -> DataFrame:
    """``documents`` (doc_id, key, size and any others) with shard and slot.

    See ``sized`` for key and size.  The small (key, size) table is kept in
    memory or on disk while splitters are searched; lost parts are computed anew.
    """
    sizes = documents.select("key", "size").persist()
    splitters, rows, total = find_splitters(sizes, shards, how)
    groups = max(1, rows // how.group_rows, total // how.group_bytes)
    shard_of = sum((F.when(F.col("key") >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")
    # Rows are numbered in groups of bounded size, each behind the groups before it.
    group = F.pmod(F.xxhash64("key"), F.lit(groups))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.groupBy(shard_of.alias("shard"), group.alias("group")).agg(F.count("*").alias("n"))
                     .select("shard", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    sizes.unpersist()
    within = Window.partitionBy("shard", "group").orderBy("key", "doc_id")
    kept = [c for c in documents.columns if c not in ("shard", "slot", "group", "before")]
    return (documents.select(*kept, shard_of.alias("shard"), group.alias("group"))
            .withColumn("slot", F.row_number().over(within)).join(offsets, ["shard", "group"])
            .select(*kept, "shard", (F.col("slot") - 1 + F.col("before")).alias("slot")))


def sized(documents: DataFrame) -> DataFrame:
    """``documents`` with key and size, the UTF-8 bytes of the text plus one."""
    return documents.withColumns({"key": sort_key(), "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1})
