"""Packing of tokenised texts into training sequences by fitted length patterns.

Only the histogram of lengths, at most one number for each length up to the
sequence's, is solved on the driver.  Patterns are short lists of lengths that
fill a sequence exactly; non-negative least squares finds how often to repeat
each so that their sum meets the histogram; the counts are rounded, and what is
left over is packed best-fit in decreasing length.  Pieces then get their
places by their rank among pieces of the same length; ranks are counted in
many small groups, so a frequent length never meets in one task.  The token ids
go with their pieces: a sequence is its pieces' ids in the order of ``offset``.

Defined results: a null or empty text is one piece that holds only the end
token; only texts longer than a sequence are cut, into full pieces and a rest;
repeated rows are packed once each; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.llm.storage import stored
from tarifflow.llm.word_tokens import word_tokens

PIECES = "doc_id long, piece int, start long, length long, ids binary"
# One in so many three-document patterns is tried; every length stays in some of them.
THINNING = 16
# A piece has up to 8 KB of ids, so a group has 40 MB at most.
GROUP_ROWS = 5_000
# Ids that a task gathers before it hands them on.
BATCH_BYTES = 4 << 20


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_token: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian unsigned 32-bit) of every piece of every text."""
    end = np.array([end_token], dtype="<u4").tobytes()

    def handed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds.values())], names=list(kinds))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        rows, size = [], 0
        for batch in batches:
            for doc_id, text_ids in zip(batch.column("doc_id").to_pylist(), tokens.encode_column(batch.column("text"))):
                ids = text_ids + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                    size += len(part)
                    if size >= BATCH_BYTES:
                        yield handed(rows)
                        rows, size = [], 0
        if rows:
            yield handed(rows)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def length_patterns(capacity: int) -> np.ndarray:
    """Patterns of up to three lengths that add up to ``capacity``; 0 stands for none."""
    a, b = np.meshgrid(np.arange(1, capacity + 1), np.arange(0, capacity + 1), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = capacity - a - b
    fits = (c >= 0) & (a >= b) & (b >= c) & ((c == 0) | ((5 * a + 3 * b) % THINNING == 0))
    return np.stack([a, b, c], axis=1)[fits]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients.

    ``histogram`` has the count of each length from 0; place 0 is ignored.
    """
    flat, n = patterns.ravel(), len(histogram)
    uses = np.bincount(flat, minlength=n).astype(float)
    bound = 3 * uses[1:].max()  # of the largest eigenvalue: row sums times column sums
    target = histogram.astype(float)
    target[0] = 0
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        off = np.bincount(flat, weights=np.repeat(y, 3), minlength=n) - target
        off[0] = 0
        new = np.maximum(y - off[patterns].sum(axis=1) / bound, 0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = new + (t - 1) / t_next * (new - x), new, t_next
    return x


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that hold every piece of the histogram exactly once."""
    left = histogram.astype(np.int64).copy()
    plan: dict[tuple[int, ...], int] = defaultdict(int)
    if left[capacity]:
        plan[(capacity,)] = int(left[capacity])
        left[capacity] = 0
    patterns = length_patterns(capacity)[:-1]
    # Rounded down: parts of a repeat are better packed with the rest than forced.
    repeats = np.floor(fit_repeats(patterns, left) + 1e-6).astype(np.int64)
    for i in np.flatnonzero(repeats):
        lengths = tuple(int(x) for x in patterns[i] if x)
        times = min(int(repeats[i]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if times > 0:
            plan[lengths] += times
            for x in lengths:
                left[x] -= times
    # Best fit, decreasing, for all sequences of equal content at once.
    rooms: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            room = next((r for r in range(length, capacity) if rooms.get(r)), capacity)
            if room == capacity:
                fill = capacity // length
                many, rest = divmod(n, fill)
                for count, times in ((fill, many), (rest, 1)):
                    if count and times:
                        inside = rooms[capacity - count * length]
                        inside[(length,) * count] = inside.get((length,) * count, 0) + times
                break
            lengths, times = rooms[room].popitem()
            put = min(room // length, n)
            take = min(times, n // put)
            if times > take:
                rooms[room][lengths] = times - take
            inside, key = rooms[room - put * length], lengths + (length,) * put
            inside[key] = inside.get(key, 0) + take
            n -= take * put
    for inside in rooms.values():
        for lengths, times in inside.items():
            plan[lengths] += times
    return sorted(plan.items())


class _Places:
    """Where the pieces of each length go: ranges of ranks with their sequences and offsets."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        slots, first = defaultdict(list), 0
        for lengths, times in plan:
            offset = 0
            for x in lengths:
                slots[x].append((times, first, offset))
                offset += x
            first += times
        self.slots = {}
        for x, found in slots.items():
            times, firsts, offsets = np.array(found, dtype=np.int64).T
            self.slots[x] = np.concatenate([[0], np.cumsum(times)[:-1]]), firsts, offsets

    def of(self, length: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, firsts, offsets = self.slots[length]
        i = np.searchsorted(starts, ranks, side="right") - 1
        return firsts[i] + ranks - starts[i], offsets[i]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, gapless from 0 in each sequence.

    ``pieces`` is read several times and should be stored; only its columns
    length, doc_id and piece matter, and all others are kept.
    """
    spark = pieces.sparkSession
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    groups = F.get(F.lit((histogram // GROUP_ROWS + 1).tolist()), F.col("length"))
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece"), groups))
    sizes = dealt.groupBy("length", "dealt").agg(F.count("*").alias("n"))
    places = spark.sparkContext.broadcast(_Places(plan_sequences(histogram, capacity)))
    before = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "dealt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "dealt").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "dealt"])
              .withColumn("rank", F.col("rank") + F.col("before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), dtype=np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            out[rows, 0], out[rows, 1] = places.value.of(length, ranks.to_numpy()[rows])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.*")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack whole texts."""
    return pack(stored(token_pieces(documents, tokenizer_path, capacity)), capacity)
