"""Removal of long byte strings that occurred earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a smaller doc_id, or earlier in the same text.  Strings never cross
texts and are judged on the input.

Every string of that length is named by an anchor inside it, its ``GRAM``-byte
substring with the smallest hash, so equal strings have equal anchors in equal
places.  Neighbouring strings with one anchor form a run.  Three steps then
find all earlier occurrences: anchors that occur once are dropped; runs whose
whole content occurred before are removed at once, which covers the inside of
copies of any number; the first run of each different content around a shared
anchor goes to a block of bounded size, whose suffix array brings equal strings
together.  Anchors with too many contents for a block are dealt to several, and
the first strings found there are matched across blocks by their hashes.

Defined results: texts are UTF-8 bytes, null is empty; texts shorter than
``length`` lose nothing; rows with equal doc_id and text are one text and give
one row; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.storage import stored
from tarifflow.llm.suffix_groups import suffix_array
from tarifflow.llm.text_hashes import SpanHasher, mix

GRAM = 48
BLOCK_RUNS = 2000
COMPARED = 1 << 16
SLICE = 1 << 19
PLACE_BITS = 20
RUN = "gram long, content long, doc_id long, first long, strings int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first string and number of strings of each run of a text."""
    out = []
    for at in range(0, max(1, len(raw) - length + 1), SLICE):
        part = raw[at:at + SLICE + length - 1]
        if len(part) < length:
            break
        hasher, starts = SpanHasher(part), np.arange(len(part) - GRAM + 1)
        grams = hasher.spans(starts, starts + GRAM)
        ranked = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | starts.astype(np.uint64)
        anchor = (_sliding_min(ranked, length - GRAM + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(first, len(anchor)))
        place = anchor[first]
        content = mix(hasher.spans(first, first + count + length - 1) + (place - first).astype(np.uint64))
        out.append((grams[place], content, first + at, count))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _runs(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, size = [], 0
            for doc_id, raw in zip(batch["doc_id"], batch["raw"]):
                gram, content, first, count = anchored_runs(raw, length)
                found.append(pd.DataFrame({"gram": gram.view(np.int64), "content": content.view(np.int64), "doc_id": doc_id,
                                           "first": first, "strings": count.astype(np.int32)}))
                size += len(first)
                if size > 200_000:
                    yield pd.concat(found)
                    found, size = [], 0
            if found:
                yield pd.concat(found)

    return texts.filter(F.octet_length("raw") >= length).mapInPandas(run, RUN)


def _windows(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes that the strings of each run cover, with the run's block."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("block", "split", "first", "strings")).alias("runs"))
    run = F.col("run")
    return (texts.join(wanted, "doc_id").select("doc_id", "raw", F.explode("runs").alias("run"))
            .select("doc_id", run["block"].alias("block"), run["split"].alias("split"), run["first"].alias("first"),
                    F.substring("raw", run["first"].cast("int") + 1, run["strings"] + length - 1).alias("window")))


def repeats_in_block(block: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans that repeat an earlier string of the block, by its suffix array.

    Equal strings are neighbours there.  The first of each string is returned, too, with its
    hash, where other blocks may hold the string as well (``split``).
    """
    block = block.sort_values(["doc_id", "first"])
    sizes = block["window"].str.len().to_numpy()
    data = b"".join(block["window"])
    begins = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(block)), sizes)
    inside = np.arange(len(data)) - begins[of] <= sizes[of] - length
    order = suffix_array(data)
    order = order[inside[order]]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, dtype=np.uint8), length)
    differs = np.ones(len(order), dtype=bool)
    for i in range(1, len(order), COMPARED):
        differs[i:i + COMPARED] = (strings[order[i:i + COMPARED]] != strings[order[i - 1:i + COMPARED - 1][:len(order) - i]]).any(axis=1)
    # Windows lie in the order of their places, so the smallest start is the earliest string.
    earliest = np.minimum.reduceat(order, np.flatnonzero(differs))
    again = inside.copy()
    again[earliest] = False
    again = np.flatnonzero(again)
    new = np.ones(len(again), dtype=bool)
    new[1:] = (np.diff(again) > 1) | (np.diff(of[again]) > 0)
    first, last = again[new], again[np.append(new[1:], True)[:len(again)]]
    shared = np.sort(earliest[block["split"].to_numpy()[of[earliest]]])
    at, to = np.concatenate([first, shared]), np.concatenate([last, shared])
    start = block["first"].to_numpy()[of[at]] + at - begins[of[at]]
    names = SpanHasher(data).spans(shared, shared + length).view(np.int64)
    return pd.DataFrame({"doc_id": block["doc_id"].to_numpy()[of[at]], "start": start, "end": start + to - at + length,
                         "string": pd.array([None] * len(first) + names.tolist(), dtype="Int64")})


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end): stretches of bytes to remove; they may overlap.  ``texts`` has doc_id and raw."""
    runs = stored(_runs(texts, length))
    often = runs.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    runs = stored(runs.join(often, "gram"))
    contents = stored(runs.groupBy("gram", "content").agg(F.min(F.struct("doc_id", "first", "strings")).alias("earliest")))
    here = F.struct("doc_id", "first", "strings")
    again = (runs.join(contents, ["gram", "content"]).filter(here != F.col("earliest"))
             .select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("strings") + length - 1).alias("end")))
    varied = contents.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = contents.count() // BLOCK_RUNS + 1
    # The runs around one anchor share a block, or several where they are too many.
    part = F.pmod(F.col("content"), F.ceil(F.col("n") / BLOCK_RUNS))
    dealt = contents.join(varied, "gram").select(
        "earliest.*", F.pmod(F.xxhash64("gram", part), F.lit(blocks)).alias("block"), (F.col("n") > BLOCK_RUNS).alias("split"))
    found = stored(_windows(texts, dealt, length).groupBy("block").applyInPandas(
        lambda block: repeats_in_block(block, length), "doc_id long, start long, end long, string long"))
    shared = found.filter("string is not null")
    earliest = shared.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("n")).filter("n > 1")
    elsewhere = shared.join(earliest, "string").filter(F.struct("doc_id", "start") != F.col("earliest"))
    spans = ["doc_id", "start", "end"]
    return again.unionByName(found.filter("string is null").select(*spans)).unionByName(elsewhere.select(*spans))


def _one_row_each(texts: DataFrame) -> DataFrame:
    """``texts`` without repeated rows; only texts whose doc_id occurs again are compared."""
    again = stored(texts.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id"))
    return texts.join(again, "doc_id", "left_anti").unionByName(stored(texts.join(again, "doc_id", "left_semi").distinct()))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every text."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("raw"))
    texts = _one_row_each(texts)
    spans = repeated_spans(texts, length).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, raw, starts, ends in batch.itertuples(index=False):
                if starts is None:
                    rows.append((doc_id, len(raw), 0, 0, raw))
                    continue
                depth = np.bincount(starts, minlength=len(raw) + 1) - np.bincount(ends, minlength=len(raw) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(raw), int(gone.sum()), edges, np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spans, "doc_id", "left").select("doc_id", "raw", "starts", "ends")
            .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
