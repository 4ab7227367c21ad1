"""Texts rearranged for fill-in-the-middle training, as an Arrow compute pipeline.

A unit is a run of ASCII letters or any other single character.  Each text's
prefix, middle and suffix are drawn by a hash of its id, so a rerun gives the
same training text.  ``psm`` puts the middle last, ``spm`` the suffix first, and
``plain`` leaves the text as it is; marks stand before the three parts.

Defined results: a null text counts as empty; empty texts and those that hold a
mark stay plain, so every output can be turned back (``restored``); a null
doc_id draws like an empty one; repeated rows give repeated results; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.text_hashes import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
# Over the bytes of UTF-8: ASCII letters, another ASCII character, or a longer character whole.
UNIT = r"([A-Za-z]+|[^A-Za-z\x80-\xff]|[\xc0-\xff][\x80-\xbf]*)"
# A byte that UTF-8 never has parts the units.
GAP = b"\xff"
DRAWN = ["cut_a", "cut_b", "keep", "order"]
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from the hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(name) for i, name in enumerate(DRAWN)]


def _joined(units: pa.Array, chosen: pa.Array, counts: np.ndarray) -> pa.Array:
    """The chosen units of each text put together again; ``counts`` says how many each has."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(chosen)), b"")


def _rearranged(batch: pa.RecordBatch, rate: int, suffix_first: int) -> pa.RecordBatch:
    texts = batch.column("text")
    lists = pc.split_pattern(pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\1" + GAP), pattern=GAP)
    # Behind the last gap of each list stands an empty piece, which ends up in the suffix.
    sizes = pc.list_value_length(lists).to_numpy()
    n = sizes - 1
    a, b, keep, order = (batch.column(c).to_numpy() for c in DRAWN)
    first, second = np.minimum(a % (n + 1), b % (n + 1)), np.maximum(a % (n + 1), b % (n + 1))

    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    starts = pa.array(np.cumsum(sizes) - sizes)
    ordinals = pc.subtract(pa.array(np.arange(len(units))), starts.take(parents))
    in_prefix = pc.less(ordinals, pa.array(first).take(parents))
    in_suffix = pc.greater_equal(ordinals, pa.array(second).take(parents))
    prefix = _joined(units, in_prefix, first)
    middle = _joined(units, pc.invert(pc.or_(in_prefix, in_suffix)), second - first)
    suffix = _joined(units, in_suffix, sizes - second)

    plain = pc.or_(pa.array((n == 0) | (keep % 100 >= rate)), pc.match_substring_regex(texts, pattern=ANY_MARK))
    form = pc.if_else(plain, "plain", pc.if_else(pa.array(order % 100 < suffix_first), "spm", "psm"))
    p, s, m = (pa.scalar(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE))
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b"")
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b"")
    output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, "psm"), psm, spm))
    chars = [pc.if_else(plain, None, pc.utf8_length(part.view(pa.string())).cast(pa.int64())) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), form, *chars, output.view(pa.string())],
                                      names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(documents: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Training texts with their form, units and the characters of prefix and middle (null if plain).

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these as ``spm``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in blocks(pc.binary_length(batch.column("text")).to_pylist()):
                yield _rearranged(batch.slice(i, j - i), rate, suffix_first)

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    return documents.select(F.col("doc_id").cast("long"), text, *_draws(F.col("doc_id"), seed)).mapInArrow(run, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a training text and its form."""
    part = F.split(output, ANY_MARK, -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
