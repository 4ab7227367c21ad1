"""Frequent phrases whose words keep together, per language.

Phrases are counted a word longer at a time.  Every pass pairs the phrases of
the length before with the word that follows; both are numbered by frequency,
and the grid of number pairs is cut into square tiles.  A task counts a tile
that it fills well in a dense array, addressed directly, and the others, with
all pairs outside the grid, as sorted coordinates.  Only sums leave the task, so
a pair that is everywhere costs no more than others.  A phrase can only be
frequent if its parts are; those known to be rare are skipped by a bit map of
fixed size, which never leaves out a frequent one.

Words, phrases and pairs are told apart by 64-bit hashes while they are
counted; among a billion phrases a given one meets another's hash with a chance
of 1 in 10 billion.

Defined results: A-Z are lower-cased; a null text counts as empty and a null
language as ``und``; repeated rows count each time; phrases equal in score and
count are ranked in byte order; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.llm.storage import stored
from tarifflow.llm.text_hashes import SpanHasher, blocks, mix

BLANKS, SEPARATORS = b" \t", b".,;:!?\n\v\f\r"
# Texts are hashed in chunks of about this many bytes.
CHUNK = 1_000_000
# Most frequent phrases and words with numbers, the side of a tile, and the pairs that make it dense.
NUMBERED, SIDE, DENSE = 8_192, 1_024, 50_000
# Pairs that a task gathers before it counts them, and distinct words that it keeps.
PAIRS, WORDS = 500_000, 150_000
RARE_BITS = 1 << 26
# Tasks that mark frequent phrases, each in a map of its own that goes to the driver.
MARKING_TASKS = 16

_LOWER = bytes(range(256)).lower()
_KIND = np.array([1 if b in BLANKS else 2 if b in SEPARATORS else 0 for b in range(256)], dtype=np.uint8)
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _chunks(data: bytes) -> Iterator[bytes]:
    """``data`` in parts of about ``CHUNK`` bytes that end at separators."""
    start = 0
    while start < len(data):
        end, size = start, CHUNK
        while end <= start:
            end = start + size
            if end < len(data):
                end = max(data.rfind(bytes([s]), start, end) for s in SEPARATORS) + 1
            size *= 2
        yield data[start:end]
        start = end


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for i, j in blocks(pc.binary_length(batch.column("text")).to_pylist(), 4 * CHUNK):
            langs, texts = batch.column("lang")[i:j].to_pandas(), batch.column("text")[i:j]
            for lang, at in langs.groupby(langs).indices.items():
                # A line feed parts pieces, so no phrase crosses two texts.
                for chunk in _chunks(b"\n".join(texts.take(pa.array(at)).to_pylist()).translate(_LOWER)):
                    yield lang, chunk


class _Words:
    """The words of a chunk: where they stand, their keys, and the piece that each lies in."""

    def __init__(self, lang: str, data: bytes):
        kind = _KIND[np.frombuffer(data, dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        salt = np.frombuffer(hashlib.md5(lang.encode()).digest()[:8], dtype=np.uint64)
        self.keys = mix(SpanHasher(data).spans(self.starts, self.ends) + salt)
        self.pieces = np.cumsum(kind == 2, dtype=np.int32)[self.starts]

    def phrases(self, length: int) -> np.ndarray:
        """The key of the phrase of ``length`` words that starts at each word, pieces aside."""
        keys = self.keys
        for i in range(1, length):
            keys = joined_key(keys[:-1], self.keys[i:])
        return keys


def joined_key(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(phrase * _ODD + word)


def count_words(texts: DataFrame) -> DataFrame:
    """lang, word and n of every word; a null word has the number of all words of the language."""

    def handed(counts: Counter) -> pa.RecordBatch:
        langs, words = zip(*counts)
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()),
                                           pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for lang, data in _texts_by_language(batches):
            words = _Words(lang, data)
            if not len(words.keys):
                continue
            _, first, n = np.unique(words.keys, return_index=True, return_counts=True)
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), n.tolist())
            for start, end, times in spans:
                counts[lang, data[start:end]] += times
            counts[lang, None] += len(words.keys)
            if len(counts) > WORDS:
                yield handed(counts)
                counts.clear()
        if counts:
            yield handed(counts)

    return texts.mapInArrow(run, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class _Numbers:
    """Frequent phrases by number, the most frequent first."""

    def __init__(self, keys: list[int]):
        self.keys = np.array(keys, dtype=np.int64).view(np.uint64)
        self.order = np.argsort(self.keys)
        self.sorted = self.keys[self.order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.keys) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], -1)


def count_pairs(left: np.ndarray, right: np.ndarray, phrases: _Numbers, words: _Numbers) -> Iterator[tuple]:
    """Distinct (left, right) keys with their counts, in some parts."""
    a, b = phrases.of(left), words.of(right)
    inside = (a >= 0) & (b >= 0)
    others = np.lexsort((right[~inside], left[~inside]))
    x, y = left[~inside][others], right[~inside][others]
    if len(x):
        first = np.flatnonzero(np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])]))
        yield x[first], y[first], np.diff(first, append=len(x))

    a, b = a[inside], b[inside]
    across = NUMBERED // SIDE
    tiles = (a // SIDE * across + b // SIDE).astype(np.int16)
    cells = (a % SIDE * SIDE + b % SIDE)[np.argsort(tiles, kind="stable")]
    ends = np.cumsum(np.bincount(tiles, minlength=across * across))
    for tile, (start, end) in enumerate(zip([0, *ends], ends)):
        if end - start >= DENSE:
            table = np.bincount(cells[start:end], minlength=SIDE * SIDE)
            found = np.flatnonzero(table)
            n = table[found]
        else:
            found, n = np.unique(cells[start:end], return_counts=True)
        if len(found):
            yield (phrases.keys[tile // across * SIDE + found // SIDE], words.keys[tile % across * SIDE + found % SIDE], n)


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """One bit for each key's hash; its size doesn't depend on the number of phrases."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(RARE_BITS, dtype=bool)
        for batch in batches:
            bits[batch.column("key").to_numpy().view(np.uint64) % np.uint64(RARE_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], names=["bits"])

    bits = np.zeros(RARE_BITS // 8, dtype=np.uint8)
    for row in phrases.select("key").coalesce(MARKING_TASKS).mapInArrow(mark, "bits binary").toLocalIterator():
        bits |= np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def count_longer(texts: DataFrame, length: int, phrases: DataFrame, words: DataFrame) -> DataFrame:
    """left (a phrase's key), right (the next word's) and n of the phrases of ``length`` words.

    ``phrases`` are the frequent ones a word shorter; what holds a rare one may be left out.
    """
    spark = texts.sparkSession
    top = lambda df: _Numbers([r["key"] for r in df.orderBy(F.desc("n"), "key").limit(NUMBERED).select("key").collect()])
    shared = spark.sparkContext.broadcast((top(phrases), top(words), _bit_map(phrases)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered, numbered_words, bits = shared.value

        def counted(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
            for columns in count_pairs(*map(np.concatenate, zip(*parts)), numbered, numbered_words):
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["left", "right", "n"])

        parts, size = [], 0
        for lang, data in _texts_by_language(batches):
            found = _Words(lang, data)
            if len(found.keys) < length:
                continue
            shorter = found.phrases(length - 1)
            at = shorter % np.uint64(RARE_BITS)
            frequent = (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
            whole = frequent[:-1] & frequent[1:] & (found.pieces[:1 - length] == found.pieces[length - 1:])
            parts.append((shorter[:-1][whole], found.keys[length - 1:][whole]))
            size += int(whole.sum())
            if size >= PAIRS:
                yield from counted(parts)
                parts, size = [], 0
        if size:
            yield from counted(parts)

    return texts.mapInArrow(run, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words found ``least`` times or more, and the number of words per language."""
    @F.pandas_udf("long")
    def key(langs: pd.Series, found: pd.Series) -> pd.Series:
        # Hashed as in the texts, a word at a time.
        return pd.Series([0 if word is None else int(_Words(lang, bytes(word)).keys.view(np.int64)[0])
                          for lang, word in zip(langs, found)], dtype="int64")

    kept = stored(count_words(texts).filter(F.col("word").isNull() | (F.col("n") >= least)).select(
        key("lang", "word").alias("key"), "lang", F.col("word").cast("string").alias("phrase"), "n"))
    totals, words = kept.filter("phrase IS NULL").select("lang", "n"), kept.filter("phrase IS NOT NULL")

    @F.pandas_udf("long")
    def joined(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(joined_key(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64)).view(np.int64))

    levels, phrases = [words], words
    for length in range(2, longest + 1):
        longer = count_longer(texts, length, phrases, words).filter(F.col("n") >= least)
        phrases = stored(longer.join(phrases.select(F.col("key").alias("left"), "lang", "phrase"), "left")
                         .join(words.select(F.col("key").alias("right"), F.col("phrase").alias("word")), "right")
                         .select(joined("left", "right").alias("key"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n"))
        levels.append(phrases)
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every.select("lang", "phrase", "n"), totals


def _parts(words: str, least: int) -> F.Column:
    """All runs of ``least`` or more words inside a phrase, the phrase itself left out."""
    size = F.size(words)
    runs = F.flatten(F.transform(F.sequence(F.lit(least), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    return F.when(size > least, runs).otherwise(F.array().cast("array<string>"))


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how rarely their parts occur apart.

    A phrase found ``a`` times scores 2,000,000 * a / (l + r) for the cut into parts found l and r
    times where that is least.  It gives way to a longer phrase around it that is found at least
    ``inside_percent`` as often.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    counts, totals = frequent_phrases(texts, least, longest)
    phrases = (counts.withColumn("words", F.split("phrase", " ", -1)).filter(F.size("words") > 1)
               .withColumnRenamed("n", "a"))

    around = (phrases.select("lang", F.explode(_parts("words", 2)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    free = phrases.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))

    cut = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    cuts = (free.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", cut(F.lit(1), F.col("k")).alias("left"),
                    cut(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")))
    found = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
             .withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) DIV CAST(l + r AS DECIMAL(20, 0))"))
             .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("least")))
    best = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "least.l", "least.r", "n", "least.score"))
