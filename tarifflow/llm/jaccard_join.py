"""Set-similarity self-join on word shingles with partition-and-enumerate signatures.

Two texts link when the Jaccard similarity of their shingle sets is at least
``percent`` / 100.  Sets are put in size bands; similar sets share a band or
lie in neighbouring ones, and there their symmetric difference has a known
bound k.  The shingle domain is dealt to more than k partitions, so linked sets
have equal contents in some of them, and a set's signatures are its contents
partition by partition.  Empty or nearly empty ones would bring unrelated texts
together: a set gives signatures for its k + 1 fullest partitions only, and of
those two linked sets always have one in common.  That makes the join exact;
every candidate is verified on the whole texts.

Texts with equal sets are joined first and go on as one.  Where few texts share
a signature, small bit sketches of their sets rule out most pairs that can't be
similar.  What is left makes families, and members are compared by how they differ from what most of
their family holds, so a large group of near copies costs a few comparisons a
member and not one for each pair.

Defined results: words are runs of characters other than ASCII white space,
A-Z lower-cased; a text with fewer words than a shingle has one shingle, the
whole sequence; null, empty or blank texts have none and link with nothing.
Rows that repeat a doc_id must repeat its text.  An empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.llm.components import smallest_reachable
from tarifflow.llm.storage import one_row_per_id, settled, stored
from tarifflow.llm.text_hashes import SpanHasher, mix

# Partitions for each shingle in which linked sets can differ.
PARTITIONS = 1.3
BAND_RATIO = 1.4
# Texts with one signature that are compared pair by pair; more of them are one family.
PAIRED_TEXTS = 32
# Bits in the sketch of a set; sets of up to about twice as many shingles can be told apart.
SKETCH_BITS = 1024


@dataclass(frozen=True)
class Similarity:
    words: int = 5
    percent: int = 80

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether two sorted arrays of distinct shingle hashes are similar enough."""
        if not len(a) or not len(b) or 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)):
            return False
        both = np.concatenate([a, b])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= self.percent * (len(both) - common)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.zeros(0, dtype=np.uint64)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(tokens))
    return np.unique(SpanHasher(b" ".join(tokens)).spans(starts[:len(tokens) - span + 1], ends[span - 1:]))


def _bands(n: int, percent: int) -> list[tuple[int, int]]:
    """(band, largest size in it): the set's own band, and the next if a similar set can lie there."""
    band = int(np.log(n) / np.log(BAND_RATIO) + 1e-9)
    top = lambda b: int(BAND_RATIO ** (b + 1)) + 1
    largest = n * 100 // percent
    return [(b, top(b)) for b in (band, band + 1) if b == band or int(np.log(largest + 1) / np.log(BAND_RATIO) + 1e-9) >= b]


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a non-empty set; two sets that link have one in common."""
    out = []
    spread = mix(found)
    for band, top in _bands(len(found), percent):
        # |A - B| + |B - A| <= (1 - s) / (1 + s) * (|A| + |B|), and neither exceeds the band's top.
        differing = (100 - percent) * 2 * top // (100 + percent)
        partitions = int(PARTITIONS * differing) + 1
        place = (spread % np.uint64(partitions)).astype(np.int64)
        sums = np.zeros(partitions, dtype=np.uint64)
        np.add.at(sums, place, spread)
        held = np.bincount(place, minlength=partitions)
        made = mix(mix(sums) + np.arange(partitions, dtype=np.uint64) + np.uint64(band << 40))
        # Linked sets agree in all but ``differing`` partitions.  In an order that both follow,
        # the first of those is therefore among the first differing + 1 of each.
        out.append(made[np.lexsort([made, -held])[:differing + 1]])
    return np.concatenate(out).view(np.int64)


def sketch(found: np.ndarray) -> np.ndarray:
    """A bit for each remainder that some shingle of the set leaves, 64 of them a number."""
    bits = np.zeros(SKETCH_BITS, dtype=bool)
    bits[(found % np.uint64(SKETCH_BITS)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def shingle_summaries(documents: DataFrame, how: Similarity) -> DataFrame:
    """doc_id, n_shingles, two hashes and the sketch of the shingle set of every text."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, how.words)
                one, two = (int(x.view(np.int64)) for x in (found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)))
                rows.append((doc_id, len(found), one, two, sketch(found)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return documents.select("doc_id", "text").mapInPandas(
        summarise, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def text_signatures(texts: DataFrame, how: Similarity) -> DataFrame:
    """(id, signature) of every text with words."""

    def list_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, how.words) for text in batch["text"]]
            held = [signatures(found, how.percent) if len(found) else np.zeros(0, dtype=np.int64) for found in sets]
            yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), [len(h) for h in held]),
                                "signature": np.concatenate(held) if held else np.zeros(0, dtype=np.int64)})

    return texts.select("id", "text").mapInPandas(list_signatures, "id long, signature long")


def _possible_pairs(pairs: DataFrame, summaries: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) of ids whose sketches don't rule out that they are similar."""

    def lacking(x: str, y: str) -> Column:
        """Bits of x that y hasn't; each stands for a shingle at least that y hasn't."""
        bits = F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q))))
        return F.aggregate(bits, F.lit(0), lambda total, n: total + n)

    for i in ("a", "b"):
        pairs = pairs.join(summaries.select(F.col("doc_id").alias(i), F.col("n_shingles").alias(f"n_{i}"),
                                            F.col("sketch").alias(f"sketch_{i}")), i)
    common = F.least(F.col("n_a") - lacking("sketch_a", "sketch_b"), F.col("n_b") - lacking("sketch_b", "sketch_a"))
    return pairs.filter(100 * common >= how.percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _meetings(signed: DataFrame, summaries: DataFrame, how: Similarity) -> DataFrame:
    """Links (a, b) that connect all similar texts, and some others, by their common signatures."""
    bucket = Window.partitionBy("signature")
    shared = stored(signed.select("id", "signature", F.min("id").over(bucket).alias("leader"), F.count("*").over(bucket).alias("texts"))
                    .filter("texts > 1"))
    many = shared.filter(F.col("texts") > PAIRED_TEXTS).select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    # Similar texts have many signatures in common, so the same few ids meet again and again.
    few = (shared.filter(F.col("texts") <= PAIRED_TEXTS).groupBy("signature")
           .agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids").distinct())
    pairs = stored(few.select("ids", F.explode("ids").alias("a"))
                   .select("a", F.explode(F.filter("ids", lambda i: i > F.col("a"))).alias("b")).distinct())
    return many.unionByName(_possible_pairs(pairs, summaries, how))


def _centred(near: DataFrame, how: Similarity) -> DataFrame:
    """The sets of each family as differences from the shingles that most of its members hold.

    ``near`` has id, family and shingles.  ``off`` are all shingles in which id differs from the
    common set, those that many members have off last; ``cost`` is what they cost in similarity,
    and ``floor`` what a set without differences has.
    """
    sizes = near.groupBy("family").agg(F.count("*").alias("members"))
    common = F.when(2 * F.col("n") > F.col("members"), F.col("shingle"))
    off_in = F.when(common.isNull(), F.col("n")).otherwise(F.col("members") - F.col("n"))
    often = F.when(off_in >= F.greatest(F.lit(20), F.col("members") / 50), F.col("shingle"))
    held = (near.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle")
            .agg(F.count("*").alias("n")).filter("n > 1").join(sizes, "family")
            .groupBy("family").agg(F.collect_list(common).alias("common"), F.collect_list(often).alias("often")))
    none = F.array().cast("array<long>")
    apart = (near.join(held, "family", "left")
             .withColumns({"common": F.coalesce("common", none), "often": F.coalesce("often", none)})
             .withColumns({"added": F.array_except("shingles", "common"), "lacking": F.array_except("common", "shingles"),
                           "floor": -(100 - how.percent) * F.size("common") / 2})
             .withColumn("off", F.array_sort(F.concat("added", "lacking"))))
    return stored(apart.select(
        "id", "family", F.size("shingles").alias("n"), "floor",
        (how.percent * F.size("added") + 100 * F.size("lacking") + F.col("floor")).alias("cost"),
        F.concat(F.array_except("off", "often"), F.array_intersect("off", "often")).alias("off")))


def _links(near: DataFrame, how: Similarity) -> DataFrame:
    """Links (a, b) that connect what is similar within each family.

    With costs as in ``_centred``, x and y are similar exactly when
    (100 + percent) * |off(x) & off(y)| >= cost(x) + cost(y).  A sum of costs of at most 0
    therefore links, and then both also link with the member of least cost: one comparison
    a member covers all of these pairs.  All others must share shingles that are off the
    common ones, and so many that one is among the first of both (a prefix filter).
    """
    apart = _centred(near, how)
    costs = apart.select("family", "id", "cost")
    least = costs.groupBy("family").agg(F.min(F.struct("cost", "id")).alias("least"))
    central = (costs.join(least, "family").filter("cost + least.cost <= 0 and id <> least.id")
               .select(F.col("id").alias("a"), F.col("least.id").alias("b")))
    both = 100 + how.percent
    # A partner differs in at most (100 - percent) / percent * n shingles, so its cost can't be much less.
    need = F.greatest(F.col("cost") + F.col("floor"),
                      2 * F.col("cost") - 100 * F.floor((100 - how.percent) * F.col("n") / how.percent)) / both
    prefix = F.greatest(F.lit(0), F.size("off") - F.greatest(F.lit(1), F.ceil(need)) + 1).cast("int")
    first = apart.select("id", "family", "n", "cost", F.size("off").alias("size"),
                         F.posexplode(F.slice("off", F.lit(1), prefix)).alias("place", "shingle"))
    x, y = first.alias("x"), first.alias("y")
    # What can still be shared from this place on must be enough; sizes must be close, too.
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    enough = both * rest >= F.col("x.cost") + F.col("y.cost")
    close = (100 * F.col("x.n") >= how.percent * F.col("y.n")) & (100 * F.col("y.n") >= how.percent * F.col("x.n"))
    found = (F.col("x.family") == F.col("y.family")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") > F.col("y.id"))
    pairs = stored(x.join(y, found & enough & close).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    sets = apart.select("id", "off", "cost")
    similar = (pairs.join(sets.toDF("a", "off_a", "cost_a"), "a").join(sets.toDF("b", "off_b", "cost_b"), "b")
               .filter(both * F.size(F.array_intersect("off_a", "off_b")) >= F.col("cost_a") + F.col("cost_b")).select("a", "b"))
    return central.unionByName(similar)


def similarity_components(documents: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    spark = documents.sparkSession
    summaries = stored(shingle_summaries(documents, how))
    sets = ["set_a", "set_b", "n_shingles"]
    whole = stored(summaries.filter("n_shingles > 0").groupBy(*sets)
                   .agg(F.min("doc_id").alias("first")))
    texts = one_row_per_id(documents.select("doc_id", "text")).withColumnRenamed("doc_id", "id")
    # Signatures are made from the texts again: storing and moving them would take more room than the texts.
    # Copies are far fewer than texts, so that leaving them out by their ids seldom moves the texts.
    copies = stored(summaries.join(whole, sets).filter("doc_id <> first").select(F.col("doc_id").alias("id")).distinct())
    apart = text_signatures(texts.join(copies, "id", "left_anti"), how)
    families = settled(spark, lambda: smallest_reachable(_meetings(apart, summaries, how)).toDF("id", "family"))

    def list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "family": batch["family"],
                                "shingles": [shingles(t, how.words).view(np.int64) for t in batch["text"]]})

    def linked() -> DataFrame:
        near = stored(texts.join(families, "id").select("id", "family", "text")
                      .mapInPandas(list_shingles, "id long, family long, shingles array<long>"))
        return smallest_reachable(_links(near, how))

    labels = settled(spark, linked)
    named = whole.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        *sets, F.coalesce("component", "first").alias("component_id"))
    return (summaries.select("doc_id", *sets).distinct().join(named, sets, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
