"""Quality rules by robust multivariate outliers.

Word statistics of each whole text are turned into a short vector.  For each
language and source the minimum-covariance-determinant estimate, the mean and
covariance of the most concentrated three quarters of the vectors, describes
ordinary texts without being moved by bad ones; texts far from it in Mahalanobis
distance are rejected, after simple base rules.

Each concentration step is one aggregate: moments are summed by group and
distance bin, and the bins with the smallest distances are added up until they
hold the wanted share of rows.  Groups of any size cost the same few sums.
Small groups are judged by the estimate for all texts of their language, and
those of small languages by the estimate for the whole corpus.

Defined results: words are runs of characters other than ASCII white space;
null and empty texts have no words and fail the base rules; rows that fail them
take no part in the estimates; null languages and sources are groups of their
own; repeated rows get equal results and count each; an empty table gives an
empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.llm.storage import stored

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VECTOR = ["length", "symbols", "lines", "repeats"]
# Differences below these are ordinary whatever the group's spread.
LEAST_SPREAD = [0.08, 0.35, 0.06, 0.06]


@dataclass(frozen=True)
class Outliers:
    """``cutoff`` bounds the squared distance; ordinary vectors would exceed it about once in 10**8.

    Mean and covariance of four columns are 14 numbers; of ``least_rows`` rows, the kept share is nearly two for each.
    """

    kept_share: float = 0.75
    cutoff: float = 43.0
    steps: int = 4
    least_rows: int = 35


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of 8 words that occur at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = pd.factorize(np.array(words, dtype=object))[0]
    if ids.max() + 1 == len(words):
        return 0
    # Names for runs of 2, 4 and 8 words, from pairs of names of half the length.
    for step in (1, 2, 4):
        pair = ids[:-step] * (ids.max() + 1) + ids[step:]
        ids = pd.factorize(pair)[0]
    again = np.bincount(ids)[ids] > 1
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    cover[:n] += again
    cover[WINDOW:WINDOW + n] -= again
    return int((np.cumsum(cover)[:-1] > 0).sum())


def word_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS``."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the word statistics of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([word_statistics(t) for t in batch.pop("text")], dtype=np.int64).reshape(-1, len(COUNTS))
            yield batch.assign(**{c: found[:, i] for i, c in enumerate(COUNTS)})

    keys = [F.col("doc_id").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(c) for c in ("lang", "source"))]
    return documents.select(*keys, F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> F.Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _estimate(group: pd.DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and precision of the rows in the nearest bins that hold ``share`` of a group."""
    d = len(VECTOR)
    group = group.sort_values("bin")
    n = group["n"].to_numpy(dtype=float)
    last = int(np.searchsorted(np.cumsum(n), share * n.sum() - 1e-9)) + 1
    total = group[[f"s{i}" for i in range(d)] + [f"s{i}{j}" for i in range(d) for j in range(i, d)]].to_numpy()[:last].sum(axis=0)
    m = n[:last].sum()
    mean, square = total[:d] / m, np.zeros((d, d))
    square[np.triu_indices(d)] = total[d:] / m
    square = np.triu(square) + np.triu(square, 1).T - np.outer(mean, mean)
    # The nearest part of a normal sample looks narrower than the whole.
    widened = square * (1 + (1 - min(1.0, m / n.sum())) * 2) + np.diag(np.square(LEAST_SPREAD))
    return mean, np.linalg.inv(widened)


def distances(vectors: DataFrame, samples: DataFrame, how: Outliers = Outliers()) -> DataFrame:
    """``vectors`` with their squared ``distance`` from the estimate that ``samples`` give for their stratum.

    Both have a string ``stratum`` and the columns of ``VECTOR``.
    """
    d = range(len(VECTOR))
    x = [F.col(c) for c in VECTOR]
    model = samples.groupBy("stratum").agg(F.array(*(F.percentile_approx(c, 0.5, 1000) for c in VECTOR)).alias("mean"))
    first = np.diag(1 / np.square(LEAST_SPREAD)).ravel().tolist()
    model = stored(model.withColumn("precision", F.array(*map(F.lit, first))))

    def apply(vectors: DataFrame, model: DataFrame) -> DataFrame:
        off = [x[i] - F.col("mean")[i] for i in d]
        square = sum((off[i] * off[j] * F.col("precision")[i * len(VECTOR) + j] for i in d for j in d), F.lit(0.0))
        return vectors.join(model, "stratum").withColumn("distance", F.greatest(square, F.lit(0.0))).drop("mean", "precision")

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        mean, precision = _estimate(group, how.kept_share)
        return pd.DataFrame({"stratum": [key[0]], "mean": [mean], "precision": [precision.ravel()]})

    for _ in range(how.steps):
        moments = apply(samples, model).groupBy("stratum", F.floor(16 * F.log1p("distance")).alias("bin")).agg(
            F.count("*").alias("n"), *(F.sum(x[i]).alias(f"s{i}") for i in d),
            *(F.sum(x[i] * x[j]).alias(f"s{i}{j}") for i in d for j in d if i <= j))
        model = stored(moments.groupBy("stratum").applyInPandas(fit, "stratum string, mean array<double>, precision array<double>"))
    return apply(vectors, model)


def judge(documents: DataFrame, how: Outliers = Outliers()) -> DataFrame:
    """doc_id, the word statistics, base_failed, distance and kept."""
    measured = stored(measure(documents).withColumn("base_failed", base_failed()))
    words = F.col("n_words")
    good = measured.filter("not base_failed").withColumns({
        "length": F.log(F.col("word_chars") / words), "symbols": F.log1p(100 * F.col("n_symbols") / F.col("word_chars")),
        "lines": 10 * F.col("n_dup_lines") / words, "repeats": F.col("n_repeat_words") / words})
    groups = good.groupBy("lang", "source").agg(F.count("*").alias("n")).withColumn(
        "in_lang", F.sum("n").over(Window.partitionBy("lang")))
    own, everything = F.concat_ws("\1", "lang", "source"), F.lit("\2")
    stratum = (F.when(F.col("n") >= how.least_rows, own)
               .when(F.col("in_lang") >= how.least_rows, F.col("lang")).otherwise(everything))
    groups = stored(groups.select("lang", "source", stratum.alias("stratum")))
    # A text counts in every estimate that covers it, whichever it is judged by.
    samples = (good.select(*VECTOR, F.explode(F.array(own, "lang", everything)).alias("stratum"))
               .join(groups.select("stratum").distinct(), "stratum", "left_semi"))
    far = distances(good.join(groups, ["lang", "source"]), samples, how).select("doc_id", *COUNTS, "base_failed", "distance")
    failed = measured.filter("base_failed").select("doc_id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("distance"))
    return far.unionByName(failed).withColumn("kept", F.coalesce(F.col("distance") <= how.cutoff, F.lit(False)))
