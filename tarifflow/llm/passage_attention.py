"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages and only the document is labelled.  Every
passage of the whole text is encoded; a gated attention layer, learnt from the
document labels alone, weighs the passages; the score comes from the weighted
passage representation.  One bad stretch in a long text can thus decide.

Training runs on the driver over a bounded sample of labelled documents (see
``Training``); scoring runs over all rows in one narrow stage.

Defined results: a null or empty text is a bag with one all-zero passage and
gets a score as any other; rows are scored one by one, so repeated rows get
equal scores; labels other than 0 and 1 are ignored; with no usable label of
either class every score is the share of label 1 (0.5 without labels); an
empty table gives an empty result.  Other columns, whatever their names, pass
through ``score_quality`` unchanged, except an existing ``score``, which is
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.text_hashes import blocks

PASSAGE_BYTES = 512
WORD_BUCKETS = 32
SYMBOLS = b"!?|#$%&*<>{}[]()=_/\\@~^+-:;.,'\""
# Byte classes: 0 other control, 1 blank, 2 line feed, 3 lower, 4 upper, 5 digit, 6 non-ASCII,
# then one class for each symbol.
N_CLASSES = 7 + len(SYMBOLS)
N_FEATURES = N_CLASSES + 3 + WORD_BUCKETS


def _byte_classes() -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[[9, 11, 12, 13, 32]] = 1
    table[10] = 2
    table[97:123], table[65:91], table[48:58], table[128:] = 3, 4, 5, 6
    table[list(SYMBOLS)] = 7 + np.arange(len(SYMBOLS))
    return table


_CLASSES = _byte_classes()
_WORD_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Training:
    """``max_documents`` labelled documents at most are sampled by hash, and of each
    at most ``max_passages`` evenly spaced passages, so that the driver's share is bounded."""

    max_documents: int = 6000
    max_passages: int = 48
    hidden: int = 16
    epochs: int = 40
    batch: int = 256
    rate: float = 0.01
    decay: float = 1e-4
    seed: int = 17


@dataclass(frozen=True)
class PassageModel:
    """Weights of the fitted network; ``mean`` and ``scale`` standardise the encodings."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    prior: float | None = None

    def scores(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag; bag i begins at passage ``starts[i]``."""
        if self.prior is not None:
            return np.full(len(starts), self.prior)
        return _forward(self.weights, (x - self.mean) / self.scale, starts)["p"]


def _encode_block(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    n = int(counts.sum())
    out = np.zeros((n, N_FEATURES), dtype=np.float32)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data):
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        within = np.arange(len(data)) - np.repeat(first, sizes)
        passage = within // PASSAGE_BYTES + np.repeat(starts, sizes)
        classes = _CLASSES[data]
        out[:, :N_CLASSES] = np.bincount(passage * N_CLASSES + classes, minlength=n * N_CLASSES).reshape(n, -1)
        length = np.maximum(out[:, :N_CLASSES].sum(axis=1), 1)
        blank = (classes == 1) | (classes == 2)
        # A word starts after a blank or at the start of a text.
        begins = ~blank
        begins[1:] &= blank[:-1] | (within[1:] == 0)
        ends = ~blank
        ends[:-1] &= blank[1:] | (within[1:] == 0)
        a, b = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_WORD_VALUES[data])])
        word = sums[b] - sums[a]
        of = passage[a]
        again = np.zeros(len(a), dtype=bool)
        again[1:] = (word[1:] == word[:-1]) & (within[a[1:]] > 0)
        words = np.bincount(of, minlength=n)
        per = np.maximum(words, 1)
        out[:, :N_CLASSES] /= length[:, None]
        out[:, N_CLASSES] = np.bincount(of, weights=again, minlength=n) / per
        out[:, N_CLASSES + 1] = np.log1p(np.bincount(of, weights=b - a, minlength=n) / per)
        out[:, N_CLASSES + 2] = np.log1p(words)
        bucket = ((word * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(59)).astype(np.int64)
        out[:, N_CLASSES + 3:] = np.bincount(of * WORD_BUCKETS + bucket,
                                             minlength=n * WORD_BUCKETS).reshape(n, -1) / per[:, None]
    return out, starts


def encode_passages(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks (first text, last text, passage encodings, first passage of each text)."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    for i, j in blocks([len(t) for t in raw]):
        yield i, j, *_encode_block(raw[i:j])


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-np.clip(h @ w["gate"], -30, 30)))
    e = (t * g) @ w["weigh"]
    a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
    a /= np.repeat(np.add.reduceat(a, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out_bias"][0], -30, 30)))
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "sizes": sizes}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    s = _forward(w, x, starts)
    d = (s["p"] - y) / len(y)
    dz = np.repeat(d[:, None] * w["out"], s["sizes"], axis=0)
    da = (dz * s["h"]).sum(axis=1)
    de = s["a"] * (da - np.repeat(np.add.reduceat(s["a"] * da, starts), s["sizes"]))
    dt = de[:, None] * w["weigh"] * s["g"] * (1 - s["t"] ** 2)
    dg = de[:, None] * w["weigh"] * s["t"] * s["g"] * (1 - s["g"])
    dh = (s["a"][:, None] * dz + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - s["h"] ** 2)
    return {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "attend": s["h"].T @ dt, "gate": s["h"].T @ dg,
            "weigh": (s["t"] * s["g"]).T @ de, "out": s["z"].T @ d, "out_bias": np.array([d.sum()])}


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, how: Training = Training()) -> PassageModel:
    """Fit the attention network to bags of passage encodings and their 0/1 labels (Adam)."""
    if len(set(labels.tolist())) < 2:
        prior = float(labels.mean()) if len(labels) else 0.5
        return PassageModel({}, np.zeros(N_FEATURES), np.ones(N_FEATURES), prior)
    rows = np.concatenate(bags).astype(np.float64)
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    sizes = np.array([len(b) for b in bags])
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    rows = (rows - mean) / scale
    rng, h = np.random.default_rng(how.seed), how.hidden
    shapes = {"encode": (N_FEATURES, h), "encode_bias": (h,), "attend": (h, h), "gate": (h, h), "weigh": (h,),
              "out": (h,), "out_bias": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}
    m, v, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for epoch in range(how.epochs):
        order = rng.permutation(len(bags))
        for part in np.array_split(order, max(1, len(order) // how.batch)):
            n = sizes[part]
            starts = np.concatenate([[0], np.cumsum(n)[:-1]])
            x = rows[np.repeat(firsts[part] - starts, n) + np.arange(n.sum())]
            step += 1
            rate = how.rate * (1 - epoch / how.epochs)
            for k, g in _gradients(w, x, starts, labels[part]).items():
                g = g + how.decay * w[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                w[k] = w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return PassageModel(w, mean, scale)


def fit_quality(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> PassageModel:
    """Fit on ``labels`` (doc_id, quality) and the texts they name.

    The sample is the ``max_documents`` labels with the smallest id hashes; its ids are
    sent to all executors (a table of that size at most), so the texts aren't shuffled.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("double").alias("quality"))
              .filter("doc_id is not null and quality in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(how.max_documents))
    most = how.max_passages

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, j, x, starts in encode_passages(list(batch["text"])):
                bags = [b[np.linspace(0, len(b) - 1, min(len(b), most)).astype(int)]
                        for b in np.split(x, starts[1:])]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[i:j].to_numpy(),
                                    "quality": batch["quality"].iloc[i:j].to_numpy(),
                                    "bag": [b.tobytes() for b in bags]})

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(encode, "doc_id long, quality double, bag binary").toPandas())
    rows = rows.sort_values(["doc_id", "quality", "bag"])
    bags = [np.frombuffer(b, dtype=np.float32).reshape(-1, N_FEATURES) for b in rows["bag"]]
    return fit_bags(bags, rows["quality"].to_numpy(dtype=float), how)


def score_quality(documents: DataFrame, model: PassageModel) -> DataFrame:
    """``documents`` with ``score``, the probability that the whole text has label 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([model.scores(x, starts) for _, _, x, starts
                                            in encode_passages(list(texts))] or [np.zeros(0)]))

    return documents.withColumn("score", score(F.col("text").cast("string")))
