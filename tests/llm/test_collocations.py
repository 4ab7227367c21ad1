"""Phrase counts, scores and ranks against the rule worked out over all texts at once.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tarifflow.llm import collocations as mining


def plain_rule(rows, least, longest, top):
    found, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                found.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture
def small_buffers(monkeypatch):
    """Tasks hand on their counts after a few words and pairs."""
    monkeypatch.setattr(mining, "PAIRS", 500)
    monkeypatch.setattr(mining, "WORDS", 5)


def made_up_rows():
    rng = random.Random(3)
    words = ["New", "york", "city", "the", "of", "É", "é", "\x85", "\xa0", "a-b", "東京", "ice", "cream"]
    weights = [3, 3, 2, 9, 6, 1, 1, 1, 1, 1, 1, 2, 2]
    glue = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "\v", "!", ":"]
    texts = ["".join(rng.choices(words, weights)[0] + rng.choice(glue) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += ["ice cream in New York city. "] * 60 + [None, "", " ", ".", "one", "word " * 4000]
    return [(rng.choice(["en", "fr", None]), t) for t in texts]


def test_phrases_follow_the_rule(spark, small_buffers):
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, t, i) for i, (lang, t) in enumerate(rows)], "lang string, text string, n int").repartition(6)
    for least, longest, top in ((10, 4, 40), (3, 3, 500)):
        found = mining.collocations(docs, least, longest, top).collect()
        assert sorted(map(tuple, found)) == plain_rule(rows, least, longest, top)


def test_no_documents(spark):
    assert mining.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    left, right = (keys[(3000 * rng.random(400_000) ** 4).astype(int)] for _ in range(2))
    numbers = mining._Numbers(keys[:2500].view(np.int64).tolist())
    found = {}
    for x, y, n in mining.count_pairs(left, right, numbers, numbers):
        for pair, times in zip(zip(x.tolist(), y.tolist()), n.tolist()):
            assert pair not in found
            found[pair] = times
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_long_texts_are_cut_at_separators(monkeypatch):
    monkeypatch.setattr(mining, "CHUNK", 20)
    data = b"one two three four, five six " + b"x" * 90 + b". seven\neight " + b"nine " * 30
    parts = list(mining._chunks(data))
    assert b"".join(parts) == data and len(parts) == 3
    assert all(part[-1:] in (b",", b".", b"\n") for part in parts[:-1])
