"""Rearranged training texts against the rule worked out text by text.  All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tarifflow.llm.fill_in_middle import fill_in_middle, restored


def plain_rule(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_texts_follow_the_rule(spark):
    rng = random.Random(1)
    parts = ["a", "Zb", "é", "ß", "東", "\U0001f600", "̇", " ", "\n", "\r\n", "\x00", "\x85", "7", "<", ">", "<p>", "ÿ", "\\1", "$1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "word " * 300_000, "東" * 100_000, "a<P>b", "<M>", "x<S>", "same", "same"]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "no id", "s"), (5, texts[5], "s")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    found = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", restored(F.col("output"), F.col("form"))).collect()
    order = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, found), key=order) == sorted([(i, *plain_rule(i, t)) for i, t, _ in rows], key=order)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
