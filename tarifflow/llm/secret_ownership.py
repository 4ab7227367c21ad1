"""Secrets in texts, told apart by who holds them across the corpus.

Candidates come from patterns: assignments of a password-like name, access key
ids, long hexadecimal strings and, as the method's own kind, opaque tokens that
mix letters and digits.  The hash of each value is counted over the whole
corpus by distinct repositories and distinct owners: a value that many owners
hold is a widely copied example, one that stays with few is live-looking.
Opaque tokens count as secrets only in that second case.

Defined results: a null or empty text has no spans; repeated rows get equal
results each; null repositories or owners count as one unnamed owner; an empty
table gives an empty result.  Only the columns named are read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.storage import stored

# Kind, pattern, group with the value, least length of that group.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
]
# Opaque tokens hold a letter and a digit.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
KINDS = [k for k, *_ in PATTERNS] + ["opaque"]
SPAN = "struct<start:long,rank:int,end:long,value:string>"


@dataclass(frozen=True)
class Ownership:
    """A value with at least ``example_owners`` owners is taken for a copied example."""

    example_owners: int = 4


def candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind's rank, end, hash of the value) of each candidate, in code points."""
    found = []
    for rank, (_, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), rank, m.end(), m.group(group)) for m in pattern.finditer(text or "")
                  if len(m.group(group)) >= least]
    known = sorted((a, b) for a, _, b, _ in found)
    for m in TOKEN.finditer(text or ""):
        if LETTER.search(m.group()) and DIGIT.search(m.group()) and not any(a < m.end() and m.start() < b for a, b in known):
            found.append((m.start(), len(PATTERNS), m.end(), m.group()))
    return [(a, r, b, hashlib.sha256(v.encode()).hexdigest()[:32]) for a, r, b, v in sorted(found)]


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source",
                 how: Ownership = Ownership()) -> DataFrame:
    """doc_id and ``secrets``, an array of (start, kind, end, repositories, owners, live) in text order.

    Texts are read once: the candidates, few beside the texts, are stored and counted from there.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["spans"] = [[dict(zip(("start", "rank", "end", "value"), c)) for c in candidates(t)] for t in batch["text"]]
            yield batch.drop(columns="text")

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.col(repository).cast("string").alias("repository"),
                            F.col(owner).cast("string").alias("owner"), F.col("text").cast("string").alias("text"))
    scanned = stored(rows.mapInPandas(scan, f"row long, doc_id long, repository string, owner string, spans array<{SPAN}>"))
    spans = scanned.select("row", "repository", "owner", F.inline("spans"))
    count = lambda name: (spans.select("value", F.coalesce(name, F.lit("")).alias(name)).distinct()
                          .groupBy("value").agg(F.count("*").alias(f"n_{name}")))
    held = count("repository").join(count("owner"), "value")
    judged = (spans.select("row", "start", "rank", "end", "value").join(held, "value")
              .withColumn("live", F.col("n_owner") < how.example_owners)
              .filter(F.col("live") | (F.col("rank") < len(PATTERNS))))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1)
    lists = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "rank", "end", kind.alias("kind"), F.col("n_repository").alias("repositories"),
        F.col("n_owner").alias("owners"), "live"))).alias("secrets"))
    empty = F.array().cast(lists.schema["secrets"].dataType)
    return scanned.select("row", "doc_id").join(lists, "row", "left").select("doc_id", F.coalesce("secrets", empty).alias("secrets"))


def redact(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """``documents`` with each live-looking secret replaced by a mark of its kind; all rows stay.

    ``secrets`` is the result of ``find_secrets`` for the same documents; only
    documents with a live-looking secret are rewritten.
    """
    live = (secrets.select("doc_id", F.filter("secrets", lambda s: s["live"]).alias("live"))
            .filter("size(live) > 0").dropDuplicates(["doc_id"]))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if found is not None and text is not None:
                parts, at = [], 0
                for s in found:
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], f"[{s['kind']} removed]"]
                    at = max(at, s["end"])
                text = "".join(parts) + text[at:]
            out.append(text)
        return pd.Series(out, dtype=object)

    kept = documents.join(live, "doc_id", "left_anti")
    # As one column, a document can't clash with the secrets by name.
    found = documents.select("doc_id", F.struct("*").alias("document")).join(live, "doc_id")
    return kept.unionByName(found.select(F.col("document").withField("text", cut("document.text", "live")).alias("document"))
                            .select("document.*").select(*documents.columns))
