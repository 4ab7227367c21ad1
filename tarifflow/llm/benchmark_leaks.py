"""Benchmark passages in documents, also with small edits.

An item may be changed by up to ``edit_share`` of its length.  By the
pigeonhole principle, cutting it into one piece more than that many edits
leaves at least one piece unchanged, so exact piece hits (one automaton pass
over the whole text) find every candidate place; Myers' bit-parallel edit
distance then decides.  Texts are compared in lower case with white space
collapsed.

The benchmark is held in every task.  It is a stated test set, not corpus
data; ``max_characters`` checks its size, and a larger one is searched in
several passes of that size.

Items shorter than ``min_characters`` after normalising would match by chance if
edited or inside words; they count only where they stand unchanged between word
boundaries.

Defined results: null or empty texts and items match nothing; repeated documents give repeated rows, equal items one row each; empty
tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "doc_id long, item_id long, distance long, end long"


@dataclass(frozen=True)
class Leaks:
    edit_share: float = 0.06
    min_characters: int = 40
    max_characters: int = 4_000_000

    def budget(self, item: str) -> int:
        return int(len(item) * self.edit_share) if len(item) >= self.min_characters else 0


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_match(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """(distance, end) of the substring of ``text`` closest to ``pattern``, if within ``budget``.

    One bit of ``plus`` and ``minus`` for each character of the pattern holds the
    difference between neighbouring cells of the distance table's column.
    """
    m = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance, best = full, 0, m, (budget + 1, 0)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best if best[0] <= budget else None


def _pieces(items: list[tuple[int, str]], how: Leaks) -> ahocorasick.Automaton:
    """Each piece with the items that hold it and where."""
    found: dict[str, list[tuple[int, int]]] = {}
    for n, (_, item) in enumerate(items):
        count = how.budget(item) + 1
        cuts = [len(item) * i // count for i in range(count + 1)]
        for a, b in zip(cuts, cuts[1:]):
            found.setdefault(item[a:b], []).append((n, b))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of ``text[start:end]``."""
    joined = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not joined(start) and not joined(end)


def matches(text: str, items: list[tuple[int, str]], automaton: ahocorasick.Automaton, how: Leaks) -> Iterator[tuple[int, int, int]]:
    """(item_id, distance, end) of each item's best match in a normalised text."""
    begins: dict[int, set[int]] = {}
    for last, places in automaton.iter(text):
        for n, offset in places:
            start, item = last + 1 - offset, items[n][1]
            if len(item) >= how.min_characters or stands_alone(text, start, last + 1):
                begins.setdefault(n, set()).add(start)
    for n, starts in begins.items():
        item_id, item = items[n]
        budget, best, done = how.budget(item), None, -1
        for start in sorted(starts):
            if start <= done:
                continue
            # Hits whose places differ by less than the budget are searched as one.
            done = start + budget
            low = max(0, start - budget)
            hit = best_match(item, text[low:done + len(item) + budget], budget)
            if hit and (best is None or hit[0] < best[0]):
                best = (hit[0], low + hit[1])
            if best and not best[0]:
                break
        if best:
            yield item_id, *best


def find_leaks(documents: DataFrame, benchmark: DataFrame, how: Leaks = Leaks()) -> DataFrame:
    """doc_id, item_id, distance in edits and the match's end in the normalised text."""
    groups: list[list[tuple[int, str]]] = [[]]
    room = how.max_characters
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        item = normalised(row["text"])
        if not item:
            continue
        if len(item) > room and groups[-1]:
            groups.append([])
            room = how.max_characters
        groups[-1].append((row["item_id"], item))
        room -= len(item)

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            automaton = _pieces(items, how)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"]) if text and items
                        for hit in matches(normalised(text), items, automaton, how)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "end"])

        return documents.select("doc_id", "text").mapInPandas(run, RESULT)

    return reduce(DataFrame.unionByName, map(search, groups))
