"""Tree ensembles compiled to leaf masks, for any number and size of trees.

Number a tree's leaves from left to right.  A split that sends a row to the
right rules out all leaves on its left; the row's leaf is the first that no
split of the tree rules out (Lucchese et al. 2015).  What a feature's value
rules out depends only on the thresholds below it, so each feature has a table
with one line of leaf masks per interval between thresholds.  Scoring a row is
one lookup a feature and a bitwise AND, with no walk from node to node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tarifflow.sources.model_tables import Booster, Tree

WORD = 64
# Words of leaf masks held at once while rows are scored.
BLOCK = 1 << 20


@dataclass
class _Compiled:
    first: np.ndarray                   # first mask word of each tree, and the number of words
    values: list[np.ndarray]            # leaf values of each tree, from left to right
    thresholds: list[np.ndarray]        # per feature, ascending
    masks: list[np.ndarray]             # per feature: a line per interval, and a last one for missing values


def _leaf_spans(tree: Tree) -> tuple[list[float], list[tuple[dict, int, int]]]:
    """The leaf values from left to right, and each split with the leaves [from, to) on its left.

    A leaf without a value, or a branch that leads to no node, is a leaf of NaN: rows that end there have no score.
    """
    values, splits, left_from = [], [], {}
    todo = [(0, False)]
    while todo:
        n, left_done = todo.pop()
        node = tree.nodes.get(n)
        if node is None or node["feature"] is None:
            values.append(float("nan") if node is None or node["value"] is None else float(node["value"]))
        elif left_done:
            splits.append((node, left_from[n], len(values)))
            todo.append((node["right"], False))
        else:
            left_from[n] = len(values)
            todo += [(n, True), (node["left"], False)]
    return values, splits


def _without(start: int, end: int, words: int) -> np.ndarray:
    """Mask words with the leaves [start, end) ruled out."""
    keep = np.ones(words * WORD, dtype=np.uint8)
    keep[start:end] = 0
    return np.packbits(keep, bitorder="little").view("<u8")


class TreeMasks:
    """Some trees of a booster, ready to score arrays of feature values (NaN: missing)."""

    def __init__(self, booster: Booster, first: int = 0, end: int | None = None):
        trees = [_leaf_spans(t) for t in booster.trees[first:end]]
        words = [-(-len(values) // WORD) for values, _ in trees]
        starts = np.concatenate([[0], np.cumsum(words)]).astype(int)
        found = {f: [] for f in booster.feature_cols}
        for (_, splits), start, n in zip(trees, starts, words):
            for node, low, high in splits:
                # No value is at most a missing threshold.
                threshold = float("-inf") if node["threshold"] is None else float(node["threshold"])
                found[node["feature"]].append((threshold, not node["default_left"], start, _without(low, high, n)))
        thresholds, masks = [], []
        for f in booster.feature_cols:
            borders = np.array(sorted({t for t, *_ in found[f]}))
            table = np.full((len(borders) + 2, starts[-1]), ~np.uint64(0))
            for threshold, missing_right, start, mask in found[f]:
                part = slice(start, start + len(mask))
                table[np.searchsorted(borders, threshold) + 1, part] &= mask
                if missing_right:
                    table[-1, part] &= mask
            table[:-1] = np.bitwise_and.accumulate(table[:-1], axis=0)
            thresholds.append(borders)
            masks.append(table)
        self.compiled = _Compiled(starts, [np.array(values) for values, _ in trees], thresholds, masks)

    def leaf_values(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree in turn, the value that every row of ``x`` gets."""
        c = self.compiled
        lines = [np.where(np.isnan(column), len(borders) + 1, np.searchsorted(borders, column, side="left"))
                 for column, borders in zip(x.T, c.thresholds)]
        tree = 0
        while tree < len(c.values):
            # As many whole trees as fit into a block, one at least.
            end = max(tree + 1, int(np.searchsorted(c.first, c.first[tree] + BLOCK // max(1, len(x)), side="right")) - 1)
            part = slice(c.first[tree], c.first[end])
            left = np.full((len(x), part.stop - part.start), ~np.uint64(0))
            for line, borders, table in zip(lines, c.thresholds, c.masks):
                if len(borders):
                    left &= table[:, part][line]
            # The lowest bit that is left; leaves beyond a tree's last are never reached before it.
            lowest = np.bitwise_count((left & (~left + np.uint64(1))) - np.uint64(1)).astype(np.int32)
            for t in range(tree, end):
                words = slice(c.first[t] - part.start, c.first[t + 1] - part.start)
                if words.stop - words.start == 1:
                    leaf = lowest[:, words.start]
                else:
                    word = (left[:, words] != 0).argmax(axis=1)
                    leaf = WORD * word + lowest[:, words][np.arange(len(x)), word]
                yield c.values[t][leaf]
            tree = end

    def add_scores(self, x: np.ndarray, score: np.ndarray) -> np.ndarray:
        """``score`` plus the leaf values of all trees, added in their order."""
        for values in self.leaf_values(x):
            score = score + values
        return score
