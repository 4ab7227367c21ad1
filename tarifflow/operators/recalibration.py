"""Factors per category level that make expected and observed claims agree.

The book is first summed by the combination of its tariff levels.  There are no
more combinations than the deployed tariff can tell apart, whatever the size of
the book, so the factors are solved for on those sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators.scoring import level_value
from tarifflow.sources.model_tables import Glm, bounded_rows

PROPORTIONAL_ROUNDS = 50
NEWTON_STEPS = 100
PRECISION = 1e-13


def balancing_factors(places: np.ndarray, expected: np.ndarray, observed: np.ndarray, size: int) -> np.ndarray:
    """A factor for each of ``size`` places, so that scaled and observed sums agree at each.

    A row of ``places`` names the places whose factors scale that row's expected value.
    Proportional fitting comes near; Newton steps also finish where a factor tends to 0.
    """
    def sums(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(at, weights=values, minlength=size) for at in places.T)

    wanted = sums(observed)
    live = (wanted[places] > 0).all(axis=1)
    places, expected = places[live], expected[live]
    logs = np.zeros(size)
    scaled = lambda logs: expected * np.exp(logs[places].sum(axis=1))
    for _ in range(PROPORTIONAL_ROUNDS):
        for at in places.T:
            have = np.bincount(at, weights=scaled(logs), minlength=size)
            logs[have > 0] += np.log(wanted[have > 0] / have[have > 0])
    loss = lambda logs: scaled(logs).sum() - wanted @ logs
    for _ in range(NEWTON_STEPS):
        now = scaled(logs)
        gap = wanted - sums(now) if len(now) else np.zeros(size)
        if np.abs(gap).max() <= PRECISION * wanted.sum():
            break
        curvature = np.zeros((size, size))
        for a in places.T:
            for b in places.T:
                np.add.at(curvature, (a, b), now)
        step = np.linalg.lstsq(curvature, gap, rcond=None)[0]
        while loss(logs + step) > loss(logs) + PRECISION * wanted.sum() and np.abs(step).max() > PRECISION:
            step = step / 2
        logs = logs + step
    return np.where(wanted > 0, np.exp(logs), 0.0)


def level_factors(book: DataFrame, glm: Glm) -> dict[str, dict[str | None, float]]:
    """Per category, the factor of each level that the tariff knows; None is the shared baseline.

    ``book`` carries the categories, exposure, claim_nb and expected_claim_freq.  A level without
    claims gets 0, one without rows 1.
    """
    levels = {f: [None, *sorted(glm.levels.get(f, {}))] for f in config.CATEGORICAL_FEATURES}
    starts = np.cumsum([0, *map(len, levels.values())])
    places = [level_value(F.col(f), {lv: start + i for i, lv in enumerate(known) if i}, start).cast("int").alias(f"at_{f}")
              for start, (f, known) in zip(starts.tolist(), levels.items())]
    cells = bounded_rows(
        book.select(*places, (F.col("expected_claim_freq") * F.col("exposure")).alias("expected"), "claim_nb")
        .groupBy(*[f"at_{f}" for f in levels]).agg(F.sum("expected"), F.sum("claim_nb").cast("double")), "combinations of tariff levels")
    table = np.array(sorted(map(tuple, cells)), dtype=float).reshape(len(cells), len(levels) + 2)
    places = table[:, :len(levels)].astype(int)
    found = balancing_factors(places, table[:, -2], table[:, -1], int(starts[-1]))
    found[np.setdiff1d(np.arange(starts[-1]), places)] = 1.0
    return {f: dict(zip(known, found[start:].tolist())) for start, (f, known) in zip(starts, levels.items())}


def factor_of_row(factors: dict[str, dict[str | None, float]]) -> Column:
    """The product of a row's factors."""
    product = F.lit(1.0)
    for f, known in factors.items():
        product = product * level_value(F.col(f), {lv: v for lv, v in known.items() if lv is not None}, known[None])
    return product
