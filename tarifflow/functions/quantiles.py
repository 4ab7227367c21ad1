"""Exact order statistics without funnelling a whole column into one task.

Spark's exact ``percentile`` merges every distinct value into a single buffer,
which does not scale.  Here equal values are counted first.  Splits taken from
an approximate sketch then cut the distinct values into ranges; ranges that
hold a wanted rank are cut again until few values are left.  Ties count once,
so every cut narrows the search, and the driver never receives more than
``max_collect`` values.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COLLECT = 50_000
SPLITS = 64


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """How often each value v stands in column number c."""
    values = F.array(*[F.struct(F.lit(i).alias("c"), F.col(name).cast("double").alias("v")) for i, name in enumerate(columns)])
    return (df.select(F.inline(values)).filter(F.col("v").isNotNull() & ~F.isnan("v"))
            .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))


def _ranges(counts: DataFrame, inside: Column, ends: set, accuracy: int) -> list:
    """Consecutive value ranges (lo, hi, rows, distinct) of each column, cut finely where ``inside`` holds.

    ``ends`` holds (column, border) for both sides of what is inside.  Cut there too, no range takes
    in values that were already ruled out.
    """
    at = [i / SPLITS for i in range(1, SPLITS)]
    found = counts.filter(inside).groupBy("c").agg(F.percentile_approx("v", at, accuracy).alias("s")).collect()
    splits = {r["c"]: sorted({*r["s"], *(border for c, border in ends if c == r["c"])}) for r in found}
    borders = F.get(F.lit([splits.get(c, [0.0]) for c in range(max(splits) + 1)]), F.col("c"))
    place = F.coalesce(F.size(F.filter(borders, lambda s: s < F.col("v"))), F.lit(0))
    return (counts.groupBy("c", place.alias("place"))
            .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("rows"), F.count("*").alias("distinct"))
            .orderBy("c", "place").collect())


def exact_quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10_000,
                    max_collect: int = MAX_COLLECT) -> list[float | None]:
    """Linearly interpolated quantiles at position q*(n-1) of the sorted values.

    NULL and NaN are ignored.  Returns None for every q on empty input.
    """
    return exact_quantiles_of(df, [column], qs, accuracy, max_collect)[column]


def exact_quantiles_of(df: DataFrame, columns: list[str], qs: list[float], accuracy: int = 10_000,
                       max_collect: int = MAX_COLLECT) -> dict[str, list[float | None]]:
    """The quantiles of several columns, found in one search over all of them."""
    counts = _value_counts(df, columns).persist()
    try:
        sizes = {r["c"]: r for r in counts.groupBy("c").agg(F.sum("n").alias("rows"), F.count("*").alias("distinct")).collect()}
        ends = {c: sorted({end(q * (r["rows"] - 1)) for q in qs for end in (math.floor, math.ceil)}) for c, r in sizes.items()}
        left = sum(r["distinct"] for r in sizes.values())
        inside, below, borders = F.lit(True), {(c, -math.inf): 0 for c in sizes}, set()
        while left > max_collect:
            held, before = [], dict.fromkeys(sizes, 0)
            for r in _ranges(counts, inside, borders, accuracy):
                if any(before[r["c"]] <= k < before[r["c"]] + r["rows"] for k in ends[r["c"]]):
                    held.append((r, before[r["c"]]))
                before[r["c"]] += r["rows"]
            inside = reduce(lambda a, b: a | b, [(F.col("c") == r["c"]) & F.col("v").between(r["lo"], r["hi"]) for r, _ in held])
            borders = {(r["c"], border) for r, _ in held for border in (math.nextafter(r["lo"], -math.inf), r["hi"])}
            below, narrowed = {(r["c"], r["lo"]): b for r, b in held}, sum(r["distinct"] for r, _ in held)
            if narrowed >= left:
                raise ValueError(f"{len(qs)} quantiles of {len(columns)} columns need more than {max_collect} values at once")
            left = narrowed
        found, seen, column = {}, 0, None
        for c, v, n in counts.filter(inside).orderBy("c", "v").collect():
            seen = below.get((c, v), seen if c == column else 0)
            column = c
            found.update({(c, k): v for k in ends[c] if seen <= k < seen + n})
            seen += n
    finally:
        counts.unpersist()

    def quantile(c: int, q: float) -> float | None:
        if c not in sizes:
            return None
        at = q * (sizes[c]["rows"] - 1)
        low, high = found[c, math.floor(at)], found[c, math.ceil(at)]
        return low + (at - math.floor(at)) * (high - low)

    return {name: [quantile(c, q) for q in qs] for c, name in enumerate(columns)}
