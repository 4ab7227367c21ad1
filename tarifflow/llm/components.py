"""Connected components of a link table, by alternating star contractions.

Each step replaces a node's links by links to its smallest neighbour, so every
component ends as a star around its smallest member after a number of steps
that grows with the logarithm of its size.  Nothing is collected; the steps
are joins and aggregates whose rows never outnumber the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.storage import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component): for each linked id the smallest id that links lead to.

    ``links`` has columns a and b (long) in any order; repeated links and links
    from an id to itself do no harm.  Ids without links aren't returned.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Larger neighbours of each node move to its smallest neighbour.
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then each node and its smaller neighbours move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(moved.filter("a <> b").distinct())
        after = _signature(edges)
        if after == before:
            break
        before = after
    star = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return star.unionByName(star.select(F.col("component").alias("id"), "component").distinct())
