"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.llm.checkpoints import cut


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    `links` has columns `a` and `b`; direction, repeats and links to itself do not matter.
    Returns `node` and `component`, one row per node.  Every pass hooks the neighbours of a
    node onto the smallest of them, first those above the node, then those below it, until
    all links point at the smallest node of their component.  No pass gathers a node's
    neighbours in one task: they meet only as a minimum and in a join that Spark can split.
    """
    edges = _downward(links.select(F.col("a").alias("hi"), F.col("b").alias("lo")))
    edges, state = _settle(edges)
    while True:
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("least"))
        large = (
            both.where("lo > hi")
            .join(lowest, "hi")
            .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        )
        large = large.where("hi <> lo")
        lowest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(lowest, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        after, new_state = _settle(_downward(small.union(lowest)))
        if new_state == state:
            break
        edges, state = after, new_state
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("hi <> lo").select(
        F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")
    ).distinct()


def _settle(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges computed, with a digest that tells whether a pass changed them."""
    edges = cut(edges)
    digest = edges.agg(
        F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    ).first()
    return edges, tuple(digest)
