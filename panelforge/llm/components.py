"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.storage import stored


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges (a[i], b[i]) and, for each, the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        open_ = low != high
        if not open_.any():
            return nodes, nodes[root]
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: the smallest node it
    reaches.  Roots are listed as well; nulls and loops are ignored.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Minima are
    combined before the shuffle and joined back, so no task holds all the
    neighbours of one node, and only edge counts reach the driver."""
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pairs, seen = stored(pairs, "edges"), None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == seen:
            break
        seen = now
        both = pairs.select(F.col("node").alias("at"), F.col("root").alias("to")).union(pairs.select("root", "node"))
        lowest = both.groupBy("at").agg(F.min("to").alias("low")).select("at", F.least("at", "low").alias("low"))
        large = both.filter("to > at").join(lowest, "at").select(F.col("to").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(small.union(lowest.select("node", "low")).distinct(), "edges")
    return pairs.union(pairs.select(F.col("root").alias("node"), "root").distinct())
