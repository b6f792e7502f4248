"""Connected components of links that may be far too many for one machine.

Each round hangs every node on the smallest node that it or its neighbours know of, until
nothing moves. Rounds are written to the shared folder, so lost executors repeat little.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all but the smallest nodes.

    Links are undirected; repeated links, links of a node to itself and nulls do no harm.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    edges = materialize(edges.where("node != component and component is not null").distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).head()
        if now == before or not now[0]:
            return edges
        before = now
        edges = materialize(shorten(materialize(lower(edges), "links")), "links")


def lower(edges: DataFrame) -> DataFrame:
    """Hang each node on the smallest neighbour of the node that it hangs on."""
    both = edges.union(edges.select("component", "node")).toDF("component", "neighbour")
    lowest = both.groupBy("component").agg(F.min("neighbour").alias("lowest")).where("lowest < component")
    # Only nodes with a smaller neighbour are joined, so the largest groups' heads are not.
    moved = edges.join(materialize(lowest, "links"), "component", "left")
    return moved.select("node", F.coalesce("lowest", "component").alias("component")).distinct()


def shorten(edges: DataFrame) -> DataFrame:
    """Hang all nodes that a node hangs on, and the node itself, on the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    others = edges.join(lowest, "node").where("component != lowest").select("component", "lowest")
    return lowest.union(others).toDF("node", "component").distinct()


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows of one batch, the smallest row linked with it by the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        moved = (label[a] != low) | (label[b] != low)
        if not moved.any():
            return label
        a, b, low = a[moved], b[moved], low[moved]
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (shorter := label[label]).tobytes() != label.tobytes():
            label = shorter
