"""Connected components of a graph given as a table of edges.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It takes a logarithmic number of iterations even on long chains, never increases
the edge count, and needs only each node's minimum neighbour rather than its adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure


def connected_components(edges: DataFrame) -> Measured:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    directed_edges = measure(_orient_edges(edges, "a", "b"))
    while not _is_star_forest(directed_edges.rows):
        directed_edges = measure(_small_star(_large_star(directed_edges)))
    return directed_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "points"
        )
    )
    return (
        endpoints.groupBy("end")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("inner"))
        .where("inner")
        .isEmpty()
    )


def _large_star(edges: Measured) -> Measured:
    """Redirect each edge to the smallest node that its current root points to, if any."""
    next_roots = _smallest_roots(edges).select(F.col("node").alias("root"), "smallest")
    joined = join_balanced(edges.rows, next_roots, "root", "left")
    return edges.bounding(
        joined.select("node", F.coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges: Measured) -> DataFrame:
    """Connect each node and all of its current roots to the smallest of those roots."""
    members = F.explode(F.array("node", "root")).alias("member")
    joined = join_balanced(edges.rows, _smallest_roots(edges), "node", costly_left=True)
    return _orient_edges(joined.select(members, "smallest"), "member", "smallest")


def _smallest_roots(edges: Measured) -> Measured:
    return edges.bounding(
        edges.rows.groupBy("node").agg(F.min("root").alias("smallest"))
    )


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Direct each edge from its larger endpoint (``node``) to its smaller (``root``). Drop duplicates and self-loops."""
    without_loops = edges.where(F.col(src) != F.col(dst))
    return without_loops.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    ).distinct()
