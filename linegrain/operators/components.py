"""Connected components of a graph that is too large for one machine.

Each round lets every node point its larger neighbours at its smallest one, and then its
smaller neighbours as well. The edges turn into stars around the smallest node of each
component within a number of rounds that grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegrain.session import ensure_checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """``a, m``: each node with the smallest of itself and its neighbours ``b``.

    Kept as files, so that the join with a node of very many edges can be split.
    """
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")).checkpoint()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    ``a`` and ``b`` are columns of one orderable type; ``component`` is the smallest node
    that can be reached. Repeated edges, loops and edges with a null end change nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        down = down.checkpoint()
        lowest = _smallest(down)
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest)
        edges = small.filter("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
