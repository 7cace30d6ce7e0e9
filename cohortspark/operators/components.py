"""Connected components of a graph given as an edge table.

Works by alternating two star operations (Kiveris et al., "Connected Components
in MapReduce and Beyond"): the large-star step links each node's larger
neighbours to its smallest neighbour, the small-star step does the same for the
smaller ones. Every component shrinks to a star around its smallest node in a
number of rounds that grows with the logarithm of its diameter, so long chains
need no round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_smallest(edges: DataFrame, end: str, smallest: DataFrame, how: str) -> DataFrame:
    """Add to each edge the smallest neighbour ``m`` of one of its ends.

    Nodes are wrapped for the join. Spark then shuffles ``smallest`` for it instead of joining it where it was
    aggregated, and only such a join has the edges of a very common node split over many tasks.
    """
    return edges.join(smallest.select(F.struct("u").alias("_at"), "m"), F.struct(F.col(end).alias("u")) == F.col("_at"), how)


def _rewire(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over edges (u, v) with u > v; returns edges of the same form."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    if larger:
        # Each edge (u, v) is seen from its smaller end v: u moves to v's smallest neighbour, or stays if v has no smaller one.
        moved = _with_smallest(edges, "v", smallest, "left").select("u", F.coalesce("m", "v").alias("v"))
    else:
        moved = _with_smallest(edges, "u", smallest, "inner").filter(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).unionByName(smallest.withColumnRenamed("m", "v"))
    return moved.distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge table; ``component`` is the
    smallest node reachable from it.

    Edges with a NULL end are ignored; a node that only links to itself is its
    own component. Each round is checkpointed to the session's checkpoint
    folder, which keeps plans short and survives lost executors. Only a row
    count and a checksum of the edges reach the driver.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    nodes = pairs.filter("a = b").select(F.col("a").alias("node")).distinct()
    links = pairs.filter("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct().checkpoint()
    seen = None
    while True:
        links = _rewire(_rewire(links, larger=True), larger=False).checkpoint()
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = nodes.join(links.select(F.col("u").alias("node")), "node", "left_anti").select(
        "node", F.col("node").alias("component")
    )
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(centres).unionByName(alone).distinct()
