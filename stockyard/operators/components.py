"""Connected components of a link table in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node linked to a smaller one.

    ``links`` has two columns of one orderable type, in any direction and with
    repeats; rows with a null are ignored. The component is the smallest node
    that can be reached. Nodes that are the smallest of their component, and
    nodes without links, have no row.

    Each round first hangs the larger neighbours of every node, then its
    smaller ones, under the smallest node next to it. Paths shrink by a
    constant factor a round, so a chain of n nodes takes about log2(n) rounds.
    The smallest neighbour is a map-side combined aggregation; rows are never
    expanded into pairs. Every round is written out, which cuts the lineage.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("peer")).filter(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    edges = materialize(edges.distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select("node", F.col("peer").alias("component"))
        seen = state
        edges = materialize(_hang_smaller(_hang_larger(edges)), "components")


def _with_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("peer").alias("low"))
    return edges.join(smallest, "node").withColumn("low", F.least("low", "node"))


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("peer").alias("node"), F.col("node").alias("peer")))
    near = _with_smallest(both).filter(F.col("peer") > F.col("node"))
    return near.select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    near = _with_smallest(edges)
    own = near.select("node", F.col("low").alias("peer"))
    others = near.filter(F.col("peer") != F.col("low")).select(F.col("peer").alias("node"), F.col("low").alias("peer"))
    return own.unionByName(others).distinct()
