"""Same-company detection: connected components over shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize
from .components import connected_components


def company_clusters(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(stock_id, cluster_id, cluster_size): each node with the smallest node id of its component.

    ``memberships`` has (stock_id, key) rows; nodes sharing a key are linked.
    Every node of a key is linked to the key's smallest node, so a key shared
    by a huge number of nodes gives as many links, not pairs."""
    first = memberships.groupBy("key").agg(F.min("stock_id").alias("_first"))
    links = memberships.join(first, "key").select("stock_id", "_first")
    found = connected_components(links).withColumnRenamed("node", "stock_id")
    labels = nodes.select("stock_id").distinct().join(found, "stock_id", "left").select(
        "stock_id", F.coalesce("component", "stock_id").alias("cluster_id")
    )
    labels = materialize(labels, "clusters")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("stock_id", "cluster_id", "cluster_size")


def twin_sector_proposals(stocks: DataFrame, clusters: DataFrame) -> DataFrame:
    """For stocks with NULL sector, the most frequent sector of their cluster
    (ties alphabetically), its most frequent industry, and the smallest
    stock id carrying that sector."""
    s = stocks.select("stock_id", "sector", "industry").join(clusters.select("stock_id", "cluster_id"), "stock_id")
    known = s.filter(F.col("sector").isNotNull() & (F.col("sector") != ""))
    by_sector = known.groupBy("cluster_id", "sector").agg(
        F.count(F.lit(1)).alias("_n"), F.min("stock_id").alias("_src")
    )
    best = by_sector.groupBy("cluster_id").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("sector"), F.col("_src"))).alias("b")
    ).select("cluster_id", F.col("b.sector").alias("proposed_sector"), F.col("b._src").alias("source_stock_id"))
    ind = (
        known.filter(F.col("industry").isNotNull())
        .groupBy("cluster_id", "sector", "industry")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("cluster_id", "sector")
        .agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("industry"))).alias("i"))
        .select("cluster_id", F.col("sector").alias("proposed_sector"), F.col("i.industry").alias("proposed_industry"))
    )
    proposals = best.join(ind, ["cluster_id", "proposed_sector"], "left")
    todo = s.filter(F.col("sector").isNull()).select("stock_id", "cluster_id")
    return todo.join(proposals, "cluster_id").select(
        "stock_id", "proposed_sector", "proposed_industry", "source_stock_id"
    )
