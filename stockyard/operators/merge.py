"""Keyed merges that produce the next state of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import parse_as_of

STOCK_COLUMNS = [
    "stock_id", "index_id", "symbol", "name", "date_of_listing", "isin_number",
    "sector", "industry", "about",
]


def global_row_number(df: DataFrame, order_cols: list, name: str = "rn") -> DataFrame:
    """A 1-based row number over a total order, without one-partition windows.

    Rows are range-partitioned and sorted, counted per partition, and each
    partition adds the rows of the partitions before it. Only the table of
    per-partition counts (one row per partition) is broadcast. The frame is
    materialized first so both passes see the same partitioning.
    """
    from ..sources.store import materialize

    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered, "ranked")
    firsts = ordered.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = firsts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # Within a partition, monotonically_increasing_id counts up from the first row.
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
        .drop("_pid", "_mid", "_first", "_n", "_offset")
    )


def global_running_sum(df: DataFrame, order_cols: list[str], value: str, name: str) -> DataFrame:
    """The running sum of ``value``, a row's own included, over a total order.

    Works like ``global_row_number``: each range of rows is summed on its own
    and adds the totals of the ranges before it."""
    from ..sources.store import materialize

    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = materialize(df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id()), "summed")
    totals = ranges.groupBy("_pid").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.withColumn(name, F.sum(value).over(within))
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_pid", "_offset")
    )


def insert_new_stocks(stocks: DataFrame, records: DataFrame) -> DataFrame:
    """Insert-if-absent on (index_id, symbol). Existing rows never change.

    New stock ids are the current maximum plus the rank of the new key by
    (index_id, symbol), so applying the same records again adds nothing.
    """
    new = records.select("index_id", "symbol", "name", "date_of_listing", "isin_number").join(
        stocks.select("index_id", "symbol"), ["index_id", "symbol"], "left_anti"
    )
    ranked = global_row_number(new, ["index_id", "symbol"], "_rank")
    top = stocks.agg(F.max("stock_id")).first()[0] or 0
    added = ranked.select(
        (F.lit(top) + F.col("_rank")).cast("bigint").alias("stock_id"),
        "index_id", "symbol", "name", "date_of_listing", "isin_number",
        F.lit(None).cast("string").alias("sector"),
        F.lit(None).cast("string").alias("industry"),
        F.lit(None).cast("string").alias("about"),
    )
    return stocks.select(*STOCK_COLUMNS).unionByName(added)


def update_stock_profile(stocks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Set sector, industry and about from profiles with the same stock_id.

    A match flag (not coalesce) decides, so an empty or NULL profile value is
    written as it is. Unknown ids add nothing; other columns stay.
    """
    p = profiles.select(
        "stock_id",
        F.col("sector").alias("_sector"),
        F.col("industry").alias("_industry"),
        F.col("about").alias("_about"),
        F.lit(True).alias("_hit"),
    )
    j = stocks.join(p, "stock_id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        "stock_id", "index_id", "symbol", "name", "date_of_listing", "isin_number",
        F.when(hit, F.col("_sector")).otherwise(F.col("sector")).alias("sector"),
        F.when(hit, F.col("_industry")).otherwise(F.col("industry")).alias("industry"),
        F.when(hit, F.col("_about")).otherwise(F.col("about")).alias("about"),
    )


def upsert_pages(snapshots: DataFrame, pages: DataFrame, as_of) -> DataFrame:
    """Insert or replace each stock's saved page, dated with the run day."""
    day = parse_as_of(as_of).date()
    new = pages.select("stock_id", "html", F.lit(day).alias("modifiedon"))
    kept = snapshots.select("stock_id", "html", "modifiedon").join(new.select("stock_id"), "stock_id", "left_anti")
    return kept.unionByName(new)


def upsert_facts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Replace stored facts with new ones of the same (stock_id, year, metric).

    Keys absent from ``new`` survive, so a page that lacks a metric or a year
    leaves the stored value alone.
    """
    cols = ["stock_id", "year", "metric", "value", "is_filled", "is_ttm"]
    fresh = new.select(*cols)
    kept = stored.select(*cols).join(fresh.select("stock_id", "year", "metric"), ["stock_id", "year", "metric"], "left_anti")
    return kept.unionByName(fresh)
