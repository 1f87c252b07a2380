"""Stocks that were added again under a new ticker, brought back to one id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_space
from .facts import fundamentals_long


def renamed_listings(stocks: DataFrame) -> DataFrame:
    """(stock_id, keeps_id) for every stock whose index lists its ISIN more than
    once; keeps_id is the lowest id of the group, and stays."""
    listed = stocks.filter(trim_space("isin_number") != "")
    groups = listed.groupBy("index_id", "isin_number").agg(F.min("stock_id").alias("keeps_id"), F.count(F.lit(1)).alias("_n"))
    return listed.join(groups.filter("_n > 1"), ["index_id", "isin_number"]).select("stock_id", "keeps_id")


def merge_facts(wide: DataFrame, renamed: DataFrame) -> DataFrame:
    """Long facts with those of retired ids moved to the id that stays. Where
    several ids have a value, that of the highest id counts."""
    long = fundamentals_long(wide)
    others = long.join(renamed, "stock_id", "left_anti").withColumn("source_stock_id", F.col("stock_id"))
    # Only the facts of renamed stocks are grouped.
    moved = long.join(renamed, "stock_id").groupBy("keeps_id", "year", "metric").agg(F.max(F.struct("stock_id", "value")).alias("r"))
    return others.unionByName(
        moved.select(F.col("keeps_id").alias("stock_id"), "year", "metric", "r.value", F.col("r.stock_id").alias("source_stock_id"))
    )


def merge_stocks(stocks: DataFrame, renamed: DataFrame) -> DataFrame:
    """One row per listing: that of the id that stays, with the newest symbol and name."""
    newest = stocks.join(renamed, "stock_id").groupBy("keeps_id").agg(F.max(F.struct("stock_id", "symbol", "name")).alias("_new"))
    kept = stocks.join(renamed.filter("stock_id <> keeps_id"), "stock_id", "left_anti")
    joined = kept.join(newest, kept["stock_id"] == newest["keeps_id"], "left")
    latest = {name: F.when(F.col("_new").isNull(), F.col(name)).otherwise(F.col("_new")[name]).alias(name) for name in ("symbol", "name")}
    return joined.select(*(latest.get(name, F.col(name)) for name in stocks.columns))


def merge_saved_pages(snapshots: DataFrame, renamed: DataFrame) -> DataFrame:
    """Each listing's latest saved page, under the id that stays. Dates and ids
    decide before any page moves."""
    dated = snapshots.select("stock_id", "modifiedon").join(renamed, "stock_id")
    latest = dated.groupBy("keeps_id").agg(F.max(F.struct("modifiedon", "stock_id")).alias("r")).select("keeps_id", "r.stock_id")
    others = snapshots.join(renamed, "stock_id", "left_anti")
    return others.unionByName(snapshots.join(latest, "stock_id").select(F.col("keeps_id").alias("stock_id"), "html", "modifiedon"))
