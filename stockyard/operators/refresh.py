"""Which stocks need their company page refreshed, and what is fresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import older_than, younger_than
from ..functions.urls import consolidated_url
from ..sources.store import materialize

STALE_DAYS = 15
RECENT_DAYS = 30


def stale_stocks(stocks: DataFrame, snapshots: DataFrame, index_id: int | None, as_of, days: int = STALE_DAYS) -> DataFrame:
    """Stocks of one index, or of every index if it is None, with no saved page
    or a dated page older than ``days``.

    A saved page with a NULL date is not stale. Only the snapshot keys and
    dates are read, never the stored HTML.
    """
    pages = snapshots.select("stock_id", "modifiedon", F.lit(True).alias("_has_page"))
    return (
        stocks.filter(F.col("index_id").isNotNull() if index_id is None else F.col("index_id") == index_id)
        .join(pages, "stock_id", "left")
        .filter(F.col("_has_page").isNull() | older_than("modifiedon", as_of, days))
        .drop("_has_page", "modifiedon")
    )


def sector_worklist(stale: DataFrame, base_url: str) -> DataFrame:
    """Stale stocks grouped by sector with their consolidated URLs.

    ``work`` is one array of (stock_id, url) structs sorted by stock_id, so ids
    and URLs stay aligned; ``n`` counts stocks with a symbol. ``rank`` orders
    groups by ``n`` descending, then sector with NULL last. Groups are written
    once; the ranking reads their counts alone, so the arrays never meet in
    one task.
    """
    work = F.sort_array(F.collect_list(F.struct("stock_id", consolidated_url(base_url, "symbol").alias("url"))))
    groups = materialize(stale.groupBy("sector").agg(F.count("symbol").alias("n"), work.alias("work")), "sector-worklist")
    return _with_rank(groups, groups, "rank").select("sector", "n", "work", "rank")


def _with_rank(rows: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Adds the rank of each row's sector by the counts ``n``."""
    order = Window.orderBy(F.desc("n"), F.asc_nulls_last("_sector"))
    ranks = counts.select(F.col("sector").alias("_sector"), "n").select("_sector", F.row_number().over(order).cast("int").alias(name))
    return rows.join(ranks, rows["sector"].eqNullSafe(F.col("_sector"))).drop("_sector")


def stale_worklist_flat(stale: DataFrame, base_url: str) -> DataFrame:
    """The worklist as one row per stale stock: sector, its rank (as in
    ``sector_worklist``), stock_id, symbol and consolidated URL. Nothing is
    gathered per sector, so the largest sector costs what any other does."""
    stale = materialize(stale.select("sector", "stock_id", "symbol"), "stale-stocks")
    counts = stale.groupBy("sector").agg(F.count("symbol").alias("n"))
    return _with_rank(stale, counts, "sector_rank").select(
        "sector", "sector_rank", "stock_id", "symbol", consolidated_url(base_url, "symbol").alias("url")
    )


def page_coverage_by_index(stocks: DataFrame, snapshots: DataFrame, as_of, days: int = STALE_DAYS) -> DataFrame:
    """Per index: stocks with no page, an undated page, a stale page or a fresh one."""
    pages = snapshots.select("stock_id", "modifiedon", F.lit(True).alias("_has_page"))
    j = stocks.select("stock_id", "index_id").join(pages, "stock_id", "left")
    never = F.col("_has_page").isNull()
    undated = ~never & F.col("modifiedon").isNull()
    stale = ~never & F.col("modifiedon").isNotNull() & older_than("modifiedon", as_of, days)

    def n(c):
        return F.count(F.when(c, 1)).cast("bigint")

    return j.groupBy("index_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stocks"),
        n(never).alias("n_never"),
        n(undated).alias("n_undated"),
        n(stale).alias("n_stale"),
        n(~never & ~undated & ~stale).alias("n_fresh"),
    )


def recent_pages(snapshots: DataFrame, as_of, days: int = RECENT_DAYS) -> DataFrame:
    """Saved pages strictly younger than ``days`` (a month is 30 days), by stock_id."""
    return younger_pages(snapshots, as_of, days).orderBy("stock_id")


def younger_pages(snapshots: DataFrame, as_of, days: int = RECENT_DAYS) -> DataFrame:
    """The pages of ``recent_pages`` in no order, so that none of them moves."""
    return snapshots.filter(F.col("modifiedon").isNotNull() & younger_than("modifiedon", as_of, days)).select(
        "stock_id", "html", "modifiedon"
    )
