"""Refresh planning: stale stocks, the sector worklist, coverage and URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import consolidated_url, standalone_url
from ..operators import refresh
from ..sources.tables import Tables
from .defaults import AS_OF, BASE_URL, INDEX_ID


def stale_stocks(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF) -> DataFrame:
    """Stocks of an index whose saved page is missing or older than 15 days."""
    t = Tables(spark, data_dir)
    return refresh.stale_stocks(t.stock_master, t.page_snapshots, index_id, as_of).select(
        "stock_id", "symbol", "sector"
    )


def sector_worklist(
    spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF, base_url: str = BASE_URL
) -> DataFrame:
    """Stale stocks of an index grouped by sector with consolidated URLs, largest first."""
    t = Tables(spark, data_dir)
    stale = refresh.stale_stocks(t.stock_master, t.page_snapshots, index_id, as_of)
    return refresh.sector_worklist(stale, base_url)


def stale_worklist_flat(
    spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF, base_url: str = BASE_URL
) -> DataFrame:
    """Stale stocks of an index, one row each, with their sector's worklist rank and URL."""
    t = Tables(spark, data_dir)
    stale = refresh.stale_stocks(t.stock_master, t.page_snapshots, index_id, as_of)
    return refresh.stale_worklist_flat(stale, base_url)


def page_coverage_by_index(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per index, how many stocks have a fresh, stale, undated or no saved page."""
    t = Tables(spark, data_dir)
    return refresh.page_coverage_by_index(t.stock_master, t.page_snapshots, as_of)


def recent_pages(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Saved pages younger than one month, ordered by stock_id."""
    return refresh.recent_pages(Tables(spark, data_dir).page_snapshots, as_of)


def company_urls(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    """Consolidated and standalone statement page URLs of every stock."""
    return Tables(spark, data_dir).stock_master.select(
        "stock_id",
        consolidated_url(base_url, "symbol").alias("consolidated_url"),
        standalone_url(base_url, "symbol").alias("standalone_url"),
    )


def stocks_without_sector(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID) -> DataFrame:
    """Stocks of an index still waiting for sector enrichment (NULL sector only)."""
    return (
        Tables(spark, data_dir)
        .stock_master.filter((F.col("index_id") == index_id) & F.col("sector").isNull())
        .select("stock_id", "symbol", "name")
    )


# Reference SQL (DuckDB, tables as views under their names) for the default
# parameters: index 1, clock 2027-01-06 12:00:00.

STALE_STOCKS_SQL = """
SELECT s.stock_id, s.symbol, s.sector
FROM stock_master s LEFT JOIN page_snapshots p ON p.stock_id = s.stock_id
WHERE s.index_id = 1
  AND (p.stock_id IS NULL
       OR (p.modifiedon IS NOT NULL
           AND CAST(p.modifiedon AS TIMESTAMP) < TIMESTAMP '2027-01-06 12:00:00' - INTERVAL 15 DAY))
"""

PAGE_COVERAGE_BY_INDEX_SQL = """
WITH j AS (
  SELECT s.index_id, p.stock_id AS page_id, p.modifiedon
  FROM stock_master s LEFT JOIN page_snapshots p ON p.stock_id = s.stock_id)
SELECT index_id,
       count(*) AS n_stocks,
       count(*) FILTER (WHERE page_id IS NULL) AS n_never,
       count(*) FILTER (WHERE page_id IS NOT NULL AND modifiedon IS NULL) AS n_undated,
       count(*) FILTER (WHERE CAST(modifiedon AS TIMESTAMP) < TIMESTAMP '2027-01-06 12:00:00' - INTERVAL 15 DAY) AS n_stale,
       count(*) FILTER (WHERE CAST(modifiedon AS TIMESTAMP) >= TIMESTAMP '2027-01-06 12:00:00' - INTERVAL 15 DAY) AS n_fresh
FROM j GROUP BY index_id
"""

RECENT_PAGES_SQL = """
SELECT stock_id, html, modifiedon FROM page_snapshots
WHERE modifiedon IS NOT NULL
  AND CAST(modifiedon AS TIMESTAMP) > TIMESTAMP '2027-01-06 12:00:00' - INTERVAL 30 DAY
ORDER BY stock_id
"""

COMPANY_URLS_SQL = """
SELECT stock_id,
       'https://fundamentals.example/company/' || symbol || '/consolidated/' AS consolidated_url,
       'https://fundamentals.example/company/' || symbol || '/' AS standalone_url
FROM stock_master
"""

STOCKS_WITHOUT_SECTOR_SQL = """
SELECT stock_id, symbol, name FROM stock_master WHERE index_id = 1 AND sector IS NULL
"""

SECTOR_WORKLIST_SQL = """
WITH stale AS (
  SELECT s.stock_id, s.symbol, s.sector
  FROM stock_master s LEFT JOIN page_snapshots p ON p.stock_id = s.stock_id
  WHERE s.index_id = 1
    AND (p.stock_id IS NULL
         OR (p.modifiedon IS NOT NULL
             AND CAST(p.modifiedon AS TIMESTAMP) < TIMESTAMP '2027-01-06 12:00:00' - INTERVAL 15 DAY))),
g AS (
  SELECT sector, count(symbol) AS n,
         list({'stock_id': stock_id,
               'url': 'https://fundamentals.example/company/' || symbol || '/consolidated/'}
              ORDER BY stock_id) AS work
  FROM stale GROUP BY sector)
SELECT sector, n, work,
       CAST(row_number() OVER (ORDER BY n DESC, sector ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""
