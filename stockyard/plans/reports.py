"""Reports over the facts store, the stock master and the crawl log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, facts, fetch_rates, rate_limits, refresh, responses
from ..session import new_output_dir
from ..sources import store
from ..sources.tables import METRIC_COLUMNS, Tables
from .defaults import AS_OF, FACT_YEAR, INDEX_ID


def _long(t: Tables) -> DataFrame:
    return facts.fundamentals_long(t.yearly_financials)


def _wide(t: Tables) -> DataFrame:
    return t.yearly_financials


def metric_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of every stored metric of every stock."""
    return analytics.metric_yoy_growth(_long(Tables(spark, data_dir)))


def sales_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year compound annual sales growth ending at the latest positive year."""
    return analytics.sales_cagr(_wide(Tables(spark, data_dir)))


def sector_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: reporting companies, total sales and profit, mean margin."""
    t = Tables(spark, data_dir)
    return analytics.sector_year_totals(_wide(t), t.stock_master)


def top_sales_by_sector(spark: SparkSession, data_dir: str, year: int = FACT_YEAR, k: int = 10) -> DataFrame:
    """The k largest companies by sales in each sector for one year."""
    t = Tables(spark, data_dir)
    return analytics.top_sales_by_sector(_wide(t), t.stock_master, year, k)


def roce_rank_in_industry(spark: SparkSession, data_dir: str, year: int = FACT_YEAR) -> DataFrame:
    """Each company's percent rank of return on capital within its industry."""
    t = Tables(spark, data_dir)
    return analytics.roce_rank_in_industry(_wide(t), t.stock_master, year)


def fact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values far from their metric's cross-company median that year."""
    return analytics.fact_outliers(_long(Tables(spark, data_dir)))


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stored metric is reported, and how often it is zero."""
    return analytics.metric_coverage(_long(Tables(spark, data_dir)))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each metric per year."""
    return analytics.approx_metric_quantiles(_long(Tables(spark, data_dir)))


def sales_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Next year's sales per company from the trend of its whole history."""
    return analytics.sales_forecast(_wide(Tables(spark, data_dir)), as_of)


def usable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl responses that can be parsed: status 200 and a non-empty body."""
    return responses.usable_responses(Tables(spark, data_dir).fetch_responses)


def land_fetch_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current response per stock and basis; unknown bases are quarantined.

    Writes ``current`` and ``quarantine`` under ``out_dir`` and returns the
    current-response table as written."""
    raw = Tables(spark, data_dir).fetch_responses
    out = out_dir or new_output_dir(spark, "responses")
    store.write_snapshot(responses.quarantined_responses(raw), f"{out}/quarantine")
    return store.write_snapshot(responses.current_responses(raw), f"{out}/current")


def crawl_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crawl outcomes by page basis and HTTP status."""
    return analytics.crawl_status_daily(Tables(spark, data_dir).fetch_responses)


def refetch_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks fetched at least three times, with rate-limit and success counts."""
    return analytics.refetch_hotspots(Tables(spark, data_dir).fetch_responses)


def approx_refetch_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stocks taking the largest share of crawl traffic."""
    return analytics.heavy_hitters(Tables(spark, data_dir).fetch_responses)


def rate_limit_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stocks, hours, page kinds or sectors, alone or combined, that draw
    far more rate-limited responses than usual."""
    t = Tables(spark, data_dir)
    features = rate_limits.response_features(analytics.distinct_responses(t.fetch_responses), t.stock_master)
    return rate_limits.rate_limit_patterns(store.materialize(features, "response-features"))


def plan_fetch_rates(spark: SparkSession, data_dir: str, usual_days: float = 15) -> DataFrame:
    """How often to fetch each stock's page, at the cost of fetching every page
    each ``usual_days`` days."""
    t = Tables(spark, data_dir)
    stocks = t.stock_master.select("stock_id")
    pages = responses.usable_responses(t.fetch_responses).join(stocks, "stock_id", "left_semi")
    changes = store.materialize(fetch_rates.page_changes(pages), "page-changes")
    rates = store.materialize(fetch_rates.change_rates(stocks, changes, usual_days), "change-rates")
    return fetch_rates.plan_fetches(rates, rates.count() / usual_days)


def page_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fetched consolidated pages differ from the saved page."""
    t = Tables(spark, data_dir)
    return analytics.page_change_detection(t.page_snapshots, responses.current_responses(t.fetch_responses))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks per sector, pages saved, page sizes and fact years."""
    t = Tables(spark, data_dir)
    return analytics.load_summary(t.stock_master, t.page_snapshots, t.yearly_financials)


def review_sample_by_sector(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF,
                            k: int = 20, seed: int = 7) -> DataFrame:
    """A reproducible random sample of up to k stale stocks per sector."""
    t = Tables(spark, data_dir)
    stale = refresh.stale_stocks(t.stock_master, t.page_snapshots, index_id, as_of)
    return analytics.review_sample(stale, k, seed)


# Reference SQL (DuckDB, tables as views under their names) for the default parameters.

_DISTINCT_FACTS = "(SELECT DISTINCT * FROM yearly_financials)"

_LONG_FACTS = f"""
(UNPIVOT {_DISTINCT_FACTS} ON COLUMNS(* EXCLUDE (stock_id, year)) INTO NAME metric VALUE value)
"""

METRIC_YOY_GROWTH_SQL = f"""
WITH l AS {_LONG_FACTS}
SELECT c.stock_id, c.metric, c.year, c.value, p.value AS prev_value,
       CASE WHEN p.value = 0 THEN NULL ELSE (c.value - p.value) / abs(p.value) END AS growth
FROM l c JOIN l p ON p.stock_id = c.stock_id AND p.metric = c.metric AND p.year = c.year - 1
"""

SALES_CAGR_SQL = """
WITH p AS (SELECT DISTINCT stock_id, year, sales FROM yearly_financials WHERE sales > 0),
     e AS (SELECT stock_id, max(year) AS end_year FROM p GROUP BY stock_id)
SELECT e.stock_id, e.end_year, a.sales AS sales_start, b.sales AS sales_end,
       pow(b.sales / a.sales, 1.0 / 5) - 1 AS cagr
FROM e JOIN p b ON b.stock_id = e.stock_id AND b.year = e.end_year
       JOIN p a ON a.stock_id = e.stock_id AND a.year = e.end_year - 5
"""

SECTOR_YEAR_TOTALS_SQL = f"""
SELECT s.sector, y.year, count(y.sales) AS n_stocks, sum(y.sales) AS total_sales,
       sum(y.net_profit) AS total_net_profit, avg(y.opm) AS avg_opm
FROM {_DISTINCT_FACTS} y JOIN stock_master s ON s.stock_id = y.stock_id
GROUP BY s.sector, y.year
"""

TOP_SALES_BY_SECTOR_SQL = f"""
SELECT sector, rank, stock_id, symbol, sales FROM (
  SELECT s.sector,
         CAST(row_number() OVER (PARTITION BY s.sector ORDER BY y.sales DESC, s.stock_id) AS INTEGER) AS rank,
         s.stock_id, s.symbol, y.sales
  FROM {_DISTINCT_FACTS} y JOIN stock_master s ON s.stock_id = y.stock_id
  WHERE y.year = 2026 AND y.sales IS NOT NULL AND s.sector IS NOT NULL AND s.sector <> '')
WHERE rank <= 10
"""

ROCE_RANK_IN_INDUSTRY_SQL = f"""
WITH c AS (
  SELECT s.stock_id, s.industry, y.roce
  FROM {_DISTINCT_FACTS} y JOIN stock_master s ON s.stock_id = y.stock_id
  WHERE y.year = 2026 AND y.roce IS NOT NULL AND s.industry IS NOT NULL AND s.industry <> '')
SELECT stock_id, industry, roce, count(*) OVER (PARTITION BY industry) AS n,
       CASE WHEN count(*) OVER (PARTITION BY industry) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY industry ORDER BY roce) - 1)
                 / (count(*) OVER (PARTITION BY industry) - 1) END AS pct_rank
FROM c
"""

METRIC_COVERAGE_SQL = f"""
WITH l AS (SELECT * FROM {_DISTINCT_FACTS}
           UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(METRIC_COLUMNS)})))
SELECT metric, count(value) AS n_values,
       count(*) FILTER (WHERE value = 0) AS n_zero,
       count(DISTINCT stock_id) FILTER (WHERE value IS NOT NULL) AS n_stocks,
       CASE WHEN count(value) > 0 THEN count(*) FILTER (WHERE value = 0) / count(value) END AS zero_share
FROM l GROUP BY metric
"""

USABLE_RESPONSES_SQL = """
SELECT * FROM fetch_responses WHERE status = 200 AND html IS NOT NULL AND html <> ''
"""

LAND_FETCH_RESPONSES_SQL = """
SELECT stock_id, basis, url, status, html, fetched_at, landed_at,
       (status = 200 AND html IS NOT NULL AND html <> '') AS usable
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY stock_id, basis
      ORDER BY fetched_at DESC, landed_at DESC, (status = 200) DESC,
               coalesce(length(html), -1) DESC, html DESC NULLS LAST, url DESC, status DESC) AS rn
  FROM fetch_responses WHERE basis IN ('consolidated', 'standalone'))
WHERE rn = 1
"""

CRAWL_STATUS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM fetch_responses)
SELECT CAST(fetched_at AS DATE) AS day, basis, status,
       count(*) AS n_responses, count(DISTINCT stock_id) AS n_stocks,
       count(*) FILTER (WHERE html IS NULL OR html = '') AS n_empty
FROM d GROUP BY CAST(fetched_at AS DATE), basis, status
"""

REFETCH_HOTSPOTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM fetch_responses)
SELECT stock_id, count(*) AS n_responses,
       count(*) FILTER (WHERE status = 200) AS n_200,
       count(*) FILTER (WHERE status = 429) AS n_429,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY stock_id HAVING count(*) >= 3
"""

LOAD_SUMMARY_SQL = """
WITH y AS (SELECT stock_id, count(DISTINCT year) AS ny FROM yearly_financials GROUP BY stock_id)
SELECT s.sector, count(*) AS n_stocks, count(p.stock_id) AS n_pages,
       coalesce(sum(length(p.html)), 0) AS html_chars,
       coalesce(sum(y.ny), 0) AS n_fact_years, coalesce(max(y.ny), 0) AS max_years_per_stock
FROM stock_master s LEFT JOIN page_snapshots p ON p.stock_id = s.stock_id
                    LEFT JOIN y ON y.stock_id = s.stock_id
GROUP BY s.sector
"""

PAGE_CHANGE_DETECTION_SQL = f"""
WITH cur AS ({LAND_FETCH_RESPONSES_SQL})
SELECT p.stock_id, CAST(length(p.html) AS INTEGER) AS saved_chars,
       CAST(length(c.html) AS INTEGER) AS fetched_chars, p.html IS DISTINCT FROM c.html AS changed
FROM page_snapshots p JOIN cur c ON c.stock_id = p.stock_id
WHERE c.basis = 'consolidated' AND c.usable
"""
