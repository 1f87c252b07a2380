"""Jobs against their reference SQL, run by DuckDB over the same Parquet files."""

import datetime as dt
import math
import os

import duckdb
import pytest

from stockyard.plans import endpoints, fundamentals, refresh, reports, stocks
from stockyard.sources.tables import SCHEMAS

CASES = {
    "stale_stocks": (refresh.stale_stocks, refresh.STALE_STOCKS_SQL),
    "sector_worklist": (refresh.sector_worklist, refresh.SECTOR_WORKLIST_SQL),
    "page_change_detection": (reports.page_change_detection, reports.PAGE_CHANGE_DETECTION_SQL),
    "extract_endpoints": (endpoints.extract_endpoints, endpoints.EXTRACT_ENDPOINTS_SQL),
    "page_coverage_by_index": (refresh.page_coverage_by_index, refresh.PAGE_COVERAGE_BY_INDEX_SQL),
    "recent_pages": (refresh.recent_pages, refresh.RECENT_PAGES_SQL),
    "company_urls": (refresh.company_urls, refresh.COMPANY_URLS_SQL),
    "stocks_without_sector": (refresh.stocks_without_sector, refresh.STOCKS_WITHOUT_SECTOR_SQL),
    "index_lookup": (stocks.index_lookup, stocks.INDEX_LOOKUP_SQL),
    "csv_indexes": (stocks.csv_indexes, stocks.CSV_INDEXES_SQL),
    "search_terms": (stocks.search_terms, stocks.SEARCH_TERMS_SQL),
    "dual_listed_companies": (stocks.dual_listed_companies, stocks.DUAL_LISTED_COMPANIES_SQL),
    "metric_yoy_growth": (reports.metric_yoy_growth, reports.METRIC_YOY_GROWTH_SQL),
    "sales_cagr": (reports.sales_cagr, reports.SALES_CAGR_SQL),
    "sector_year_totals": (reports.sector_year_totals, reports.SECTOR_YEAR_TOTALS_SQL),
    "top_sales_by_sector": (reports.top_sales_by_sector, reports.TOP_SALES_BY_SECTOR_SQL),
    "roce_rank_in_industry": (reports.roce_rank_in_industry, reports.ROCE_RANK_IN_INDUSTRY_SQL),
    "metric_coverage": (reports.metric_coverage, reports.METRIC_COVERAGE_SQL),
    "usable_responses": (reports.usable_responses, reports.USABLE_RESPONSES_SQL),
    "land_fetch_responses": (reports.land_fetch_responses, reports.LAND_FETCH_RESPONSES_SQL),
    "crawl_status_daily": (reports.crawl_status_daily, reports.CRAWL_STATUS_DAILY_SQL),
    "refetch_hotspots": (reports.refetch_hotspots, reports.REFETCH_HOTSPOTS_SQL),
    "load_summary": (reports.load_summary, reports.LOAD_SUMMARY_SQL),
    "fundamentals_long": (fundamentals.fundamentals_long, fundamentals.FUNDAMENTALS_LONG_SQL),
    "proxy_list_entries": (endpoints.proxy_list_entries, endpoints.PROXY_LIST_ENTRIES_SQL),
    "valid_endpoints": (endpoints.valid_endpoints, endpoints.VALID_ENDPOINTS_SQL),
    "first_per_host": (endpoints.first_per_host, endpoints.FIRST_PER_HOST_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(ddir):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{ddir}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, ddir, duck, name):
    job, sql = CASES[name]
    got = [tuple(norm(v) for v in r) for r in job(spark, ddir).collect()]
    exp = [tuple(norm(v) for v in r) for r in duck.execute(sql).fetchall()]
    assert len(got) == len(exp)
    assert sorted(got, key=key) == sorted(exp, key=key)
