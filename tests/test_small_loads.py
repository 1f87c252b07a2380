"""Whole jobs on a few made-up stocks, pages and listings, with exact results."""

import datetime as dt
import json
import os

import pytest

from stockyard.plans import companies, fundamentals, refresh, stocks
from stockyard.sources.tables import METRIC_COLUMNS, SCHEMAS

from .pages import full_page

BASE = "https://fundamentals.example"
DAY = dt.datetime(2027, 1, 5)
YEARS = ["Mar 2025", "Mar 2026"]
HEADER = "SYMBOL,NAME OF COMPANY,DATE OF LISTING,ISIN NUMBER"


def page(sales=("10", "12"), **sections):
    fresh = {
        "profit": (YEARS, [["Sales", *sales]]),
        "balance": (["Mar 2024", *YEARS], [["Total Assets", "4", "5", "6"]]),
        "cash": (YEARS, [["Net Cash Flow", "1", "2"]]),
        "ratios": (YEARS, [["ROCE %", "10%", "11%"]]),
        "share": (["Mar 2026"], [["Public", "40%"]]),
    }
    return full_page(**(fresh | sections))


def response(stock_id, symbol, html, basis="consolidated", status=200, at=DAY):
    tail = "consolidated/" if basis == "consolidated" else ""
    return (stock_id, basis, f"{BASE}/company/{symbol}/{tail}", status, html, at, at)


def stock(stock_id, symbol, sector="Metals", index_id=1, isin=None, name=None):
    return (stock_id, index_id, symbol, name or f"{symbol} Ltd", None, isin, sector, sector, sector)


def facts_row(stock_id, year, **values):
    return (stock_id, year, *(values.get(m) for m in METRIC_COLUMNS))


def search(query, *urls):
    return (query, json.dumps([{"id": i, "name": query, "url": u} for i, u in enumerate(urls)]), DAY)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables to a data folder; those not given are empty."""

    def write(name="data", **tables):
        path = tmp_path / name
        for table, schema in SCHEMAS.items():
            rows = tables.get(table, [])
            frame = rows if hasattr(rows, "write") else spark.createDataFrame(rows, schema)
            frame.coalesce(1).write.parquet(os.path.join(path, f"{table}.parquet"))
        return str(path)

    return write


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_year_spine_counts_sections(spark, folder):
    html = page(profit=([*YEARS, "TTM"], [["Sales", "1", "2", "3"]]))
    data = folder(stock_master=[stock(1, "ACME")], fetch_responses=[response(1, "ACME", html)])
    assert rows(fundamentals.year_spine(spark, data), "stock_id", "year", "n_sections") == [(1, 2024, 1), (1, 2025, 4), (1, 2026, 5), (1, 2027, 1)]


def test_replay_replaces_and_keeps_facts(spark, folder):
    snapshots = [
        (1, page(), dt.date(2027, 1, 1)),
        (2, page(sales=("-", "12")), dt.date(2027, 1, 1)),  # a dash isn't a number: rejected
        (3, page(), dt.date(2026, 11, 1)),  # saved too long ago
        (4, page(), None),
    ]
    stored = [facts_row(1, 2026, sales=99.0, tax=7.0), facts_row(1, 2019, sales=5.0), facts_row(2, 2026, sales=8.0), facts_row(3, 2026, sales=9.0)]
    replay = fundamentals.FundamentalsReplay(spark, folder(page_snapshots=snapshots, yearly_financials=stored), "2027-01-06 12:00:00")
    found = replay.run().filter("metric IN ('sales', 'tax')")
    assert rows(found, "stock_id", "year", "metric", "value", "is_filled") == [
        (1, 2019, "sales", 5.0, None), (1, 2024, "sales", 0.0, True), (1, 2025, "sales", 10.0, False), (1, 2026, "sales", 12.0, False),
        (1, 2026, "tax", 7.0, None), (2, 2026, "sales", 8.0, None), (3, 2026, "sales", 9.0, None),
    ]
    assert rows(spark.read.parquet(f"{replay.run_dir}/rejected"), "stock_id", "reason") == [(2, "bad_number")]


def test_rejected_records_of_all_stages(spark, folder, monkeypatch):
    lines = [HEADER, "NEW,New Ltd,01-JAN-2020,IN1", "BAD,Bad Ltd,31-FEB-2020,IN2", ",No Symbol,,IN3", "SHORT,Short Ltd"]
    data = folder(
        stock_master=[
            stock(1, "ACME"), stock(2, "GONE"), stock(3, "NOPE"), stock(4, "TWIN"), stock(5, "OLDE"), stock(6, "FRESH"),
            stock(7, "WAIT", None), stock(8, "LOST", None), stock(9, "MUTE", None), stock(10, "FOUND", None), stock(11, "ELSE", None, index_id=2),
        ],
        page_snapshots=[(i, "saved", dt.date(2027, 1, 5)) for i in range(6, 12)],
        fetch_responses=[
            response(1, "ACME", page()), response(2, "GONE", None, status=404), response(6, "FRESH", "never read"),
            response(4, "TWIN", page(ratios=(YEARS, [["Sales", "1", "2"]]))),
            response(5, "OLDE", page(profit=(["Mar 2019", "Mar 2020"], [["Sales", "1", "2"]]))),
            response(10, "FOUND", page()), response(9, "MUTE", "", status=500), response(99, "STRAY", "never read"),
        ],
        search_results=[search("WAIT"), search("FOUND", "/company/FOUND/consolidated/"), search("MUTE", "/company/MUTE/consolidated/")],
        listing_lines=[(1, "a.csv", i, line, DAY) for i, line in enumerate(lines, 1)],
    )
    kept = []
    real = companies.store.materialize
    monkeypatch.setattr(companies.store, "materialize", lambda frame, name: kept.append(real(frame, name)) or kept[-1])
    found = companies.rejected_records(spark, data)
    assert rows(found, "stage", "item", "reason") == sorted([
        ("listing", "a.csv:3", "bad_date"), ("listing", "a.csv:4", "empty_symbol"), ("listing", "a.csv:5", "bad_shape"),
        ("enrich", "7", "not_found"), ("enrich", "8", "no_search"), ("enrich", "9", "no_page"),
        ("statements", "2", "not_200"), ("statements", "3", "no_response"), ("statements", "4", "repeated_label"), ("statements", "5", "still_doubtful"),
    ], key=str)
    assert "never read" not in {r.html for r in kept[0].collect()}


def test_load_stocks_on_its_own_output(spark, folder):
    tables = {
        "market_indexes": [(1, "NSE", "https://nse.example/list.csv", "csv", None, None)],
        "listing_lines": [(1, "a.csv", 1, HEADER, DAY), (1, "a.csv", 2, "NEW,New Ltd,01-JAN-2020,IN1", DAY), (1, "a.csv", 3, "ACME,Other Name,,IN9", DAY)],
        "fetch_responses": [response(2, "NEW", page()), response(2, "NEW", "an older page", at=DAY - dt.timedelta(days=9))],
        "search_results": [search("NEW", "/company/NEW/consolidated/")],
    }
    data = folder(stock_master=[stock(1, "ACME"), stock(7, "BOLT", None)], **tables)
    expected = [
        (1, "ACME", "ACME Ltd", None, "Metals", "Metals", "Metals"),
        (7, "BOLT", "BOLT Ltd", None, None, None, None),
        (8, "NEW", "New Ltd", "IN1", "Metals", "Iron Goods", "Makes anvils & hammers."),
    ]
    columns = ["stock_id", "symbol", "name", "isin_number", "sector", "industry", "about"]
    once = stocks.load_stocks(spark, data)
    assert rows(once, *columns) == expected
    again = stocks.load_stocks(spark, folder("next", stock_master=once, **tables))
    assert rows(again, *columns) == expected


def test_listing_delta_takes_the_oldest_stock_of_a_symbol(spark, folder):
    lines = [HEADER, "ACME,ACME Ltd,,IN1", "NEW,New Ltd,,IN2", "MOVED,Moved Ltd,,IN3"]
    data = folder(
        stock_master=[stock(1, "ACME", isin="IN1"), stock(5, "ACME", isin="IN7", name="Copy"), stock(6, "MOVED", isin="IN3"), stock(7, "AWAY"), stock(8, None)],
        listing_lines=[(1, "a.csv", i, line, DAY) for i, line in enumerate(lines, 1)],
    )
    assert rows(stocks.listing_delta(spark, data), "symbol", "change", "listing_name", "master_name") == [
        ("AWAY", "absent", None, "AWAY Ltd"), ("MOVED", "changed", "Moved Ltd", "MOVED Ltd"), ("NEW", "new", "New Ltd", None),
    ]


def test_worklist_joins_stocks_and_pages_once(spark, folder):
    data = folder(stock_master=[stock(1, "A"), stock(2, "B"), stock(3, "C", None)])
    found = refresh.sector_worklist(spark, data)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "modifiedon" not in plan  # the stale stocks were written with their groups
    assert [(r.sector, r.n, r["rank"], [w.stock_id for w in r.work]) for r in found.orderBy("rank").collect()] == [("Metals", 2, 1, [1, 2]), (None, 1, 2, [3])]


def test_sector_from_twin_listing(spark, folder):
    data = folder(stock_master=[stock(1, "ACME", isin="IN1"), stock(2, "500001", None, 2, "IN1"), stock(3, "BOLT", None), stock(4, "CRATE", "Paper", isin="IN4")])
    found = companies.sector_from_twin_listing(spark, data).collect()
    assert [r.stock_id for r in found] == [2] and "Metals" in tuple(found[0])
