"""Malformed search bodies, bare '<' in cells, and forecasts at the edges. All input is made up."""

from pyspark.sql import functions as F

from stockyard.functions.text import search_hits
from stockyard.operators.analytics import sales_forecast
from stockyard.operators.html import parse_html


def test_malformed_search_bodies_have_no_hits(spark):
    bodies = {
        '[{"url":"/a"},{"id":1}]': 2, "[]": 0, ' [{"url":"/a"}]\n': 1,
        '[{"url":"/a"}] <html>': None, "[{'url':'/a'}]": None, "[null]": None, '["x"]': None, "[1]": None,
        '{"url":"/a"}': None, "": None, '[{"url":': None,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", F.size(search_hits("body")).alias("n"), search_hits("body").isNull().alias("bad"))
    assert {r.body: None if r.bad else r.n for r in rows.collect()} == bodies


def test_bare_less_than_stays_in_its_text():
    cell = parse_html("<table><tr><td>Receivables < 6 months</td></tr></table>").find(lambda e: e.tag == "td")
    assert cell.stripped_text() == "Receivables < 6 months"


def test_forecast_uses_finished_years_and_never_falls_below_zero(spark):
    rows = [(1, y, 100.0 + 10 * (y - 2016)) for y in range(2016, 2027)] + [(1, 2027, 9999.0)]
    rows += [(2, 2024, 100.0), (2, 2025, 50.0), (2, 2026, 1.0), (3, 2026, 7.0), (4, 2026, None)]
    wide = spark.createDataFrame(rows, "stock_id long, year int, sales double")
    got = {r.stock_id: r for r in sales_forecast(wide, "2027-01-06 12:00:00").collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].forecast_year == 2027 and got[1].n_years == 11 and abs(got[1].sales_forecast - 210) < 1e-6
    assert got[2].sales_forecast == 0 and got[3].sales_forecast == 7
