import datetime as dt

from pyspark.sql import functions as F

from stockyard.functions import clock, text
from stockyard.functions.endpoints import endpoint_matches, host_of, is_endpoint_shape


def one_col(spark, values, expr, ddl="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_rights_suffix(spark):
    got = one_col(spark, ["BOLT-RE", "Bolt Ltd-re2", "ACME", "Agro-Research Ltd", "  X-RE1 ", None],
                  text.strip_rights_suffix)
    assert got == ["BOLT", "Bolt Ltd", "ACME", "Agro-Research Ltd", "X", None]


def test_period_year(spark):
    got = one_col(spark, ["Mar 2024", "2023", "TTM", "", "ttm", "Mar 202315m", "Sep 2025 9m"], text.period_year)
    assert got == [2024, 2023, None, None, None, None, None]


def test_cell_value_and_bad(spark):
    vals = ["1,23,456", "12%", "+4.5", "-3%", "", "%", "-", "(5)", "nan", "1_000", "1e3", "1d"]
    got = one_col(spark, vals, text.cell_value)
    assert got[:6] == [123456.0, 12.0, 4.5, -3.0, 0.0, 0.0]
    assert got[6:10] == [None] * 4
    assert got[10] == 1000.0 and got[11] is None
    bad = one_col(spark, vals, text.cell_is_bad)
    assert bad == [False] * 6 + [True] * 4 + [False, True]


def test_metric_name(spark):
    vals = ["Revenue+", "Financing Profit", "Financing Margin %", "No. of Shareholders",
            "revenue", "Cash Conversion Cycle", "  Tax % ", "", "%"]
    got = one_col(spark, vals, text.metric_name)
    assert got == ["sales", "operating_profit", "opm", "no_of_shareholders", "revenue",
                   "cash_conversion_cycle", "tax", None, None]


def test_sector_pieces(spark):
    got = one_col(spark, ["\n Sector:  Metals  Industry:  Iron Goods\n", "Sector:   Metals  Industry:  X", "a  b"],
                  text.sector_industry_pieces)
    assert got[0] == ["Sector:", "Metals", "Industry:", "Iron Goods"]
    assert got[1][1] == " Metals"
    assert len(got[2]) == 2


def test_search_hits(spark):
    vals = ['[{"url":"/a"},{"url":"/b"}]', "[]", "oops", "", '{"url":"/x"}', '[{"url":"/a\\u00e9"}]']
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    hits = text.search_hits("v")
    rows = df.select(F.size(hits).alias("n"), F.get(hits, 0)["url"].alias("u"), hits.isNull().alias("bad")).collect()
    assert [(r.n if not r.bad else None) for r in rows] == [2, 0, None, None, None, 1]
    assert rows[0].u == "/a" and rows[1].u is None and rows[5].u == "/aé"


def test_freshness_boundaries(spark):
    as_of = "2027-01-06 12:00:00"
    days = [dt.date(2026, 12, 22), dt.date(2026, 12, 23), None]
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    stale = [r[0] for r in df.select(clock.older_than("d", as_of, 15)).collect()]
    assert stale == [True, False, None]
    midnight = [r[0] for r in df.select(clock.older_than("d", "2027-01-06 00:00:00", 15)).collect()]
    assert midnight[0] is False
    recent = spark.createDataFrame([(dt.date(2026, 12, 8),), (dt.date(2026, 12, 7),)], "d DATE")
    assert [r[0] for r in recent.select(clock.younger_than("d", as_of, 30)).collect()] == [True, False]
    at_midnight = [r[0] for r in recent.select(clock.younger_than("d", "2027-01-06 00:00:00", 30)).collect()]
    assert at_midnight == [True, False]


def test_endpoint_shapes(spark):
    df = spark.createDataFrame([("a 999.1.1.1:80 b 1234.5.6.7 c 10.0.0.1:123456",)], "t STRING")
    assert df.select(endpoint_matches("t")).first()[0] == ["999.1.1.1:80", "234.5.6.7", "10.0.0.1:12345"]
    got = one_col(spark, ["192.0.2.1", "999.1.1.1:80", "192.0.2.1:", "host:80", "10.0.0.1:123456"],
                  is_endpoint_shape)
    assert got == [True, True, False, False, False]
    assert one_col(spark, ["a:1:2", "b"], host_of) == ["a", "b"]
