"""Quarterly shareholding, figures by the week they were known, and estimates of blanks. Hand-built rows are made up."""

import datetime as dt
import os
import statistics

import pytest

from stockyard.operators import estimates, facts, shareholding
from stockyard.plans import fundamentals

from .pages import table

AT = [dt.datetime(2026, 12, d, 10) for d in range(1, 29)]


def quarterly(headers, rows, tab="quarterly-shp"):
    return f'<section id="shareholding"><div id="yearly-shp">{table(["Mar 2020"], [["Public", "1"]])}</div><div id="{tab}">{table(headers, rows)}</div></section>'


def test_quarterly_tables(spark):
    pages = [
        (1, "consolidated", AT[0], quarterly(["Sep 2025", "DEC 2025", "Total", "Feb 2024"], [["Public %", "40%", "", "x", "7"], ["FIIs+", "1,0", "2", "3", "4"]])),
        (1, "standalone", AT[5], quarterly(["Dec 2025", "Mar 2026", "Mar 2026"], [["Public", "41", "42", "43"]])),
        (1, "consolidated", AT[5], quarterly(["Dec 2025"], [["Public", "44"]])),
        (2, "consolidated", AT[0], quarterly(["Dec 2025"], [["Public", "1"]], "other-tab")),
        (3, "consolidated", AT[0], quarterly(["Dec 2025"], [["Public", "(1)"]])),
        (4, "consolidated", AT[0], quarterly(["Dec 2025"], [["Public"]])),
        (5, "consolidated", AT[0], quarterly(["Dec 2025"], [["Public", "1"], ["Public+", "1"]])),
        (6, "consolidated", AT[0], quarterly(["Dec 2025"], [["%", "1"]])),
        (7, "consolidated", AT[0], quarterly(["Total"], [["Public", "1"]])),
    ]
    found = shareholding.quarterly_tables(spark.createDataFrame(pages, "stock_id long, basis string, fetched_at timestamp_ntz, html string"))
    assert {r.stock_id: r.reason for r in found.filter("stock_id > 1").collect()} == {
        2: "missing_tab", 3: "bad_number", 4: "short_row", 5: "repeated_label", 6: "blank_label", 7: "no_figures",
    }
    day = dt.date
    assert sorted(map(tuple, shareholding.quarterly_shareholding(found).collect())) == [
        (1, day(2024, 2, 29), "fiis", 4.0, False), (1, day(2024, 2, 29), "public", 7.0, False), (1, day(2025, 9, 30), "fiis", 10.0, False),
        (1, day(2025, 9, 30), "public", 40.0, False), (1, day(2025, 12, 31), "fiis", 2.0, False), (1, day(2025, 12, 31), "public", 44.0, False),
        (1, day(2026, 3, 31), "public", 43.0, False),
    ]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quarterly_shareholding_of_all_pages(spark, data_root, tmp_path, name):
    found = fundamentals.load_quarterly_shareholding(spark, os.path.join(data_root, name), str(tmp_path / "out"))
    assert found.count() == found.select("stock_id", "quarter_end", "metric").distinct().count() > 0
    assert spark.read.parquet(str(tmp_path / "out" / "skipped")).filter("reason IS NULL").count() == 0


def plain_panel(rows, last):
    """For each Monday, looks through all that was fetched before it."""
    result, monday = set(), dt.date(2026, 11, 30)
    while monday <= last:
        known = [r for r in rows if r.fetched_at < dt.datetime.combine(monday, dt.time())]
        for stock in {r.stock_id for r in known}:
            own = [r for r in known if r.stock_id == stock]
            basis = min(r.basis for r in own)
            for metric in {r.metric for r in own if r.basis == basis}:
                r = max((r for r in own if r.basis == basis and r.metric == metric), key=lambda r: (r.year, r.fetched_at))
                result.add((monday, stock, metric, basis, r.year, r.value, r.fetched_at))
        monday += dt.timedelta(7)
    return result


def test_weekly_panel(spark):
    rows = [
        (1, "standalone", 2025, "sales", 1.0, AT[0]), (1, "standalone", 2024, "tax", 9.0, AT[0]), (1, "consolidated", 2025, "sales", 2.0, AT[8]),
        (1, "consolidated", 2024, "sales", 3.0, AT[15]), (1, "standalone", 2026, "sales", 4.0, AT[15]), (1, "consolidated", 2025, "sales", 5.0, AT[20]),
        (2, "standalone", 2025, "sales", 6.0, dt.datetime(2026, 12, 7)), (3, "consolidated", 2025, "sales", 7.0, AT[27]),
    ]
    frame = spark.createDataFrame(rows, "stock_id long, basis string, year int, metric string, value double, fetched_at timestamp_ntz")
    found = facts.known_by_week(frame, "2026-12-28 00:00:00").collect()
    assert {tuple(r) for r in found} == plain_panel(frame.collect(), dt.date(2026, 12, 28)) and len(found) == len(set(found))


def test_weekly_panel_of_stored_pages(spark, small_dir, monkeypatch):
    kept = []
    real = facts.known_by_week
    monkeypatch.setattr(facts, "known_by_week", lambda frame, as_of: kept.append(frame) or real(frame, as_of))
    found = fundamentals.point_in_time_panel(spark, small_dir)
    some = "stock_id % 9 = 0"
    expected = plain_panel(kept[0].filter(some).collect(), dt.date(2027, 1, 6))
    got = {tuple(r) for r in found.filter(some).filter("panel_date >= DATE'2026-11-30'").collect()}
    assert got == expected and expected


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_estimates_are_near_held_out_figures(spark, data_root, name):
    ddir = os.path.join(data_root, name)
    found = fundamentals.estimate_blank_figures(spark, ddir).toPandas()
    long = fundamentals.fundamentals_long(spark, ddir).toPandas()
    joined = found.merge(long, on=["stock_id", "year", "metric"])
    assert len(joined) == len(found) and joined.estimate.abs().max() < float("inf") and joined.estimate.notna().all()
    zeros = long[long.value == 0]
    assert len(joined[~joined.held_out]) == len(zeros) and (joined[~joined.held_out].value == 0).all()
    held = joined[joined.held_out]
    assert ((held.stock_id + held.year + held.metric.str.len()) % 10 == 0).all()
    assert statistics.median((held.estimate - held.value).abs() / held.value.abs()) <= 0.5


def test_estimates_follow_size_and_metric(spark):
    """Sales and tax are in proportion to a stock's size, the margin isn't."""
    rows = [
        (stock, year, metric, base * (stock % 7 + 1 if grows else 1))
        for stock in range(1, 60) for year in range(2010, 2020) for metric, base, grows in [("sales", 100.0, True), ("tax", -3.0, True), ("opm", 12.0, False)]
    ]
    blank = [(8, 2030, "sales"), (13, 2030, "tax"), (13, 2030, "opm"), (900, 2030, "opm"), (8, 2030, "new_metric")]
    more = [(*key, 0.0) for key in blank] + [(8, 2031, "sales", float("nan"))]
    frame = spark.createDataFrame(rows + more, "stock_id long, year int, metric string, value double")
    found = {(r.stock_id, r.year, r.metric): r.estimate for r in estimates.estimate_blanks(frame).filter("NOT held_out").collect()}
    assert found.keys() == set(blank) and all(abs(v) < float("inf") for v in found.values())
    assert [found[k] for k in blank[:4]] == pytest.approx([200, -21, 12, 12], rel=0.1)
    none = estimates.estimate_blanks(frame.filter("value = 0")).collect()
    assert len(none) == len(blank) and all(r.estimate == 0 for r in none)


def test_a_size_is_worked_out_once_per_stock(spark):
    stocks = spark.createDataFrame([(1, [("sales", 2, 9.0), ("tax", 1, 3.0)])], "stock_id long, cells array<struct<metric: string, n: long, total: double>>")
    cells = estimates.sized_cells(stocks, {"sales": estimates.Metric(4.0, 1.0), "tax": estimates.Metric(2.0, 1.0)})
    assert len({r.u for r in cells.collect()}) == 1 and cells.count() == 2
    above, below = cells._jdf.queryExecution().optimizedPlan().toString().split("Generate")
    assert "aggregate(" not in above and "aggregate(" in below
