"""Streaming jobs on hand-built landing files (made-up responses)."""

import datetime as dt

from stockyard.session import new_output_dir
from stockyard.streaming import jobs

SCHEMA = ("stock_id BIGINT, basis STRING, url STRING, status INT, html STRING, "
          "fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ")
T0 = dt.datetime(2026, 12, 1, 10, 0)


def land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def row(stock, basis, status, html, fetched_h, landed_h):
    return (stock, basis, f"u{stock}", status, html, T0 + dt.timedelta(hours=fetched_h),
            T0 + dt.timedelta(hours=landed_h))


def test_late_rows_and_restart(spark):
    landing = new_output_dir(spark, "test-landing")
    out = new_output_dir(spark, "test-stream")
    land(spark, landing, [row(1, "consolidated", 200, "<p>new</p>", 5, 5),
                          row(2, "consolidated", 429, None, 1, 1)])
    land(spark, landing, [row(1, "consolidated", 200, "<p>old</p>", 2, 30),   # older, lands late
                          row(2, "consolidated", 200, "<p>ok</p>", 3, 40),    # newer, lands late
                          row(3, "other", 200, "<p>x</p>", 1, 41)])           # unknown basis
    got = {r.stock_id: r for r in jobs.current_responses_stream(spark, landing, out).collect()}
    assert set(got) == {1, 2}
    assert got[1].html == "<p>new</p>" and got[2].html == "<p>ok</p>" and got[2].usable
    land(spark, landing, [row(1, "consolidated", 200, "<p>new</p>", 5, 50)])  # verbatim repeat
    again = {r.stock_id: r.html for r in jobs.current_responses_stream(spark, landing, out).collect()}
    assert again == {1: "<p>new</p>", 2: "<p>ok</p>"}


def test_status_windows_drop_late_rows(spark):
    landing = new_output_dir(spark, "test-landing")
    out = new_output_dir(spark, "test-windows")
    land(spark, landing, [row(1, "consolidated", 200, "a", 0.1, 0.2), row(1, "consolidated", 200, "a", 0.1, 0.2),
                          row(2, "consolidated", 200, "b", 0.5, 1)])
    land(spark, landing, [row(3, "consolidated", 429, None, 0.7, 30)])        # more than a day late
    got = {(r.window_start, r.status): (r.n_responses, r.n_stocks)
           for r in jobs.fetch_status_windows_stream(spark, landing, out).collect()}
    assert got == {(T0, 200): (2, 2)}
    assert jobs.late_rows_table(spark, out).count() == 1


def test_refresh_moves_page_texts_once(spark, monkeypatch):
    landing = new_output_dir(spark, "test-landing")
    land(spark, landing, [row(1, "consolidated", 200, "<p>no tables</p>", 5, 5)])
    plans = []
    parse = jobs.html.parse_statement_pages

    def watched(pages, keys):
        plans.append(pages._jdf.queryExecution().optimizedPlan().toString())
        return parse(pages, keys)

    monkeypatch.setattr(jobs.html, "parse_statement_pages", watched)
    stale = spark.createDataFrame([(1,), (2,)], "stock_id long")
    stored = spark.createDataFrame([], jobs.SCHEMAS["yearly_financials"])
    out = new_output_dir(spark, "test-refresh")
    assert jobs.fundamentals_refresh_stream(spark, landing, stale, stored, "2026-12-02 00:00:00", out).count() == 0
    # The pages come from a written table, so no later step selects them again.
    assert len(plans) == 1 and "Aggregate" not in plans[0] and "Join" not in plans[0]
