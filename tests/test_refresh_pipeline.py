"""The fundamentals refresh end to end: reruns, interruption and snapshots."""

import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import fundamentals, stocks
from stockyard.plans.fundamentals import FundamentalsRefresh
from stockyard.session import new_output_dir
from stockyard.sources import store
from stockyard.sources.tables import METRIC_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_and_resume_match_one_run(spark, ddir):
    clean = FundamentalsRefresh(spark, ddir)
    facts = clean.run()
    pages = clean.pages()
    again = FundamentalsRefresh(spark, ddir).run()
    assert rows(facts) == rows(again)
    keys = facts.groupBy("stock_id", "year", "metric").count().filter("count > 1")
    assert keys.count() == 0

    run_dir = new_output_dir(spark, "refresh-resume")
    first = FundamentalsRefresh(spark, ddir, run_dir=run_dir)
    first.run(stop_after="facts")
    assert not store.exists(spark, f"{run_dir}/pages.0")
    resumed = fundamentals.resume_fundamentals_refresh(spark, ddir, run_dir=run_dir)
    assert rows(resumed) == rows(facts)
    assert rows(FundamentalsRefresh(spark, ddir, run_dir=run_dir).pages()) == rows(pages)


def test_pages_only_for_stocks_with_facts(spark, ddir):
    job = FundamentalsRefresh(spark, ddir)
    job.run()
    as_of_day = F.lit("2027-01-06").cast("date")
    refreshed = job.pages().filter(F.col("modifiedon") == as_of_day).select("stock_id")
    with_facts = job.page_facts().select("stock_id").distinct()
    assert refreshed.join(with_facts, "stock_id", "left_anti").count() == 0
    assert with_facts.join(refreshed, "stock_id", "left_anti").count() == 0
    chosen = job.choice().filter(F.col("basis").isNotNull()).select("stock_id")
    assert with_facts.join(chosen, "stock_id", "left_anti").count() == 0
    stale = job.stale().select("stock_id")
    decided = job.choice()
    assert decided.count() == stale.count()
    assert decided.filter(F.col("basis").isNull() == F.col("reason").isNull()).count() == 0


def test_replaced_and_kept_facts(spark, ddir):
    job = FundamentalsRefresh(spark, ddir)
    facts = job.run()
    new = job.page_facts().select("stock_id", "year", "metric", F.col("value").alias("nv"))
    j = facts.join(new, ["stock_id", "year", "metric"])
    assert j.filter(~F.col("value").eqNullSafe(F.col("nv"))).count() == 0
    stored = fundamentals.fundamentals_long(spark, ddir)
    kept = stored.join(new, ["stock_id", "year", "metric"], "left_anti")
    assert kept.join(facts, ["stock_id", "year", "metric", "value"], "left_anti").count() == 0


def test_pivot_columns(spark, small_dir):
    wide = fundamentals.pivot_fundamentals(spark, small_dir)
    assert wide.columns == ["stock_id", "year"] + METRIC_COLUMNS
    assert wide.groupBy("stock_id", "year").count().filter("count > 1").count() == 0


def test_load_stocks_twice_changes_nothing_more(spark, small_dir):
    once = stocks.load_stocks(spark, small_dir)
    master = spark.read.parquet(os.path.join(small_dir, "stock_master.parquet"))
    assert once.count() >= master.count()
    assert once.select("stock_id").distinct().count() == once.count()
    assert once.groupBy("index_id", "symbol").count().filter("count > 1").count() == 0
    cols = ["index_id", "symbol", "name", "date_of_listing", "isin_number"]
    j = master.alias("m").join(once.alias("o"), "stock_id")
    assert j.count() == master.count()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"m.{c}").eqNullSafe(F.col(f"o.{c}"))
    assert j.filter(~same).count() == 0
    enriched = j.filter(F.col("m.sector").isNotNull())
    assert enriched.filter(~F.col("m.sector").eqNullSafe(F.col("o.sector"))).count() == 0


def test_flat_worklist_and_outcomes(spark, ddir):
    from stockyard.plans import refresh
    flat = refresh.stale_worklist_flat(spark, ddir).collect()
    grouped = refresh.sector_worklist(spark, ddir).collect()
    assert sorted((r.sector_rank, r.stock_id, r.url) for r in flat) == sorted(
        (g["rank"], w.stock_id, w.url) for g in grouped for w in g.work)
    outcomes = {r.outcome: r for r in fundamentals.basis_outcomes(spark, ddir).collect()}
    assert sum(r.n_stocks for r in outcomes.values()) == len(flat)
    assert all(r.used == (k in ("consolidated", "standalone")) for k, r in outcomes.items())
