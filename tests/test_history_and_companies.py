"""Past refreshes, fact versions, the page audit and company-level reports. Hand-built rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from stockyard.operators import facts, responses, similarity, statements
from stockyard.plans import fundamentals
from stockyard.plans.fundamentals import FundamentalsRefresh, analyzed_pages
from stockyard.sources.tables import Tables

DAY = [dt.datetime(2026, 12, d) for d in range(1, 8)]


def test_fact_versions(spark):
    values = [5.0, 5.0, 6.0, 5.0]
    rows = [(1, "consolidated", 2025, "sales", v, t) for v, t in zip(values, DAY)] + [(1, "standalone", 2025, "sales", 6.0, DAY[1])]
    table = spark.createDataFrame(rows[::-1], "stock_id long, basis string, year int, metric string, value double, fetched_at timestamp_ntz")
    got = sorted((r.basis, r.known_from, r.value, r.known_to) for r in facts.fact_versions(table).collect())
    assert got == [
        ("consolidated", DAY[0], 5.0, DAY[2]), ("consolidated", DAY[2], 6.0, DAY[3]), ("consolidated", DAY[3], 5.0, None),
        ("standalone", DAY[1], 6.0, None),
    ]


def test_fallback_rate_equals_one_refresh_per_day(spark, small_dir):
    got = fundamentals.basis_fallback_rate(spark, small_dir).collect()
    t = Tables(spark, small_dir)
    totals = {}
    for r in got:
        totals[r.run_day, r.index_id] = totals.get((r.run_day, r.index_id), 0) + r.rate
    assert all(abs(total - 1) < 1e-9 for total in totals.values())
    largest = sorted({(r.n_requested, r.run_day, r.index_id) for r in got})[-3:]
    for _, day, index_id in largest:
        asked = t.refresh_requests.filter((F.col("run_day") == day) & (F.col("index_id") == index_id)).select("stock_id").distinct()
        current = responses.current_responses(t.fetch_responses.filter(F.to_date("fetched_at") == F.lit(day)))
        verdicts = statements.page_verdicts(analyzed_pages(current.filter("usable"), day.isoformat()))
        choice = responses.choose_basis(asked, current, verdicts).groupBy(F.coalesce("basis", "reason")).count()
        assert dict(map(tuple, choice.collect())) == {r.outcome: r.n_stocks for r in got if (r.run_day, r.index_id) == (day, index_id)}


def test_audit_finds_nothing_after_a_complete_load(spark, small_dir):
    job = FundamentalsRefresh(spark, small_dir)
    wide = facts.pivot_fundamentals(job.run())
    saved = job.saved_pages()
    judged = analyzed_pages(saved, None, ["stock_id"]).withColumn("problem", F.lit(None).cast("string"))
    page_facts = statements.page_facts(judged, ["stock_id"])
    known = page_facts.filter(F.col("metric").isin(*wide.columns))
    audit = facts.audit_facts(judged, known, wide).collect()
    assert audit and all(r.n_facts > 0 and r.n_missing == r.n_different == 0 for r in audit)
    # One value changed and one year lost.
    stock, year = audit[0].stock_id, known.filter(F.col("stock_id") == audit[0].stock_id).agg(F.min("year")).first()[0]
    hit = F.col("stock_id") == stock
    metric = known.filter(hit).first().metric
    damaged = wide.filter(~(hit & (F.col("year") == year))).withColumn(metric, F.when(hit, F.col(metric) + 1).otherwise(F.col(metric)))
    found = {r.stock_id: r for r in facts.audit_facts(judged, known, damaged).collect()}[stock]
    n_years = known.filter(hit).select("year").distinct().count()
    assert found.n_missing == known.filter(hit & (F.col("year") == year)).count() and found.n_different == n_years - 1


def test_company_facts(spark):
    wide = spark.createDataFrame(
        [(1, 2025, 10.0, None), (2, 2025, 11.0, 0.0), (3, 2025, 11.0, None), (9, 2025, 7.0, None)], "stock_id long, year int, sales double, tax double"
    )
    for name in facts.METRIC_COLUMNS:
        if name not in wide.columns:
            wide = wide.withColumn(name, F.lit(None).cast("double"))
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "stock_id long, cluster_id long")
    saved = spark.createDataFrame([(1, None), (2, DAY[0].date()), (3, DAY[0].date())], "stock_id long, modifiedon date")
    got = sorted(tuple(r) for r in facts.company_facts(wide, clusters, saved).collect())
    assert got == [(1, 2025, "sales", 11.0, 2, 3, False), (1, 2025, "tax", 0.0, 2, 1, True), (9, 2025, "sales", 7.0, 9, 1, True)]


def test_copy_groups(spark):
    texts = ["Makes  steel pipes", "makes steel pipes ", "Makes steel, pipes", None, " ", " ", "MAKES\nsteel pipes"]
    stocks = spark.createDataFrame([(i, "A" if i < 3 else None, t) for i, t in enumerate(texts)], "stock_id long, isin_number string, about string")
    assert sorted(tuple(r) for r in similarity.copy_groups(stocks).collect()) == [(0, 0, 3, 1), (1, 0, 3, 1), (6, 0, 3, 1)]
