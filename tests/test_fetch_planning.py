"""Rate-limit patterns and fetch rates, against plain versions."""

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest

from stockyard.operators import fetch_rates, rate_limits
from stockyard.plans import reports
from stockyard.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def ddir(request, data_root):
    return os.path.join(data_root, request.param)


def plain_patterns(rows):
    """Counts every combination of features of every response."""
    count, limited = defaultdict(int), defaultdict(int)
    subsets = [s for n in range(1, 8) for s in itertools.combinations(range(7), n)]
    for row in rows:
        for subset in subsets:
            if all(row[i] is not None for i in subset):
                key = tuple((i, row[i]) for i in subset)
                count[key] += 1
                limited[key] += row.limited
    n, total = len(rows), sum(r.limited for r in rows)
    telling = {k for k, hits in limited.items() if hits >= 1 and hits * 10 >= total and hits * n >= 2 * total * count[k]}
    short = {k for k in telling if not any(p in telling for m in range(1, len(k)) for p in itertools.combinations(k, m))}
    return {(tuple(dict(k).get(i) for i in range(7)), count[k], limited[k]) for k in short}


def test_patterns_equal_a_count_of_all_combinations(spark, ddir):
    found = reports.rate_limit_patterns(spark, ddir).collect()
    t = Tables(spark, ddir)
    rows = rate_limits.response_features(t.fetch_responses.distinct(), t.stock_master).collect()
    expected = plain_patterns(rows)
    assert {(tuple(r)[:7], r.n_responses, r.n_429) for r in found} == expected and len(found) == len(expected)


def test_long_patterns_and_nulls(spark):
    """Made up: only the two values together draw more refusals, and nulls never do."""
    rows = [(1, basis, 1, hour, None, None, "", basis == "standalone" and hour == 3) for basis in ("consolidated", "standalone") for hour in range(8) for _ in range(5)]
    frame = spark.createDataFrame(rows, "stock_id long, basis string, weekday int, hour int, index_id int, sector string, industry string, limited boolean")
    found = rate_limits.rate_limit_patterns(frame).collect()
    assert {(tuple(r)[:7], r.n_responses, r.n_429) for r in found} == plain_patterns(frame.collect())
    assert rate_limits.rate_limit_patterns(frame.filter("NOT limited")).count() == 0


def test_fetch_rates(spark, ddir):
    t = Tables(spark, ddir)
    stocks = {r.stock_id for r in t.stock_master.select("stock_id").collect()}
    pages = defaultdict(dict)
    for r in t.fetch_responses.filter("basis = 'consolidated' AND status = 200 AND html <> ''").collect():
        if r.stock_id in stocks:
            pages[r.stock_id][r.fetched_at] = max(pages[r.stock_id].get(r.fetched_at, (r.landed_at, 0, "")), (r.landed_at, len(r.html), r.html))
    changes, days = {}, {}
    for i, seen in pages.items():
        order = sorted(seen)
        changes[i] = sum(seen[a][2] != seen[b][2] for a, b in zip(order, order[1:]))
        days[i] = (order[-1] - order[0]).total_seconds() / 86_400
    usual = sum(changes.values()) / sum(days.values())
    expected = {i: (changes.get(i, 0) + 1) / (days.get(i, 0) + 1 / usual) for i in stocks}
    found = reports.plan_fetch_rates(spark, ddir).collect()
    assert {r.stock_id: r.change_rate for r in found} == pytest.approx(expected, rel=1e-9)
    rates, fetches = np.array([[r.change_rate, r.fetches_per_day] for r in found]).T
    assert fetches.sum() == pytest.approx(len(stocks) / 15, rel=1e-9) and (fetches >= 0).all()
    # The best plan: one more fetch is worth the same everywhere, and no more where there is none.
    used = fetches > 0
    x = rates[used] / fetches[used]
    worth = (1 - (1 + x) * np.exp(-x)) / rates[used]
    assert np.ptp(worth) <= 1e-6 * worth.max() and (1 / rates[~used] <= worth.max() * (1 + 1e-6)).all()


def test_pages_that_rarely_change_and_ones_not_worth_a_fetch(spark):
    rates = spark.createDataFrame([(1, 0.001), (2, 0.1), (3, 500.0)], "stock_id long, change_rate double")
    found = {r.stock_id: r.fetches_per_day for r in fetch_rates.plan_fetches(rates, 0.2).collect()}
    assert found[3] == 0 and found[1] > 0 and sum(found.values()) == pytest.approx(0.2)
