"""Listings matched by name and merged after a ticker change. Hand-built rows are made up."""

import datetime as dt
import math
import os
import random
import re
from collections import Counter

import pytest

from stockyard.operators import name_match, renames
from stockyard.sources.tables import METRIC_COLUMNS, SCHEMAS, Tables


def plain_matches(rows, least=0.6):
    """Best match of each stock without an ISIN by comparing it with every other."""
    names = {r.stock_id: re.sub(r"\s+", " ", r.name.strip()).lower() for r in rows if r.name and r.name.strip()}
    parts = {i: {n[k : k + 3] for k in range(max(1, len(n) - 2))} for i, n in names.items()}
    held = Counter(p for own in parts.values() for p in own)
    weight = lambda found: math.fsum(math.log(1 + len(names) / held[p]) for p in found)
    index = {r.stock_id: r.index_id for r in rows}
    result = {}
    for r in rows:
        if r.stock_id in names and not (r.isin_number or "").strip():
            own = parts[r.stock_id]
            alike = {i: round(weight(own & p) / weight(own | p), 6) for i, p in parts.items() if index[i] != r.index_id and own & p}
            best = max(alike.values(), default=0)
            if best >= least:
                equal = [i for i, s in alike.items() if s == best]
                result[r.stock_id] = (min(equal), best, len(equal))
    return result


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_matches_equal_those_of_all_pairs(spark, data_root, name):
    stocks = Tables(spark, os.path.join(data_root, name)).stock_master
    found = {r.stock_id: tuple(r)[1:] for r in name_match.match_by_name(stocks).collect()}
    expected = plain_matches(stocks.collect())
    assert found.keys() == expected.keys() and (expected or name == "odd")
    assert all(found[i] == pytest.approx(expected[i], abs=1.1e-6) for i in found)


def test_many_near_names(spark):
    """Made-up names that differ in a few letters."""
    rng = random.Random(8)
    words = ["Acme", "Bolt", "Crate", "Dynamo", "Engine", "Forge", "Works", "Ltd", "Limited", "India"]
    rows = []
    for i in range(1500):
        letters = list(" ".join(rng.choices(words, k=rng.randrange(1, 5))))
        for _ in range(rng.randrange(3)):
            letters[rng.randrange(len(letters))] = rng.choice("aeiou ")
        rows.append((i, i % 3, None, "".join(letters), None, rng.choice([None, f"IN{i}"]), None, None, None))
    stocks = spark.createDataFrame(rows, SCHEMAS["stock_master"])
    found = {r.stock_id: tuple(r)[1:] for r in name_match.match_by_name(stocks).collect()}
    expected = plain_matches(stocks.collect())
    assert found.keys() == expected.keys() and len(expected) > 100
    assert all(found[i] == pytest.approx(expected[i], abs=1.1e-6) for i in found)


def test_short_equal_and_blank_names(spark):
    names = [(1, 1, "AB", None), (2, 2, "ab ", "IN2"), (3, 2, "a  b", None), (4, 1, " ", None), (5, 2, "AB", " "), (6, 1, None, None), (7, 1, "A B", "IN7")]
    rows = [(i, index, None, name, None, isin, None, None, None) for i, index, name, isin in names]
    found = name_match.match_by_name(spark.createDataFrame(rows, SCHEMAS["stock_master"])).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1.0, 2), (3, 7, 1.0, 1), (5, 1, 1.0, 1)]


def test_renamed_stocks_become_one(spark):
    stock = lambda i, index, symbol, isin, sector=None: (i, index, symbol, f"{symbol} Ltd", None, isin, sector, None, None)
    master = spark.createDataFrame(
        [stock(1, 1, "OLD", "IN1", "Metals"), stock(5, 1, "NEW", "IN1"), stock(6, 2, "500", "IN1"), stock(7, 1, "A", " "), stock(8, 1, "B", " ")],
        SCHEMAS["stock_master"],
    )
    facts = lambda i, year, sales, tax=None: (i, year, *({"sales": sales, "tax": tax}.get(m) for m in METRIC_COLUMNS))
    wide = spark.createDataFrame([facts(1, 2020, 1.0, 2.0), facts(5, 2020, 0.0), facts(5, 2021, 3.0), facts(99, 2020, 4.0)], SCHEMAS["yearly_financials"])
    renamed = renames.renamed_listings(master)
    merged = renames.merge_facts(wide, renamed)
    assert sorted(map(tuple, merged.collect())) == [
        (1, 2020, "sales", 0.0, 5), (1, 2020, "tax", 2.0, 1), (1, 2021, "sales", 3.0, 5), (99, 2020, "sales", 4.0, 99),
    ]
    stocks = renames.merge_stocks(master, renamed)
    assert stocks.columns == master.columns
    assert sorted((r.stock_id, r.symbol, r.name, r.sector) for r in stocks.filter("stock_id < 7").collect()) == [
        (1, "NEW", "NEW Ltd", "Metals"), (6, "500", "500 Ltd", None),
    ]
    assert stocks.count() == 4 and renames.renamed_listings(stocks).count() == 0
    pages = spark.createDataFrame([(1, "new", dt.date(2027, 1, 2)), (5, "old", dt.date(2027, 1, 1)), (7, "other", None)], SCHEMAS["page_snapshots"])
    assert sorted((r.stock_id, r.html) for r in renames.merge_saved_pages(pages, renamed).collect()) == [(1, "new"), (7, "other")]
