"""Comparable companies against a comparison of all pairs. Hand-built descriptions are made up."""

import math
import os
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest

from stockyard.operators import comparables
from stockyard.sources.tables import Tables


def words_of(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return [w.lower() for w in kept.split()]


def plain_peers(rows, k=10):
    """Each company's peers, by comparing it with every other."""
    texts, seen = {}, set()
    for stock_id, isin, about in sorted(rows, key=lambda r: r[0]):
        words = words_of(about or "")
        if words and not (isin and isin.strip() and isin in seen):
            texts[stock_id] = Counter(words)
            seen.add(isin)
    used = Counter(w for words in texts.values() for w in words)
    weights = {i: {w: n * math.log(len(texts) / used[w]) for w, n in words.items()} for i, words in texts.items()}
    length = {i: math.sqrt(math.fsum(x * x for x in own.values())) for i, own in weights.items()}
    peers = {}
    for i, own in weights.items():
        alike = []
        for j, other in weights.items():
            if i != j and length[i] and length[j]:
                dot = math.fsum(x * other[w] for w, x in own.items() if w in other)
                alike.append((-round(dot / length[i] / length[j], 6), j))
        peers[i] = [(j, -s) for s, j in sorted(alike)[:k] if s < 0]
    return {i: own for i, own in peers.items() if own}


def found_peers(stocks):
    found = {}
    for r in sorted(comparables.comparable_companies(stocks).collect(), key=lambda r: (r.stock_id, r.rank)):
        found.setdefault(r.stock_id, []).append((r.peer_id, r.similarity))
        assert r.rank == len(found[r.stock_id])
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_peers_equal_those_of_all_pairs(spark, data_root, name):
    stocks = Tables(spark, os.path.join(data_root, name)).stock_master.select("stock_id", "isin_number", "about")
    expected = plain_peers([tuple(r) for r in stocks.collect()])
    assert expected and found_peers(stocks) == expected


def test_copies_shared_isins_and_odd_texts(spark):
    texts = ["Steel pipes, steel tubes", "tubes STEEL steel-pipes", "Cotton yarn", "Steel and cotton", "Zürich निर 42", "zürich bank"]
    rows = [(i, None, texts[0]) for i in range(1, 15)] + [(20 + i, " ", t) for i, t in enumerate(texts)]
    rows += [(30, "X1", "cotton mills"), (31, "X1", "cotton yarn"), (32, "X2", None), (33, "X2", "cotton yarn"), (34, None, "!?"), (35, None, "alone")]
    found = found_peers(spark.createDataFrame(rows, "stock_id long, isin_number string, about string"))
    assert found == plain_peers(rows)
    assert [p for p, _ in found[3]] == [1, 2, 4, 5, 6, 7, 8, 9, 10, 11] and 31 not in found and 35 not in found


def test_words_of_all_companies_make_no_peers(spark):
    rows = [(1, None, "same words"), (2, None, "same words"), (3, None, "Words, same")]
    schema = "stock_id long, isin_number string, about string"
    assert found_peers(spark.createDataFrame(rows, schema)) == {}
    assert found_peers(spark.createDataFrame([], schema)) == {}


def test_peers_are_found_across_blocks(spark, data_root, monkeypatch):
    monkeypatch.setattr(comparables, "BLOCK_FACTOR", 10)
    stocks = Tables(spark, os.path.join(data_root, "sf0.01")).stock_master.select("stock_id", "isin_number", "about")
    assert found_peers(stocks) == plain_peers([tuple(r) for r in stocks.collect()])


def test_a_block_returns_no_more_than_the_peers_asked_for():
    rows = [{"id": i, "asks": asks, "words": ["steel", f"w{i}"], "weights": [0.8, 0.6]} for i in range(50) for asks in (True, False)]
    found = comparables.block_peers(pa.Table.from_pylist(rows), 3).to_pylist()
    assert len(found) == 150 and [r["peer"] for r in found if r["id"] == 1] == [0, 2, 3]
