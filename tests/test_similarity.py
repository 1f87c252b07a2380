"""Near-duplicate descriptions. The descriptions are made up."""

import re
from itertools import combinations

from stockyard.operators import similarity

PUMPS = "The company makes pumps and valves for water works and sells them in many countries " * 2
ROWS = [(i, PUMPS) for i in range(1, 12)] + [(20, PUMPS + "today"), (21, PUMPS.upper()), (30, "A bank for small savers"), (31, ""), (32, " ")]


def shingles(text):
    words = text.lower().split()
    return {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}


def test_every_pair_of_copies_is_listed_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COPIES_AT_ONCE", 3)
    found = similarity.near_duplicates(spark.createDataFrame(ROWS, "stock_id long, about string")).collect()
    expected = {}
    for (a, x), (b, y) in combinations(ROWS, 2):
        alike = len(shingles(x) & shingles(y)) / len(shingles(x) | shingles(y))
        if alike >= 0.7:
            expected[a, b] = alike
    assert len(found) == len(expected) == 79
    assert {(r.stock_a, r.stock_b): r.est_similarity for r in found} == expected


def test_pairs_are_listed_where_texts_meet(spark):
    pairs = similarity.near_duplicates(spark.createDataFrame(ROWS, "stock_id long, about string"))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin\b", plan)) == 1 and "Aggregate" not in plan
