import random

import pytest

from stockyard.llm import spot_signatures


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_similar_pairs_equal_those_of_all_pairs(spark, least):
    rng = random.Random(6)
    sets = []
    for size in [1, 2, 3, 5, 8, 9, 16, 40] * 12:
        base = rng.sample(range(300), size)
        sets += [base] + [[x if rng.random() > rate else rng.randrange(300) for x in base][: size - rng.randrange(2) or 1] for rate in (0.05, 0.2, 0.4)]
    sets = [frozenset(s) for s in sets]
    prints = ["".join(f"{x:08x}" for x in sorted(s)) for s in sets]
    rows = spark.createDataFrame([(p,) for p in [*prints, None, ""]], "text_fingerprint string")
    found = {frozenset((r.a, r.b)): r.likeness for r in spot_signatures.similar_fingerprints(rows, least=least).collect()}
    expected = {
        frozenset((p, q)): len(s & t) / len(s | t) for s, p in zip(sets, prints) for t, q in zip(sets, prints) if p < q and len(s & t) >= least * len(s | t)
    }
    assert found == pytest.approx(expected) and len(expected) > 30


def test_results_in_small_parts_and_clashing_columns(spark, odd_docs, monkeypatch):
    whole = spot_signatures.fingerprint_texts(odd_docs, "text", ["lang"])
    monkeypatch.setattr(spot_signatures, "PART_CHARS", 1)
    clash = odd_docs.selectExpr("*", "'own' AS text_fingerprint", "'own' AS lang_likeness")
    parts = spot_signatures.fingerprint_texts(clash, "text", ["lang"])
    assert parts.columns == whole.columns
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
