import random

import numpy as np
import pytest

from stockyard.llm import sketch_join


def sets_of(rows, n=5):
    """Word n-gram sets by plain Python."""
    found = []
    for doc_id, text in rows:
        words = (text or "").lower().split()
        grams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
        found.append((doc_id, grams))
    return found


def plain_groups(rows):
    """Component of every document, by comparing all pairs."""
    sets = sets_of(rows)
    label = {doc_id: doc_id for doc_id, _ in sets}
    for i, (a, one) in enumerate(sets):
        for b, two in sets[:i]:
            if one and two and 100 * len(one & two) >= 80 * len(one | two) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {(doc_id, len(grams), label[doc_id]) for doc_id, grams in sets}


@pytest.fixture(scope="module")
def edited_rows():
    """Made-up texts of many lengths, some with up to a fifth of their words changed."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for length in [1, 2, 4, 5, 7, 8, 9, 12, 15, 16, 17, 31, 33, 60, 100, 127, 140, 400] * 3:
        base = rng.choices(words, k=length)
        rows.append(base)
        for edits in range(6):
            copy = list(base)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], [rng.choice(words)], [copy[at], rng.choice(words)]])
                copy = copy or ["w0"]
            rows.append(copy)
        rows.append(base + rng.choices(words, k=length // 5))
    passage = rng.choices(words, k=60)
    rows += [rng.choices(words, k=40) + passage for _ in range(30)]
    rng.shuffle(rows)
    return [(i, " ".join(r)) for i, r in enumerate(rows)]


def test_groups_equal_those_of_all_pairs(spark, edited_rows):
    docs = spark.createDataFrame(edited_rows, "doc_id long, text string")
    expected = plain_groups(edited_rows)
    assert len({c for _, _, c in expected}) < len(edited_rows) - 100
    assert {tuple(r) for r in sketch_join.similar_groups(docs).collect()} == expected


def test_crowded_blocks_are_dealt_into_parts(spark, monkeypatch):
    shared = [(7, i, 40) for i in range(40)]
    monkeypatch.setattr(sketch_join, "GROUP_ROWS", 8)
    classes = spark.createDataFrame([(i, 10, [0] * 16) for i in range(40)], "class_id long, n_shingles long, sketch array<bigint>")
    labels = spark.createDataFrame([(i, 0) for i in range(1, 10)], "node long, component long")
    found = sketch_join.remaining_links(spark.createDataFrame(shared, "key long, class_id long, together long"), labels, classes, 80)
    assert {tuple(r) for r in found.collect()} == {(a, b) for b in range(40) for a in range(b) if b >= 10}


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(5)
    for n in [4, 5, 8, 9, 15, 16, 30, 63, 64, 100, 500]:
        for _ in range(30):
            grams = rng.integers(0, 1 << 64, 2 * n, dtype=np.uint64)
            # Keeps b of a + b n-grams apart as far as the similarity allows.
            apart = n // 5
            lost = rng.integers(0, apart + 1)
            one, two = np.unique(grams[:n]), np.unique(np.concatenate([grams[lost:n], grams[n : n + (apart - lost) * 4 // 5]]))
            common = len(np.intersect1d(one, two))
            if 100 * common >= 80 * (len(one) + len(two) - common) and len(np.setxor1d(one, two)):
                assert np.intersect1d(sketch_join.block_keys(one, 80), sketch_join.block_keys(two, 80)).size


def test_odd_rows(spark, odd_docs, no_docs):
    found = sorted(map(tuple, sketch_join.similar_groups(odd_docs.withColumn("keys", odd_docs.lang)).collect()), key=str)
    assert found == sorted([(1, 12, 1), (2, 12, 1), (2, 12, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 1, 6), (7, 1, 7), (None, 3, None), (8, 2, 8)], key=str)
    assert sketch_join.similar_groups(no_docs).collect() == []


def test_rows_of_one_id_are_one_document(spark):
    rows = [(5, "a b c d e f"), (5, "g h i j k l"), (6, "g h i j k l"), (3, "a b c d e f"), (9, "m n")]
    found = sketch_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(5, 3), (6, 3), (3, 3), (9, 9)}
