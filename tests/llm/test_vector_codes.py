import numpy as np
import pytest

from stockyard.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's rounds that compare every part with every entry."""
    books = [[v.reshape(parts, -1)[p] for v in vectors[:entries]] for p in range(parts)]
    near = lambda x, book: min(range(len(book)), key=lambda i: (int(((x - book[i]) ** 2).sum()), i))
    for _ in range(rounds):
        for p in range(parts):
            mine = [v.reshape(parts, -1)[p] for v in vectors]
            of = [near(x, books[p]) for x in mine]
            for i in range(len(books[p])):
                own = [x for x, e in zip(mine, of) if e == i]
                if own:
                    books[p][i] = sum(own) // len(own)
    codes = [[near(v.reshape(parts, -1)[p], books[p]) for p in range(parts)] for v in vectors]
    errors = [sum(int(((v.reshape(parts, -1)[p] - books[p][c]) ** 2).sum()) for p, c in enumerate(code)) for v, code in zip(vectors, codes)]
    return ["".join(f"{c:02x}" for c in code) for code in codes], errors, np.array(books)


@pytest.mark.parametrize("copies", [1, 40])
def test_codes_equal_those_of_plain_rounds(spark, copies):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(12, 16))
    vectors = (centers[rng.integers(0, 12, 400)] + rng.normal(size=(400, 16)) * 0.1)[: 400 // copies].repeat(copies, axis=0)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), parts=4, entries=8)
    expected = plain_codes(np.floor(vectors * 4096).astype(np.int64), 4, 8, 6)
    found = sorted(map(tuple, codes.select("vec_id", "code", "error").collect()))
    assert found == list(zip(range(400), expected[0], expected[1]))
    assert (books == expected[2]).all()


def test_balls_hold_their_points_and_are_counted_whole():
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(3000, 4)) * 100 + rng.integers(0, 6, (3000, 1)) * 1000)
    order, balls = vector_codes.metric_tree(points)
    assert sorted(order) == list(range(3000))
    for ball in balls:
        inside = points[order[ball["start"] : ball["end"]]]
        assert (ball["sums"] == inside.sum(axis=0)).all()
        assert np.linalg.norm(inside - inside.mean(axis=0), axis=1).max() <= ball["radius"] * (1 + 1e-12)
    # Entries amid the clusters: whole balls are owned, so hardly any point is looked at.
    book = np.arange(6)[:, None] * 1000.0 + np.zeros((1, 4))
    looked = np.full((3000, 4), np.nan)
    counts, sums = vector_codes.assign(looked, balls, book)
    assert counts.sum() == 3000 and not np.isnan(sums).any()


def test_odd_vectors(spark):
    rows = [
        (1, [0.5, 1.0, 2.0], 1, "x"), (1, [0.5, 1.0, 2.0], 1, "x"), (2, None, 1, "x"), (3, [1.0, None, 2.0], 1, "x"), (4, [float("nan"), 1.0, 1.0], 1, "x"),
        (5, [], 1, "x"), (None, [9.0, 9.0, 9.0], None, "x"), (6, [1.0, 1.0], 2, "x"), (7, [-0.5, 0.0, float("inf")], 2, "x"), (8, [0.1, 0.2, 0.3], None, "x"),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    codes, books = vector_codes.compress(frame, parts=2, entries=16)
    found = [tuple(r) for r in codes.collect()]
    assert sorted((r[0] or 0, r[3]) for r in found) == [(0, 0), (1, 0), (1, 0), (8, 0)]
    codes, _ = vector_codes.compress(frame.filter("vec_id > 99"))
    assert codes.collect() == []
