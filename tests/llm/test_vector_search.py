import numpy as np
import pytest

from stockyard.llm import vector_search


def plain_best(queries, query_ids, data, ids, k):
    found = []
    for q, own in zip(queries, query_ids):
        ranked = sorted((-int(q @ x), int(i)) for x, i in zip(data, ids) if i != own)[:k]
        found.append([(-score, i) for score, i in ranked])
    return found


@pytest.mark.parametrize("noise, most", [(3, 0.2), (60, 1.0)])
def test_distant_balls_are_pruned(noise, most):
    rng = np.random.default_rng(3)
    centers = rng.integers(-100, 100, (20, 16)) * 10
    data = (centers[rng.integers(0, 20, 4000)] + np.round(rng.normal(size=(4000, 16)) * noise)).astype(float)
    data[:50] = data[50:100]  # ties
    ids = rng.permutation(4000)
    scores, found, compared = vector_search.search(data[:300], ids[:300], data, ids, 5)
    got = [[(int(s), int(i)) for s, i in zip(*row)] for row in zip(scores, found)]
    assert got == plain_best(data[:300], ids[:300], data, ids, 5)
    assert compared <= most * 300 * 4000


def test_balls_cover_their_rows_and_divide():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(500, 8)) * size + at for size, at in [(0.1, 0), (1, 50), (0.01, 99)]] + [np.ones((100, 8))])
    root, seen = vector_search.cover_tree(points), []

    def check(ball):
        assert np.linalg.norm(points[ball.rows] - ball.center, axis=1).max() <= ball.radius + 1e-9
        if ball.children:
            assert sorted(np.concatenate([c.rows for c in ball.children])) == sorted(ball.rows)
        seen.append(ball)
        list(map(check, ball.children))

    check(root)
    assert len(root.rows) == 1600 and len(seen) > 10
