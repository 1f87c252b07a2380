"""Exact top-k search by inner product with a pair of cover trees."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of the searched table, and queries, that meet in one task.
DATA_ROWS = 8192
QUERY_ROWS = 8192
#: Balls of fewer rows, or fewer queries, aren't kept apart; their rows share a leaf.
BALL_ROWS = 32
BALL_QUERIES = 8
#: Queries of a leaf that are compared at once.
LEAF_ROWS = 256


@dataclass
class Ball:
    """A cover-tree node: all its rows lie within ``radius`` of ``center``."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Ball] = field(default_factory=list)


def cover_tree(points: np.ndarray, least: int = BALL_ROWS) -> Ball:
    """Covers the points by one ball and each ball by balls of half its
    radius, whose centers are points farther apart than that.

    Where points lie so far apart that smaller balls hold fewer than ``least``
    of them, these points form one leaf."""

    def cover(rows: np.ndarray, radius: float) -> list[tuple[int, np.ndarray]]:
        parts = []
        while len(rows):
            # The distances of many possible centers at once; a point covered by an earlier one is none.
            leads = points[rows[:256]]
            squares = (leads**2).sum(axis=1)[:, None] + (points[rows] ** 2).sum(axis=1) - 2 * leads @ points[rows].T
            free = np.ones(len(rows), bool)
            for i, near in enumerate(squares <= radius**2):
                if free[i]:
                    near = near & free
                    near[i] = True
                    parts.append((rows[i], rows[near]))
                    free &= ~near
            rows = rows[free]
        return parts

    def ball(center: int, rows: np.ndarray) -> Ball:
        apart = np.linalg.norm(points[rows] - points[center], axis=1)
        node = Ball(points[center], float(apart.max()), rows)
        if len(rows) >= 2 * least and node.radius > 0:
            parts = cover(rows, node.radius / 2)
            node.children = [ball(*part) for part in parts if len(part[1]) >= least]
            rest = [part for _, part in parts if len(part) < least]
            if node.children and rest:
                rest = np.concatenate(rest)
                node.children.append(Ball(node.center, float(np.linalg.norm(points[rest] - node.center, axis=1).max()), rest))
        return node

    return ball(0, np.arange(len(points)))


def search(
    queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Scores and ids of each query's k best rows, -inf where there are fewer,
    and the number of (query, row) pairs that were compared.

    Node pairs are visited by falling bound on their inner products. A pair
    is pruned once its bound is below the worst kth score among the node's
    queries; equal scores are still compared, since ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    data, ids = data[order], ids[order]
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Ball, d: Ball) -> float:
        top = q.center @ d.center + np.linalg.norm(q.center) * d.radius + np.linalg.norm(d.center) * q.radius + q.radius * d.radius
        return top + 1e-9 * abs(top) + 1e-6

    start = cover_tree(queries, BALL_QUERIES), cover_tree(data)
    heap, count, compared = [(-bound(*start), 0, *start)], 1, 0
    while heap:
        top, _, q, d = heapq.heappop(heap)
        if -top < scores[q.rows, -1].min():
            continue
        if q.children or d.children:
            for a in q.children or [q]:
                for b in d.children or [d]:
                    heapq.heappush(heap, (-bound(a, b), count, a, b))
                    count += 1
            continue
        rows = np.sort(d.rows)
        for at in range(0, len(q.rows), LEAF_ROWS):
            own = q.rows[at : at + LEAF_ROWS]
            fresh = queries[own] @ data[rows].T
            compared += fresh.size
            fresh[query_ids[own][:, None] == ids[rows][None, :]] = -np.inf
            better = fresh.max(axis=1) >= scores[own, -1]
            own, fresh = own[better], fresh[better]
            # Columns are in id order and the sort is stable, so ties keep the smaller ids.
            best = np.argsort(-fresh, axis=1, kind="stable")[:, :k]
            both = np.hstack([scores[own], np.take_along_axis(fresh, best, axis=1)])
            names = np.hstack([found[own], ids[rows][best]])
            keep = np.lexsort((names, -both), axis=1)[:, :k]
            scores[own], found[own] = np.take_along_axis(both, keep, axis=1), np.take_along_axis(names, keep, axis=1)
    return scores, found, compared


def top_matches(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that the condition
    ``is_query`` selects, the k other rows of highest inner product.

    Components are turned into floor(scale * x), so scores are exact
    integers; ties go to the smaller id. Both sides are dealt into blocks of
    bounded size, and each pair of blocks is searched by one task with a tree
    for either side. Vectors that are null or empty, or that hold a null or a
    non-finite component, take no part; only vectors of equal length are
    compared. Rows with a null id are left out. Rows that repeat an id count as
    the query's own for each other; a repeated query is asked once, a repeated
    candidate can match once per row. Other columns are ignored.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("bigint").alias("id"), F.expr(is_query).alias("is_query"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.size(vector_col).alias("length"),
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // DATA_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    data = rows.withColumn("block", block(blocks)).withColumn("query_block", every(query_blocks)).withColumn("is_query", F.lit(False))
    queries = rows.filter("is_query").distinct().withColumn("query_block", block(query_blocks)).withColumn("block", every(blocks))

    def searched(group: pd.DataFrame) -> pd.DataFrame:
        asked, held = group[group.is_query], group[~group.is_query]
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids = asked.id.to_numpy()
        scores, found, _ = search(np.stack(asked.vector), query_ids, np.stack(held.vector), held.id.to_numpy(), k)
        hit = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(query_ids, hit.sum(axis=1)), "vec_id": found[hit], "score": scores[hit].astype(np.int64)})

    matches = data.unionByName(queries).groupBy("length", "query_block", "block").applyInPandas(searched, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all embeddings."""
    return top_matches(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
