"""Compresses vectors to short codes with codebooks learnt over metric trees.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry of its position's codebook. The codebooks come from Lloyd's
rounds. Each task keeps its vectors' parts in trees of balls that know their
sum and count, so a round need not look at the points of a ball whose nearest
entry is the same throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import materialize

#: Vectors of one tree, and points below which a ball isn't divided.
TREE_ROWS = 2048
LEAF_ROWS = 24


def _distance(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(axis=-1))


def _middle_out(points: np.ndarray, rows: np.ndarray):
    """A binary tree of the rows: nested pairs whose leaves are row arrays.

    About sqrt(n) anchors come first, each the point farthest from its anchor
    so far; it takes over the points nearer to it. A point less than half as
    far from its anchor as the new one is can't be nearer, and isn't looked at.
    The anchors' sets are divided in the same way, and then paired, the
    closest first, up to the root."""
    if len(rows) <= LEAF_ROWS:
        return rows
    own = points[rows]
    near, owner, anchors = _distance(own, own[0]), np.zeros(len(rows), np.int64), own[:1]
    for _ in range(int(np.sqrt(len(rows)))):
        far = near.argmax()
        if near[far] == 0:
            break
        maybe = np.flatnonzero(near * 2 > _distance(anchors, own[far])[owner])
        apart = _distance(own[maybe], own[far])
        closer = apart < near[maybe]
        near[maybe[closer]], owner[maybe[closer]] = apart[closer], len(anchors)
        anchors = np.vstack([anchors, own[far]])
    if len(anchors) == 1:
        return rows
    sets = [np.flatnonzero(owner == a) for a in range(len(anchors))]
    trees = [_middle_out(points, rows[s]) for s in sets]
    sizes = np.array([len(s) for s in sets], float)
    centers = np.stack([own[s].mean(axis=0) for s in sets])
    radii = np.array([_distance(own[s], c).max() for s, c in zip(sets, centers)])
    width = np.stack([_distance(centers, c) for c in centers]) + radii + radii[:, None]
    np.fill_diagonal(width, np.inf)
    for _ in range(len(sets) - 1):
        a, b = sorted(divmod(int(width.argmin()), len(sets)))
        trees[a] = (trees[a], trees[b])
        radii[a] = width[a, b] / 2
        centers[a] = (centers[a] * sizes[a] + centers[b] * sizes[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        gone = np.isinf(width[a])
        width[a] = _distance(centers, centers[a]) + radii + radii[a]
        width[a, gone | (np.arange(len(sets)) == b)] = np.inf
        width[:, a] = width[a]
        width[b], width[:, b] = np.inf, np.inf
    return trees[0]


def ball_type(length: int) -> np.dtype:
    """A ball holds the points start to end of its tree's order; leaves have no children (-1)."""
    return np.dtype([("start", "i4"), ("end", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8"), ("sums", "f8", (length,))])


def metric_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, balls): the order of the points and the balls over it, root first."""
    order: list[np.ndarray] = []
    balls: list[list[int]] = []

    def add(tree, start: int) -> int:
        at = len(balls)
        balls.append([start, start, -1, -1])
        if isinstance(tree, tuple):
            balls[at][2] = add(tree[0], start)
            balls[at][3] = add(tree[1], balls[balls[at][2]][1])
            balls[at][1] = balls[balls[at][3]][1]
        else:
            order.append(tree)
            balls[at][1] = start + len(tree)
        return at

    add(_middle_out(points, np.arange(len(points))), 0)
    found = np.zeros(len(balls), ball_type(points.shape[1]))
    for name, column in zip(("start", "end", "left", "right"), np.array(balls).T):
        found[name] = column
    rows = np.concatenate(order)
    for ball in found:
        inside = points[rows[ball["start"] : ball["end"]]]
        ball["sums"] = inside.sum(axis=0)
        ball["radius"] = _distance(inside, ball["sums"] / len(inside)).max()
    return rows, found


def assign(points: np.ndarray, balls: np.ndarray, book: np.ndarray, entries: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Counts and sums of the points that are nearest to each entry of ``book``.

    ``points`` are in the tree's order. A ball hands the entries that may be
    nearest somewhere in it down to its children; with one entry left, it is
    counted whole. Ties go to the first entry. If ``entries`` is given, it is
    filled with each point's entry."""
    counts, sums = np.zeros(len(book), np.int64), np.zeros(book.shape)
    gaps = np.stack([_distance(book, entry) for entry in book])
    norms = (book**2).sum(axis=1)
    # Of equal entries only the first can win.
    able = ~np.tril(gaps == 0, -1).any(axis=1)
    at, open_ = np.zeros(1, np.int64), able[None, :]
    while len(at):
        ball = balls[at]
        size = ball["end"] - ball["start"]
        apart = ((ball["sums"] / size[:, None])[:, None, :] - book[None]) ** 2
        apart = np.where(open_, apart.sum(axis=2), np.inf)
        best = apart.argmin(axis=1)
        least = apart[np.arange(len(at)), best][:, None]
        slack = 1e-9 * (least + norms.max() + 1)
        open_ = open_ & (apart - least <= 2 * ball["radius"][:, None] * gaps[best] * (1 + 1e-9) + slack)
        owned = open_.sum(axis=1) == 1
        np.add.at(counts, best[owned], size[owned])
        np.add.at(sums, best[owned], ball["sums"][owned])
        if entries is not None:
            for b, entry in zip(ball[owned], best[owned]):
                entries[b["start"] : b["end"]] = entry
        leaf = ~owned & (ball["left"] < 0)
        if leaf.any():
            rows = np.concatenate([np.arange(b["start"], b["end"]) for b in ball[leaf]])
            mine = points[rows]
            exact = np.where(np.repeat(open_[leaf], size[leaf], axis=0), norms - 2 * mine @ book.T, np.inf)
            found = exact.argmin(axis=1)
            np.add.at(counts, found, 1)
            np.add.at(sums, found, mine)
            if entries is not None:
                entries[rows] = found
        inner = ~owned & ~leaf
        at = np.concatenate([ball["left"][inner], ball["right"][inner]])
        open_ = np.concatenate([open_[inner], open_[inner]])
    return counts, sums


def tree_blocks(rows: DataFrame, length: int, parts: int) -> DataFrame:
    """One row per block of vectors: ids, labels, and for each part its points
    in tree order (``points``, doubles), their rows (``orders``) and ``balls``."""
    width = -(-length // parts)

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                block = batch.slice(start, TREE_ROWS)
                flat = np.zeros((block.num_rows, width * parts))
                flat[:, :length] = block.column(2).flatten().to_numpy().reshape(-1, length)
                points, orders, balls = [], [], []
                for part in np.split(flat, parts, axis=1):
                    order, tree = metric_tree(part)
                    points.append(part[order].tobytes())
                    orders.append(order.astype(np.int32).tobytes())
                    balls.append(tree.tobytes())
                yield pa.record_batch(
                    [*(pa.array([block.column(i).to_pylist()], pa.list_(block.schema.field(i).type)) for i in (0, 1)),
                     *(pa.array([column], pa.list_(pa.binary())) for column in (points, orders, balls))],
                    ["ids", "labels", "points", "orders", "balls"],
                )

    id_type, label_type = (rows.schema[name].dataType.simpleString() for name in ("id", "label"))
    return rows.select("id", "label", "vector").mapInArrow(
        planted, f"ids array<{id_type}>, labels array<{label_type}>, points array<binary>, orders array<binary>, balls array<binary>"
    )


def _parts(row: dict, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for points, order, balls in zip(row["points"], row["orders"], row["balls"]):
        yield np.frombuffer(points).reshape(-1, width), np.frombuffer(order, np.int32), np.frombuffer(balls, ball_type(width))


def next_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the floored mean of the parts nearest to
    it; an unused one stays. Tasks return their sums alone."""
    width = books.shape[2]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for row in batch.select(["points", "orders", "balls"]).to_pylist():
                for part, (points, _, balls) in enumerate(_parts(row, width)):
                    counts, sums = assign(points, balls, books[part])
                    totals[part] += np.hstack([counts[:, None], sums.astype(np.int64)])
        cells = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    totals = np.zeros((*books.shape[:2], width + 1), np.int64)
    for cell, total in blocks.mapInArrow(summed, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[cell] = total
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), books)


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector, and the codebooks (parts x entries x components).

    Components become floor(scale * x), so that sums and distances are exact
    integers (up to 2^53). Codebooks start as the parts of the vectors with the
    smallest ids (of repeated ids the smaller vector first). code has two hex
    digits for each part; error is the squared distance to the coded vector. A
    vector whose length isn't a multiple of ``parts`` counts as filled up with
    zeros. Vectors that are null or empty, or hold null or non-finite
    components, have no row, nor do those of another length than the first
    vector's. Null ids come last; repeated rows each have a code. With fewer
    vectors than entries the codebooks are smaller. Other columns are ignored.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.coalesce(usable, F.lit(False)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    first = [r.vector for r in rows.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(entries).collect()]
    length = len(first[0]) if first else 1
    width = -(-length // parts)
    starts = np.zeros((len(first), width * parts))
    for row, vector in zip(starts, [v for v in first if len(v) == length]):
        row[:length] = vector
    starts = starts[: sum(len(v) == length for v in first)]
    books = starts.reshape(-1, parts, width).transpose(1, 0, 2)
    blocks = materialize(tree_blocks(rows.filter(F.size("vector") == length), length, parts), "vector-codes")
    for _ in range(rounds if first else 0):
        books = next_codebooks(blocks, books).astype(float)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids, labels = row.column(0).flatten(), row.column(1).flatten()
                codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids))
                for part, (points, order, balls) in enumerate(_parts(row.select(["points", "orders", "balls"]).to_pylist()[0], width)):
                    found = np.zeros(len(order), np.int64)
                    assign(points, balls, books[part], found)
                    codes[order, part] = found
                    error[order] += ((points - books[part][found]) ** 2).sum(axis=1)
                text = [code.tobytes().hex() for code in codes]
                yield pa.record_batch([ids, labels, pa.array(text), pa.array(error.astype(np.int64))], ["vec_id", "label", "code", "error"])

    id_type, label_type = (rows.schema[name].dataType.simpleString() for name in ("id", "label"))
    return blocks.mapInArrow(coded, f"vec_id {id_type}, label {label_type}, code string, error bigint"), books.astype(np.int64)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of each label,
    and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = materialize(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
