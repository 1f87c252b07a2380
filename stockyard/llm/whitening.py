"""Whitens vectors: turns them into uncorrelated components of unit variance.

Tasks reduce the centred vectors to small triangular matrices by QR, so the
covariance matrix, which would square the rounding errors, is never formed.
The one triangle that remains is made bidiagonal. Its singular values come from
the differential quotient-difference algorithm with shifts, and the directions
from twisted factorisations; both are accurate for small values too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import materialize

#: Triangles that one task merges.
FAN_IN = 32
EPS = float(np.finfo(float).eps)


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, right): matrix = left @ B @ right.T with an
    upper bidiagonal B, by Householder reflections from both sides."""
    a = np.array(matrix, float)
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if the shift exceeds the smallest eigenvalue."""
    d = q[0] - shift
    new_q, new_e = [], []
    for i in range(len(e)):
        if d < 0:
            return None
        total = d + e[i]
        ratio = q[i + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, in no order.

    Values leave at the bottom once their coupling is negligible. The shift
    guesses the smallest value from the last two rows; one that is too large
    is halved, and then left out."""
    largest = max(float((diagonal**2).max()), float((above**2).max(initial=0)))
    if not largest:
        return np.zeros(len(diagonal))
    q, e = [max(float(x), largest * 1e-60) for x in diagonal**2], [float(x) for x in above**2]
    found = []
    pending = [(q, e, 0.0)]
    while pending:
        q, e, lifted = pending.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (lifted + min(q[i], q[i + 1]))), None)
            if cut is not None:
                pending.append((q[: cut + 1], e[:cut], lifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
            if len(q) == 1:
                found.append(lifted + q[0])
                break
            a, b, c = q[-2], q[-1] + e[-1], (q[-2] * e[-1]) ** 0.5
            guess = max(0.0, (a + b) / 2 - (((a - b) / 2) ** 2 + c * c) ** 0.5)
            for shift in (guess * (1 - 1e-10), guess / 2, guess / 16, 0.0):
                step = _sweep(q, e, shift)
                if step:
                    q, e, lifted = *step, lifted + shift
                    break
    return np.array(found)


def _twisted(pivots: np.ndarray, lower: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of L D L' for ``value``, orthogonal to ``others``.

    The factorisations from the top and from the bottom meet where the twisted
    pivot is smallest; from there the vector follows by multiplications only."""
    n = len(pivots)
    tiny = 1e-200 * abs(pivots).max()
    safe = lambda x: x if abs(x) > tiny else tiny
    top, down = np.zeros(n), np.zeros(n - 1)
    s = -value
    for i in range(n - 1):
        top[i] = s
        down[i] = pivots[i] * lower[i] / safe(s + pivots[i])
        s = down[i] * lower[i] * s - value
    top[-1] = s
    bottom, up = np.zeros(n), np.zeros(n - 1)
    p = pivots[-1] - value
    for i in range(n - 2, -1, -1):
        bottom[i + 1] = p
        ratio = pivots[i] / safe(pivots[i] * lower[i] ** 2 + p)
        up[i] = lower[i] * ratio
        p = p * ratio - value
    bottom[0] = p
    for twist in np.argsort(np.abs(top + bottom + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (z @ other) * other
        length = np.linalg.norm(z)
        if length > 1e-3:
            break
    return z / length


def singular_directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(squared singular values, right singular vectors as columns), largest first."""
    diagonal, above, right = bidiagonalize(matrix)
    n = len(diagonal)
    size = max(abs(diagonal).max(), abs(above).max(initial=0))
    if not size:
        return np.zeros(n), np.eye(n)
    diagonal = np.where(abs(diagonal) > size * EPS**2, diagonal, size * EPS**2)
    # Blocks without a coupling have vectors of their own, even for equal values.
    cuts = np.flatnonzero(abs(above) <= EPS * np.sqrt(abs(diagonal[:-1] * diagonal[1:]))) + 1
    values, vectors = [], []
    for start, end in zip([0, *cuts], [*cuts, n]):
        d, e = diagonal[start:end], above[start : end - 1]
        near: list[tuple[float, np.ndarray]] = []
        for value in np.sort(squared_singular_values(d, e))[::-1]:
            near = [(v, z) for v, z in near if v - value < 1e-3 * v]
            z = _twisted(d**2, e / d[:-1], value, [z for _, z in near])
            near.append((value, z))
            values.append(value)
            vectors.append(right[:, start:end] @ z)
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.stack(vectors, axis=1)[:, order]


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length)


def _totals(rows: DataFrame, partial, size: int, kind: str) -> np.ndarray:
    """Sums over all rows of what ``partial`` makes of each batch (``size`` numbers)."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((partial(batch) for batch in batches if batch.num_rows), np.zeros(size, np.int64 if kind == "bigint" else float))
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(total)], ["cell", "total"])

    found = np.zeros(size, np.int64 if kind == "bigint" else float)
    for cell, total in rows.mapInArrow(summed, f"cell bigint, total {kind}").groupBy("cell").agg(F.sum("total")).collect():
        found[cell] = total
    return found


def triangle(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred rows: blocks first, then
    FAN_IN triangles at a time until one is left."""
    length = len(sums)

    def reduced(read):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = np.zeros((0, length))
            for batch in batches:
                r = np.linalg.qr(np.vstack([r, read(batch)]), mode="r")
            if len(r):
                yield pa.record_batch([pa.array([r.ravel()], pa.list_(pa.float64()))], ["r"])

        return run

    blocks = rows.select("x").mapInArrow(reduced(lambda b: (_matrix(b.column(0), length) * n - sums) / n), "r array<double>")
    while True:
        blocks = materialize(blocks, "whitening")
        count = blocks.count()
        if count <= 1:
            break
        merged = blocks.repartition(-(-count // FAN_IN))
        blocks = merged.mapInArrow(reduced(lambda b: b.column(0).flatten().to_numpy().reshape(-1, length)), "r array<double>")
    r = np.array(blocks.first().r).reshape(-1, length)
    return np.vstack([r, np.zeros((length - len(r), length))])


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32, scale: int = 64, offset: int = 1_000_000
) -> tuple[DataFrame, int, np.ndarray, np.ndarray]:
    """(vec_id, deviation, whitened), the number of vectors, and for each
    component its share of the variance and its direction (a column).

    Vectors are rounded to x = floor(scale * c) + offset first. ``whitened``
    has up to ``components`` numbers, by falling variance; ``deviation`` is the
    exact sum of (n * x - sum)^2 over dimensions, null beyond 64 bits. A
    component in which the vectors don't differ has null. Vectors that are null
    or empty, or hold null or non-finite entries, have no row, nor do those of
    another length than the vector with the smallest id. Repeated rows count
    each; null ids come last. Other columns are ignored.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.coalesce(usable, F.lit(False)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + offset).alias("x")
    )
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "x").select(F.size("x")).first()
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, deviation bigint, whitened array<double>"
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema), 0, np.zeros(0), np.zeros((0, 0))
    length = first[0]
    rows = rows.filter(F.size("x") == length)
    totals = _totals(rows.select("x"), lambda b: np.append(_matrix(b.column(0), length).sum(axis=0), b.num_rows), length + 1, "bigint")
    sums, n = totals[:-1], int(totals[-1])
    squares, directions = singular_directions(triangle(rows, n, sums))
    flat = squares <= squares[0] * (length * EPS) ** 2
    kept = min(components, length)
    factors = directions[:, :kept] / np.sqrt(np.where(flat, np.inf, squares / n))[:kept]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch.column(1), length) * n - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 9.2e18
            white = (apart / n) @ factors
            lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * kept, pa.array(white.ravel(), mask=np.tile(flat[:kept], len(white))))
            yield pa.record_batch([batch.column(0), pa.array((apart**2).sum(axis=1), mask=~fits), lists], ["vec_id", "deviation", "whitened"])

    share = np.where(flat, 0, squares)[:kept] / (squares.sum() or 1)
    return rows.mapInArrow(projected, schema), n, share, directions[:, :kept]


def identity_error(white: DataFrame, n: int, size: int) -> float:
    """Largest entry, by size, of the covariance of ``whitened`` minus the
    identity matrix; components without variance are left out."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        w = np.nan_to_num(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
        return np.append(w.T @ w, w.sum(axis=0))

    totals = _totals(white.select("whitened"), products, size * size + size, "double") / n
    covariance = totals[: size * size].reshape(size, size) - np.outer(totals[size * size :], totals[size * size :])
    used = np.diag(covariance) > 0
    return float(np.abs(covariance[used][:, used] - np.eye(used.sum())).max(initial=0))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 whitened components of every embedding, one row each, with their
    share of the variance and the largest error of the whitened covariance."""
    white, n, share, _ = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    white = materialize(white, "whitening")
    error = identity_error(white, n, len(share)) if n else 0.0
    shares = F.array(*[F.lit(float(s)) for s in share]) if n else F.array().cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        shares[F.col("_at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
