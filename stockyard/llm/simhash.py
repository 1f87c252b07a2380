"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.store import materialize

SEED = 42
#: Fingerprints that one task compares with each other at most.
GROUP_ROWS = 1 << 15
#: Fingerprints that a task gathers before it compares the complete groups among them.
CHUNK_ROWS = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer.

    A-Z are lower-cased and words split at ASCII white space. Each shingle,
    repeats included, votes with its XXH64 hash; a bit is set if more than
    half the hashes have it. A text with fewer words votes as one shingle,
    a text without words (or null) gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {kind}, fingerprint bigint")


def block_masks(radius: int) -> list[int]:
    """Masks of which one at least covers only equal bits of any two
    fingerprints at most ``radius`` bits apart.

    Of radius + 1 blocks of the fingerprint one must be equal, and of
    radius + 1 parts of the rest again one. Keys get long enough that few
    fingerprints share one by chance."""
    def split(bits: list[int]) -> list[list[int]]:
        edges = [len(bits) * i // (radius + 1) for i in range(radius + 2)]
        return [bits[a:b] for a, b in zip(edges, edges[1:])]

    masks = []
    for block in split(list(range(64))):
        for part in split([b for b in range(64) if b not in block]):
            masks.append(sum(1 << b for b in block + part))
    return masks


def near_lanes(prints: np.ndarray, first: np.ndarray, word: np.ndarray, low: np.ndarray, high: np.ndarray, planes: np.ndarray, radius: int):
    """(row, lane) pairs at most ``radius`` bits apart.

    Row ``first[i]`` is compared at once with the 64 fingerprints of word
    ``word[i]`` of the bit planes, of which lanes low[i] to high[i] count.
    Carry-save counters keep the 64 distances as bits of a few words; a block
    is abandoned once all its lanes exceed the radius."""
    one = np.uint64(1)
    full = ~np.uint64(0)
    lanes = np.where(high >= 64, full, (one << np.minimum(high, 63).astype(np.uint64)) - one)
    lanes &= ~((one << low.astype(np.uint64)) - one)
    over = ~lanes
    digits = max(1, radius.bit_length())
    # Counters start so that they overflow at radius + 1.
    start = (1 << digits) - 1 - radius
    counters = [np.full(len(first), full if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    own, at = prints[first], np.arange(len(first))
    for bit in range(64):
        flip = np.zeros(len(at), np.uint64) - ((own >> np.uint64(bit)) & one)
        carry = planes[bit][word] ^ flip
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        over |= carry
        if bit % 8 == 7:
            alive = over != full
            if not alive.all():
                own, word, over, at = own[alive], word[alive], over[alive], at[alive]
                counters = [c[alive] for c in counters]
            if not len(at):
                break
    bits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(bits)
    return first[at[row]], word[row] * 64 + lane


def near_forest(prints: np.ndarray, group: np.ndarray, radius: int, split: np.ndarray | None = None) -> np.ndarray:
    """For each row the first row of its cluster, among near rows of its group.

    ``group`` is sorted. Rows are linked where they are near; each cluster
    keeps one link per row instead of all its pairs. With ``split``, only
    rows with different values are compared (rows of one value are
    compared elsewhere)."""
    n = len(prints)
    parent = np.arange(n)
    ends = np.searchsorted(group, group, side="right")
    padded = np.concatenate([prints, np.zeros(-n % 64, np.uint64)]).reshape(-1, 64)
    planes = np.stack([
        np.packbits(((padded >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little").view(np.uint64)[:, 0]
        for bit in range(64)
    ])
    rows = np.nonzero(ends > np.arange(n) + 1)[0]
    step = 0
    while len(rows):
        word = rows // 64 + step
        low = np.maximum(rows + 1 - word * 64, 0)
        high = np.minimum(ends[rows] - word * 64, 64)
        useful = low < high
        for at in range(0, len(rows), 1 << 16):
            part = slice(at, at + (1 << 16))
            use = useful[part]
            if use.any():
                a, b = near_lanes(prints, rows[part][use], word[part][use], low[part][use], high[part][use], planes, radius)
                if split is not None:
                    a, b = a[split[a] != split[b]], b[split[a] != split[b]]
                _unite(parent, a, b)
        step += 1
        rows = rows[ends[rows] > (rows // 64 + step) * 64]
    return _root(parent, np.arange(n))


def _root(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    up = parent[at]
    while not np.array_equal(up, parent[up]):
        up = parent[up]
    parent[at] = up
    return up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        x, y = _root(parent, a), _root(parent, b)
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b) links that connect exactly the distinct fingerprints of
    ``prints`` (column fingerprint) that chains of near ones connect.

    Fingerprints meet where they agree on a mask's bits. A key with more than
    GROUP_ROWS fingerprints is dealt into parts, and each pair of parts meets
    in a group of its own, so no task gets an unbounded group."""
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "key"))
    crowded = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > GROUP_ROWS)
    crowded = materialize(crowded.select("mask", "key", F.ceil(F.col("_n") * 2 / GROUP_ROWS).cast("int").alias("_parts")), "simhash")
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("_parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    met = (
        keyed.join(crowded, ["mask", "key"], "left")
        .withColumn("part", part)
        .withColumn("_other", other)
        .select("mask", "key", F.least("part", "_other").alias("low"), F.greatest("part", "_other").alias("high"), "part", "fingerprint")
    )
    keys = ["mask", "key", "low", "high"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_ROWS:
                table, group = _grouped(held, keys)
                whole = int(np.searchsorted(group, group[-1]))
                if whole:
                    yield from _links(table.slice(0, whole), group[:whole], radius)
                    held = table.slice(whole).to_batches()
        if held and sum(b.num_rows for b in held):
            yield from _links(*_grouped(held, keys), radius)

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(linked, "a bigint, b bigint")


def _grouped(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    new = np.zeros(table.num_rows, bool)
    for key in keys:
        column = table.column(key).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return table, np.cumsum(new)


def _links(table: pa.Table, group: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    shared = np.zeros(len(group), bool)
    same = group[1:] == group[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    signed = table.column("fingerprint").to_numpy()[shared]
    if len(signed):
        # Parts of a crowded key: rows of one part meet in the group of that part with itself.
        low, high, part = (table.column(c).to_numpy()[shared] for c in ("low", "high", "part"))
        split = np.where(low == high, np.arange(len(signed)), part) if (low != high).any() else None
        root = near_forest(signed.view(np.uint64), group[shared], radius, split)
        moved = root != np.arange(len(root))
        yield pa.record_batch([pa.array(signed[moved]), pa.array(signed[root[moved]])], ["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents are linked where their fingerprints differ in at most
    ``radius`` bits; component_id is the smallest id reachable over links.
    Equal fingerprints are compared once, whatever their number. Null and
    blank texts have fingerprint 0 and are linked like any other. Null ids
    take part but are never a component's id while it has another. An empty
    table gives no rows; other columns are ignored.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    joined = connected_components(near_links(distinct, radius))
    labelled = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: (doc_id, fingerprint as 16 hex digits, component_id)."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest doc_id. Rows repeated under one doc_id are one document and
    stay or go together; rows without a doc_id stay."""
    groups = near_duplicate_groups(docs, "doc_id", "text", shingle_words, radius)
    dropped = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
