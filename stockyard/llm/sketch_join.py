"""Jaccard join of documents on word n-grams by parity sketches.

A parity sketch starts with all bits 0, and each n-gram of a document flips one
bit. Two sketches then differ in at most as many bits, and in at most as many
of their blocks, as n-grams occur in one document alone. A wanted similarity
bounds that number, so similar documents agree on all but a few blocks. They
meet where a block agrees, and are then verified on their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.store import materialize

#: Bits of the sketch that is stored for each document.
SKETCH_BITS = 1024
#: Documents sharing a block that one task compares with each other at most.
GROUP_ROWS = 1 << 12
#: Rows that a task gathers before it compares the complete groups among them.
CHUNK_ROWS = 1 << 16


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a text.

    A-Z are lower-cased and words split at ASCII white space. A text of fewer
    words is one n-gram, a text without words (or null) has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    length = min(shingle_words, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - length + 1
    sums = np.full(n, length, np.uint64)
    for at in range(length):
        sums = _mix(sums + hashes[at : at + n])
    return np.unique(sums)


def allowed_difference(sizes: int, percent: int) -> int:
    """How many n-grams may occur in one of two documents alone, given the sum
    of their sizes, if the documents share ``percent`` of all their n-grams."""
    return sizes * (100 - percent) // (100 + percent)


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two documents of the wanted similarity share at least one.

    Documents of one size band (sizes of equal bit length) have sketches of
    equally many blocks; a document that may have partners in the next band
    has a sketch there too. If two sketches of k blocks differ in at most d
    blocks, they agree on k - d, and so on one of the d + 1 that rank highest
    in either. Full blocks rank before sparse ones, which often agree by
    chance. A block's odd bits are summed up by XOR, where even flips cancel."""
    n, band = len(grams), len(grams).bit_length()
    largest = n * 100 // percent
    roles = [(band, min(largest, (1 << band) - 1))]
    if largest >> band:
        roles.append((band + 1, largest))
    keys = []
    for level, partner in roles:
        differ = allowed_difference(n + partner, percent)
        if not differ:  # only equal sets are similar enough, and those are one class already
            continue
        most = allowed_difference(2 * ((1 << level) - 1), percent)
        blocks = most + most // 8 + 2
        block = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        odd, full = np.bitwise_xor.reduceat(grams, starts), np.diff(starts, append=n)
        used = block[starts]
        if len(used) > differ + 1:
            best = np.lexsort((odd, -full))[: differ + 1]
            odd, used = odd[best], used[best]
        elif len(used) <= differ:
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), used)[: differ + 1 - len(used)]
            odd, used = np.concatenate([odd, np.zeros(len(empty), np.uint64)]), np.concatenate([used, empty])
        keys.append(_mix(odd ^ _mix(used + np.uint64(level << 48))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_digest, sketch, keys) of every row; equal sets have equal digests."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bits, keys = [], [], [], []
            for text in batch.column(1):
                grams = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                flips = np.bincount((grams & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
                bits.append(np.packbits((flips & 1).astype(np.uint8)).view(np.int64))
                keys.append(block_keys(grams, percent).view(np.int64))
            lists = [
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, column)], dtype=np.int32), pa.array(np.concatenate(column)))
                if column else pa.array([], pa.list_(pa.int64()))
                for column in (bits, keys)
            ]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists], ["doc_id", "n_shingles", "set_digest", "sketch", "keys"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketched, f"doc_id {kind}, n_shingles bigint, set_digest binary, sketch array<bigint>, keys array<bigint>")


def shared_blocks(marked: DataFrame, owners: DataFrame) -> DataFrame:
    """(key, class_id, together) for the blocks that several classes share,
    with the number of classes that share it.

    Most blocks occur once. They go by a count that is combined map-side, so
    that copies and common passages don't gather in one task."""
    keyed = marked.select("doc_id", F.explode("keys").alias("key"))
    repeated = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("key")
    found = keyed.join(repeated, "key").join(owners.select("doc_id", "class_id"), "doc_id").select("key", "class_id")
    found = materialize(found.distinct(), "sketch-join")
    return found.join(found.groupBy("key").agg(F.count(F.lit(1)).alias("together")).filter("together > 1"), "key")


def likely_links(shared: DataFrame) -> DataFrame:
    """(a, b): each class with one other class for each block it shares.

    That is the class whose blocks are shared most: among edited copies of one
    text it is the text that the others were made from."""
    fame = shared.groupBy("class_id").agg(F.sum("together").alias("fame"))
    first = shared.join(fame, "class_id").groupBy("key").agg(F.max(F.struct("fame", "class_id")).alias("top"))
    pairs = shared.join(first, "key").select(F.col("class_id").alias("a"), F.col("top.class_id").alias("b"))
    return pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def remaining_links(shared: DataFrame, labels: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(a, b): the pairs of classes that share a block, aren't connected yet,
    and whose sketches are near enough.

    ``labels`` has the component of connected classes. Blocks whose classes are
    all connected are done. A block of more than GROUP_ROWS classes is dealt
    into parts, and each pair of parts meets in a group of its own."""
    labelled = shared.join(labels.select(F.col("node").alias("class_id"), "component"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id")
    )
    open_keys = labelled.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low <> _high").select("key")
    parts = F.ceil(F.col("together") * 2 / GROUP_ROWS).cast("int")
    parts = F.when(F.col("together") > GROUP_ROWS, parts).otherwise(1)
    dealt = (
        labelled.join(open_keys, "key", "left_semi")
        .withColumn("part", F.pmod(F.xxhash64("class_id"), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("part", "_other")).withColumn("high", F.greatest("part", "_other"))
    )
    met = dealt.join(classes.select("class_id", "n_shingles", "sketch"), "class_id").select(
        "key", "low", "high", "part", "class_id", F.xxhash64("component").alias("component"), "n_shingles", "sketch"
    )
    kind = classes.schema["class_id"].dataType.simpleString()

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_ROWS:
                table, group = _grouped(held)
                whole = int(np.searchsorted(group, group[-1]))
                if whole:
                    yield from _near_pairs(table.slice(0, whole), group[:whole], percent)
                    held = table.slice(whole).combine_chunks().to_batches()
        if sum(b.num_rows for b in held):
            yield from _near_pairs(*_grouped(held), percent)

    return met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(near, f"a {kind}, b {kind}").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _grouped(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    new = np.zeros(table.num_rows, bool)
    for key in ("key", "low", "high"):
        column = table.column(key).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return table, np.cumsum(new)


def _near_pairs(table: pa.Table, group: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows of one group are compared with the next row, the one after, and so on, all groups at once."""
    sketch = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(group), -1)
    part, component, size = (table.column(c).to_numpy() for c in ("part", "component", "n_shingles"))
    across = table.column("low").to_numpy() != table.column("high").to_numpy()
    ends = np.searchsorted(group, group, side="right")
    rows, step = np.arange(len(group)), 1
    while len(rows := rows[rows + step < ends[rows]]):
        other = rows + step
        fit = (component[rows] != component[other]) & (~across[rows] | (part[rows] != part[other]))
        fit &= np.minimum(size[rows], size[other]) * 100 >= np.maximum(size[rows], size[other]) * percent
        a, b = rows[fit], other[fit]
        apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        fit = apart <= (size[a] + size[b]) * (100 - percent) // (100 + percent)
        if fit.any():
            ids = table.column("class_id")
            yield pa.record_batch([ids.take(pa.array(x[fit])).combine_chunks() for x in (a, b)], ["a", "b"])
        step += 1


def verified_links(pairs: DataFrame, docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets are as similar as wanted.

    Pairs whose sketches differ in too many bits are dropped first. The sets
    of the others are made again from their texts (``docs``: class_id, text)."""
    a, b = (classes.select(F.col("class_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    near = (apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)) & (
        F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    )
    pairs = materialize(pairs.join(a, "a").join(b, "b").filter(near).select("a", "b"), "sketch-join")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct()

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [shingle_set(text.as_py(), shingle_words).tobytes() for text in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(found, pa.large_binary()).cast(pa.binary())], ["class_id", "grams"])

    kind = classes.schema["class_id"].dataType.simpleString()
    sets = docs.join(wanted, "class_id", "left_semi").select("class_id", "text").mapInArrow(as_sets, f"class_id {kind}, grams binary")
    sets = materialize(sets, "sketch-join")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                one, two = (np.frombuffer(side.as_buffer(), np.uint64) for side in (x, y))
                common = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.select(F.col("class_id").alias("a"), F.col("grams").alias("grams_a")), "a").join(
        sets.select(F.col("class_id").alias("b"), F.col("grams").alias("grams_b")), "b"
    )
    return both.select("a", "b", "grams_a", "grams_b").mapInArrow(similar, f"a {kind}, b {kind}")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Documents are linked where they share ``percent`` of all distinct word
    n-grams that occur in either; component_id is the smallest id that can be
    reached over links. Copies with equal sets are compared once, whatever
    their number. Very long texts count whole. Null, empty and blank texts have
    no n-grams and are linked with nothing. Rows that repeat an id are one
    document. Rows without an id link nothing; they have the component of the
    documents with the same set, or null. Other columns are ignored, and an
    empty table gives no rows.
    """
    marked = materialize(sketches(docs, id_col, text_col, shingle_words, percent), "sketch-join")
    known = marked.filter("doc_id IS NOT NULL AND set_digest IS NOT NULL")
    named = known.groupBy("set_digest").agg(F.min("doc_id").alias("class_id"))
    owners = materialize(known.select("doc_id", "n_shingles", "set_digest", "sketch").join(named, "set_digest"), "sketch-join")
    classes = materialize(owners.filter("doc_id = class_id").dropDuplicates(["set_digest"]).drop("doc_id", "set_digest"), "sketch-join")
    texts = docs.select(F.col(id_col).alias("class_id"), F.col(text_col).cast("string").alias("text"))

    shared = materialize(shared_blocks(known, owners), "sketch-join")
    first = materialize(verified_links(likely_links(shared), texts, classes, shingle_words, percent), "sketch-join")
    rest = materialize(remaining_links(shared, connected_components(first), classes, percent), "sketch-join")
    links = first.unionByName(verified_links(rest, texts, classes, shingle_words, percent))
    # One id in several classes joins them.
    several = owners.groupBy("doc_id").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).filter("a <> b")
    links = links.unionByName(owners.join(several, "doc_id").select("a", F.col("class_id").alias("b")))
    joined = connected_components(links).withColumnRenamed("node", "class_id")
    labels = owners.select("set_digest", "class_id").distinct().join(joined, "class_id", "left")
    labels = labels.select("set_digest", F.coalesce("component", "class_id").alias("component_id"))
    return marked.join(labels, "set_digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their 5-word sequences."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
