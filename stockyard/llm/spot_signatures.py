"""Document fingerprints from content words that follow common words."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize

#: Common words of English, German, French and Spanish.
COMMON = {
    "en": "a an and are as at be by for from in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}
ANCHORS = frozenset(word for words in COMMON.values() for word in words.split())
CHAIN = 2
#: Characters of text whose fingerprints a task holds at once.
PART_CHARS = 4_000_000
WORD = regex.compile(r"[\p{L}\p{N}]+")


@lru_cache(maxsize=8)
def signatures(text: str) -> np.ndarray:
    """The sorted 32-bit signatures of a text.

    Every common word anchors the chain of the next CHAIN content words; page
    furniture has few such chains, running text has many. Case and punctuation
    don't count. A text without a full chain has one signature, made of
    all its words, or of the text itself if it has no words."""
    words = WORD.findall(text.lower())
    content = [word for word in words if word not in ANCHORS]
    # For each anchor, how many content words came before it: its chain starts there.
    chains, at = [], 0
    for word in words:
        if word in ANCHORS:
            chains.append((word, at))
        else:
            at += 1
    last = len(content) - CHAIN
    digest = xxhash.xxh32_intdigest
    found = {digest(f"{anchor} {' '.join(content[i : i + CHAIN])}") for anchor, i in chains if i <= last}
    return np.array(sorted(found or {digest(" ".join(words) or text)}), np.uint32)


def length_class(size: int, least: float) -> int:
    """Sets whose classes differ by more than one are less alike than ``least``."""
    return int(math.log(size) / -math.log(least))


def likeness(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Jaccard similarity of two signature sets, 0.0 where it is under ``least``.

    Sets of distant length classes, and pairs whose sizes alone keep them
    under ``least``, are not compared."""
    small, large = sorted((len(a), len(b)))
    if length_class(large, least) - length_class(small, least) > 1 or small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= least else 0.0


def fingerprint_texts(rows: DataFrame, text_col: str, other_cols: Sequence[str] = (), least: float = 0.05) -> DataFrame:
    """Adds ``<column>_fingerprint`` for ``text_col`` and every other text
    column, and ``<column>_likeness`` to ``text_col``'s for the others.

    A fingerprint lists all signatures, sorted, as 8 hex digits each; equal
    texts have equal ones, and the likeness of any two can be found again from
    them. Nulls count as empty texts; very long texts count whole. Rows are
    independent, so nothing is shuffled, and repeated rows each have a result.
    The text columns are dropped, and so are columns named like a result;
    other columns are kept.
    """
    texts = [text_col, *other_cols]
    results = {f"{c}_fingerprint" for c in texts} | {f"{c}_likeness" for c in other_cols}
    kept = [c for c in rows.columns if c not in texts and c not in results]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size = 0, 0
            prints: dict[str, list[str]] = {c: [] for c in texts}
            alike: dict[str, list[float]] = {c: [] for c in other_cols}
            for row in range(batch.num_rows):
                values = [batch.column(len(kept) + i)[row].as_py() or "" for i in range(len(texts))]
                size += sum(map(len, values))
                sets = [signatures(value) for value in values]
                for name, found in zip(texts, sets):
                    prints[name].append(found.astype(">u4").tobytes().hex())
                for name, found in zip(other_cols, sets[1:]):
                    alike[name].append(likeness(sets[0], found, least))
                # Results leave in small parts, as batches may hold many long texts.
                if size > PART_CHARS or row == batch.num_rows - 1:
                    same = batch.slice(first, row + 1 - first).columns[: len(kept)]
                    columns = [*same, *map(pa.array, prints.values()), *(pa.array(v, pa.float64()) for v in alike.values())]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)
                    first, size = row + 1, 0
                    for column in [*prints.values(), *alike.values()]:
                        column.clear()

    ordered = rows.select(*(F.col(f"`{c}`") for c in [*kept, *texts]))
    schema = ordered.select(
        *(F.col(f"`{c}`") for c in kept), *(F.lit("").alias(f"{c}_fingerprint") for c in texts), *(F.lit(0.0).alias(f"{c}_likeness") for c in other_cols)
    ).schema
    return ordered.mapInArrow(marked, schema)


def similar_fingerprints(prints: DataFrame, print_col: str = "text_fingerprint", least: float = 0.5) -> DataFrame:
    """(a, b, likeness): each pair of different fingerprints in ``prints`` that
    are at least ``least`` alike, once.

    Rows with equal fingerprints are found by that column, so copies are
    compared once. Fingerprints are put into length classes, and only those of
    one class or of neighbouring ones meet. They meet on a signature among the
    rarest of either: if all of those differ, too few others are left to be
    alike. Null and empty fingerprints have no partners."""
    sets = prints.select(F.col(print_col).alias("print")).filter("length(print) > 0").distinct()
    sets = sets.withColumn("size", F.length("print") / 8)
    each = sets.select("print", "size", F.explode(F.regexp_extract_all("print", F.lit(".{8}"), F.lit(0))).alias("signature"))
    common = each.groupBy("signature").agg(F.count(F.lit(1)).alias("holders"))
    ranked = each.join(common, "signature").groupBy("print", "size").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("holders", "signature"))), lambda s: s["signature"]).alias("signatures")
    )
    # The small margin keeps rounding from shortening a list.
    rare = F.slice("signatures", F.lit(1), (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int"))
    length_class = F.floor(F.log("size") / -math.log(least) + 1e-9)
    keyed = materialize(ranked.select("print", "size", length_class.alias("class"), F.explode(rare).alias("signature")), "signatures")
    small = keyed.select(
        F.col("print").alias("a"), F.col("size").alias("size_a"), "signature", F.explode(F.array("class", F.col("class") + 1)).alias("class")
    )
    large = keyed.select(F.col("print").alias("b"), F.col("size").alias("size_b"), "signature", "class")
    ordered = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    met = small.join(large, ["class", "signature"]).filter(ordered & (F.col("size_a") >= F.col("size_b") * least - 1e-9)).select("a", "b").distinct()
    split = lambda c: F.regexp_extract_all(c, F.lit(".{8}"), F.lit(0))
    shared = F.size(F.array_intersect(split("a"), split("b")))
    likeness = shared / ((F.length("a") + F.length("b")) / 8 - shared)
    return met.withColumn("likeness", likeness).filter(F.col("likeness") >= least)
