"""Mixing sources of a corpus to target weights without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.merge import global_row_number
from ..sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLOT_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn and share
    the size of the whole corpus by weight. A target stops at ``max_repeats``
    times its source's size; the excess is shared again by weight among the
    others until no target is above its limit. The loop only reads two sums
    per step, so the number of sources is not limited.
    """
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()], "_rank")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_rank") - 1, len(weights)) + 1).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", turn.cast("double").alias("weight")), "mixing")
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    limit, level = max_repeats * F.col("source_size"), 0.0
    while True:
        free = limit > level * F.col("weight")
        held, weight = ranked.agg(F.sum(F.when(~free, limit)), F.sum(F.when(free, F.col("weight")))).first()
        raised = (total - float(held or 0)) / weight if weight else level
        if raised <= level:
            break
        level = raised
    target = F.least(limit.cast("double"), F.lit(level) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
) -> DataFrame:
    """How often each document enters the mix: (doc_id, source, size,
    source_size, target, copies, taken).

    Every document of a source is taken as often as fits whole into the
    source's target. The rest of the target is filled by documents whose id
    hash lies below a threshold. To find it, words are summed per source and
    hash slot, the slot in which the running sum crosses the rest is split
    into finer slots, and so on; only documents of that one slot are summed
    again. Thresholds are nested: a larger target keeps all documents of a
    smaller one, and reruns choose the same documents.

    Rows of a source that share an id are taken together. A null text counts 0
    words, a null source is a source of its own, an empty table gives no rows.
    Other columns are ignored.
    """
    rows, cuts = source_cuts(docs, id_col, source_col, text_col, weights, max_repeats)
    return (
        rows.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies_taken("doc_id", max_repeats))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def copies_taken(id_col: str, max_repeats: int) -> Column:
    """How often the mix takes a document, given the row of its source in ``source_cuts``."""
    chosen = F.shiftrightunsigned(F.xxhash64(id_col), 64 - SLOT_BITS * LEVELS) < F.col("_threshold")
    return F.least(F.col("_whole") + chosen.cast("int"), F.lit(max_repeats))


def source_cuts(
    docs: DataFrame, id_col: str, source_col: str, text_col: str, weights: tuple[float, ...], max_repeats: int
) -> tuple[DataFrame, DataFrame]:
    """(doc_id, source, size) of every document, and a written table with one row
    per source: its size, target, whole copies and hash threshold."""
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).withColumn("_hash", F.xxhash64("doc_id"))
    rows = materialize(rows, "mixing")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    copies = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")
    cut = targets.withColumn("copies", F.least(copies, F.lit(max_repeats))).select(
        F.col("source").alias("_source"), "source_size", "target", "copies",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("_rest"), F.lit(0).cast("bigint").alias("_below"),
    )
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    keys = ["_source", "source_size", "target", "copies", "_rest", "_below"]
    running = Window.partitionBy("_source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, 0)
    for level in range(1, LEVELS + 1):
        prefix = F.shiftrightunsigned("_hash", 64 - SLOT_BITS * level)
        inside = rows.join(cut, same_source & (F.shiftrightunsigned(prefix, SLOT_BITS) == F.col("_below")))
        slots = inside.groupBy(*keys, prefix.alias("_slot")).agg(F.sum("size").alias("_words"))
        # At most 2^SLOT_BITS slots per source meet in the window, whatever the source's size.
        crossing = (
            slots.withColumn("_sum", F.sum("_words").over(running))
            .filter((F.col("_sum") > F.col("_rest")) & (F.col("_sum") - F.col("_words") <= F.col("_rest")) & (F.col("_words") > 0))
            .select("_source", "source_size", "target", "copies",
                    (F.col("_rest") - (F.col("_sum") - F.col("_words"))).alias("_rest"), F.col("_slot").alias("_below"), "_words")
        )
        cut = materialize(crossing, "mixing")
        if level < LEVELS:
            cut = cut.drop("_words")
    # The last slot comes in whole if that is nearer to the target than leaving it out.
    threshold = F.col("_below") + F.when(2 * F.col("_rest") >= F.col("_words"), 1).otherwise(0)
    cut = cut.select(F.col("_source").alias("_cut_source"), threshold.alias("_threshold"))
    cut = targets.join(cut, F.col("source").eqNullSafe(F.col("_cut_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target",
        F.least(copies, F.lit(max_repeats)).alias("_whole"), F.coalesce("_threshold", F.lit(0)).alias("_threshold"),
    )
    return rows, materialize(cut, "mixing")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents: (doc_id, size, source_size, target, taken, source, copies)."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it,
    with the columns of ``docs`` (which include doc_id, source and text).

    Only the table of sources meets the documents, so texts stay where they
    are unless the sources are too many to broadcast. Null, empty and repeated
    rows are treated as by ``mix_sources``."""
    _, cuts = source_cuts(docs, "doc_id", "source", "text", weights, max_repeats)
    # In a struct, the columns of docs can't clash with those of the sources.
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("_doc"))
    taken = rows.join(cuts, F.col("_doc.source").eqNullSafe(F.col("_source"))).withColumn("_copies", copies_taken("_doc.doc_id", max_repeats))
    repeated = taken.filter("_copies > 0").select("_doc", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    return repeated.select(*(F.col("_doc")[name].alias(name) for name in docs.columns))
