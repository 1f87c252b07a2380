"""A document quality classifier that learns from two views of a page."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_output_dir

#: Slots of the hashed character trigrams.
TRIGRAMS = 1024
#: Slots of the hashed source and language.
NAMES = 64
#: Labelled documents that the model is fitted on at most.
LABELLED = 6000
ROUNDS = 4
#: Share of the unlabelled pages that a view passes to the other per round and class, and their number at most.
CONFIDENT = 0.05
PASSED = 300


def trigram_counts(text: str) -> np.ndarray:
    """How often the whole text has character trigrams of each hash."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(TRIGRAMS, np.int64)
    for at in range(0, len(raw) - 2, 1 << 20):
        part = raw[at : at + (1 << 20) + 2].astype(np.uint32)
        mixed = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA77 + part[2:] * 0xC2B2AE3D) & 0xFFFFFFFF
        counts += np.bincount(mixed >> 22, minlength=TRIGRAMS)
    return counts


def text_views(counts: list[np.ndarray]) -> np.ndarray:
    """A row for each text: the square roots of its trigrams' shares."""
    table = np.stack(counts)
    return np.sqrt(table / np.maximum(1, table.sum(axis=1, keepdims=True, dtype=np.int64))).astype(np.float32)


def pack(counts: np.ndarray) -> bytes:
    """The counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // TRIGRAMS}")


def page_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """What is known of the page without its wording: source, language, length and layout."""
    words, lines = text.split(), text.count("\n") + 1
    size, n = max(1, len(text)), max(1, len(words))
    letters = sum(map(len, words)) or 1
    names = np.zeros(NAMES, np.float32)
    for name in (f"source {source}", f"lang {lang}"):
        names[xxhash.xxh32_intdigest(name) % NAMES] = 1
    layout = [
        math.log1p(len(text)), math.log1p(n), letters / n, len(set(words)) / n, math.log1p(size / lines), math.log1p(lines),
        sum(map(str.istitle, words)) / n, sum(map(str.isupper, words)) / n, sum(map(str.isalpha, words)) / n,
    ]
    return np.concatenate([np.array(layout, np.float32), names])


@dataclass
class View:
    """Logistic regression on standardised features, with a calibrated slope and offset."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def logit(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.mean) / self.spread
        return self.slope * (scaled @ self.weights[:-1] + self.weights[-1]) + self.offset


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, balanced: bool = True, tolerance: float = 1e-4) -> View:
    """Fits a view by accelerated gradient steps until they no longer matter.

    With ``balanced``, both classes weigh the same, so that the rarer one is
    learnt too."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.hstack([(features - mean) / spread, np.ones((len(features), 1), np.float32)]).astype(np.float32, copy=False)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6) if balanced else 0.5
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        v = x.T @ (importance * (x @ v)).astype(np.float32)
        top = np.linalg.norm(v)
        v /= top
    step = 1 / (0.25 * 1.2 * top + penalty)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for turn in range(5000):
        slope = x.T @ (importance * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - labels)).astype(np.float32) + penalty * ahead
        new = ahead - step * slope
        ahead = new + turn / (turn + 3) * (new - weights)
        weights = new
        if np.linalg.norm(slope) < tolerance:
            break
    return View(mean, spread, weights)


def calibrate(view: View, features: np.ndarray, labels: np.ndarray) -> View:
    """Fits slope and offset on labelled documents that the view hasn't seen,
    so that the logits of both views stand for real odds and can be averaged."""
    raw = view.logit(features)
    scale = raw.std() + 1e-6
    line = fit((raw / scale)[:, None], labels, penalty=1e-3, balanced=False)
    slope = float(line.weights[0] / line.spread[0])
    return View(view.mean, view.spread, view.weights, slope / scale, float(line.weights[1] - slope * line.mean[0]))


def _features(rows: DataFrame) -> DataFrame:
    """(doc_id, trigrams, page_view) of (doc_id, text, source, lang) rows."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, source, lang = (c.to_pylist() for c in batch.columns[1:])
            words = [pack(trigram_counts(t or "")) for t in text]
            pages = [page_view(t or "", s, g).tobytes() for t, s, g in zip(text, source, lang)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary()), pa.array(pages, pa.binary())], ["doc_id", "trigrams", "page_view"])

    rows = rows.select("doc_id", "text", "source", "lang")
    return rows.mapInArrow(seen, T.StructType([rows.schema["doc_id"], *(T.StructField(name, T.BinaryType()) for name in ("trigrams", "page_view"))]))


def _views(trigrams: pa.Array, pages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_views([unpack(x) for x in trigrams.to_pylist()]), np.stack([np.frombuffer(x, np.float32) for x in pages.to_pylist()])


def train(docs: DataFrame, labels: DataFrame) -> tuple[View, View] | None:
    """Two classifiers that teach each other. None if the labels don't hold both classes.

    Both views are fitted on at most LABELLED labelled documents, chosen by a
    hash of their id. In every round each view then judges all pages without a
    label, and those that it is surest of are added to what the other view is
    fitted on. Pages that are alike to both views count once."""
    spark = docs.sparkSession
    marked = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    path = new_output_dir(spark, "quality_features")
    seen = _features(docs).join(marked, "doc_id", "left").withColumn("page", F.xxhash64("trigrams", "page_view"))
    seen.write.option("compression", "zstd").parquet(path)
    seen = spark.read.parquet(path)
    features = F.struct("trigrams", "page_view")
    few = seen.filter("label is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    # An id counts once, however many rows repeat it. The ids are limited to a fixed number, so they may be broadcast.
    known = seen.join(F.broadcast(few), "doc_id").groupBy("doc_id").agg(F.min(F.struct("label", "page", features.alias("row"))).alias("doc"))
    known = known.select(F.lit(-1).alias("learner"), "doc.label", "doc.page", "doc.row.*")
    others = seen.filter("label is null").select("page", "trigrams", "page_view")
    count = min(PASSED, int(CONFIDENT * others.count()))
    passed: list[tuple[int, int, int]] = []
    for turn in range(ROUNDS + 1):
        last = turn == ROUNDS or not count
        rows = known
        if passed:
            chosen = spark.createDataFrame(passed, "learner int, label int, page long")
            taught = others.join(F.broadcast(chosen), "page").groupBy("learner", "label", "page").agg(F.first(features).alias("row"))
            rows = known.unionByName(taught.select("learner", "label", "page", "row.*"))
        # The rows are limited to a fixed number, so one task can hold them; the driver only gets the fitted weights.
        fitted = rows.repartition(1).mapInArrow(_fitting(last), "models binary").first()
        if last or fitted is None:
            return pickle.loads(fitted.models) if fitted else None
        passed += _surest(others, pickle.loads(fitted.models), passed, count)


def _fitting(last: bool):
    """Fits each view on the labelled rows and on those that the other view
    passed to it. A third of the labelled rows is kept apart; after the last
    round both views are calibrated on it."""

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        # A fixed order makes reruns agree.
        rows = pa.Table.from_batches(held).sort_by([("learner", "ascending"), ("page", "ascending"), ("label", "ascending")])
        learner, label = rows["learner"].to_numpy(), rows["label"].to_numpy()
        known = learner < 0
        if not ((label[known] == 0).any() and (label[known] == 1).any()):
            return
        apart = known & (np.arange(len(label)) % 3 == 0)
        models = []
        for i, view in enumerate(_views(rows["trigrams"], rows["page_view"])):
            own = (known & ~apart) | (learner == i)
            model = fit(view[own], label[own])
            models.append(calibrate(model, view[apart], label[apart]) if last else model)
        yield pa.record_batch([pa.array([pickle.dumps(tuple(models))], pa.binary())], ["models"])

    return fitted


def _surest(others: DataFrame, models: tuple[View, View], passed: list[tuple[int, int, int]], count: int) -> list[tuple[int, int, int]]:
    """(learner, label, page) of the ``count`` pages per view and class that the
    view is surest of among all ``others``, without those that the learner has."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                logits = [pa.array(m.logit(v).astype(np.float64)) for m, v in zip(models, _views(part["trigrams"], part["page_view"]))]
                yield pa.RecordBatch.from_arrays([part["page"], *logits], ["page", "by_text", "by_page"])

    path = new_output_dir(others.sparkSession, "quality_logits")
    logits = others.mapInArrow(judged, "page long, by_text double, by_page double")
    logits.groupBy("page").agg(F.max("by_text").alias("by_text"), F.max("by_page").alias("by_page")).write.parquet(path)
    logits = others.sparkSession.read.parquet(path)
    found = []
    for learner, by in ((1, "by_text"), (0, "by_page")):
        had = [page for other, _, page in passed if other == learner]
        new = logits.filter(~F.col("page").isin(had)) if had else logits
        for label, sure, first in ((0, F.col(by) < -1, F.col(by)), (1, F.col(by) > 1, F.col(by).desc())):
            found += [(learner, label, row.page) for row in new.filter(sure).orderBy(first, "page").limit(count).select("page").collect()]
    return found


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds text_score, page_score and quality (0 to 1) to each document.

    ``docs`` has doc_id, text, source and lang, ``labels`` has doc_id and
    quality (1 good, 0 bad). One classifier reads the text, the other the
    page's metadata; quality is the probability by the mean of their
    calibrated logits. Every whole text is scored. Null texts count as empty;
    repeated rows get equal scores; without labels of both classes all
    scores are 1. Other columns are kept, apart from those named like a result.
    """
    added = ["text_score", "page_score", "quality"]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    models = train(rows, labels)
    if models is None:
        return rows.withColumns({name: F.lit(1.0) for name in added})
    shared = docs.sparkSession.sparkContext.broadcast(models)
    places = [kept.index(c) for c in ("text", "source", "lang")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_text, by_page = shared.value
        chance = lambda logit: 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                text, source, lang = (part.column(i).to_pylist() for i in places)
                a = by_text.logit(text_views([trigram_counts(t or "") for t in text]))
                b = by_page.logit(np.stack([page_view(t or "", s, g) for t, s, g in zip(text, source, lang)]))
                found = [pa.array(chance(x).astype(np.float64)) for x in (a, b, (a + b) / 2)]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], [*kept, *added])

    return rows.mapInArrow(scored, T.StructType([*rows.schema.fields, *(T.StructField(name, T.DoubleType()) for name in added)]))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text_score, page_score, quality, keep) of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    scored = score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", "text_score", "page_score", "quality", (F.col("quality") >= 0.5).alias("keep"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose quality is under ``least``."""
    return score_quality(docs, labels).filter(F.col("quality") >= least).select(*docs.columns)
