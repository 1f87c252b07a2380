"""Secret scanning with a ledger of texts that were scanned before."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..sources.store import committed_versions, materialize, new_version_path


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern``, leftmost and not overlapping,
    whose group ``value`` has ``least`` characters or more."""

    kind: str
    pattern: str
    value: int
    least: int

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
MASK = "[SECRET]"


def _hits(text: Column, rule: Rule) -> Column:
    """(version, gap, length, value) lengths of a rule's matches; gap is what lies before a match."""
    none = F.array().cast("array<struct<version:string,gap:int,length:int,value:int>>")

    def measured(found: Column) -> Column:
        pieces = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
        values = found if rule.value == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value))
        hits = F.transform(
            F.arrays_zip(pieces.alias("gap"), found.alias("match"), values.alias("value")),
            lambda h: F.struct(
                F.lit(rule.version).alias("version"), F.length(h["gap"]).alias("gap"),
                F.length(h["match"]).alias("length"), F.length(h["value"]).alias("value"),
            ),
        )
        return F.when(F.size(found) > 0, hits).otherwise(none)

    # The one-element array binds the matches to a name, so a text is searched once.
    search = F.array(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)))
    return F.when(F.array_contains("todo", rule.version), F.flatten(F.transform(search, measured))).otherwise(none)


def scan_new(texts: DataFrame, ledger: str, rules: Sequence[Rule]) -> DataFrame:
    """Scans what the ledger lacks, adds it, and returns the ledger.

    ``texts`` has (blob, text), where blob is the text's digest. A blob is
    scanned once for each version of a rule, however many documents or past
    versions hold it. The ledger is a folder of Parquet slices (blob,
    versions, hits), one per call. A slice counts once it is complete: what a
    killed scan left is passed over, and its texts are scanned again.
    """
    spark = texts.sparkSession
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    slices = committed_versions(spark, ledger)
    if slices:
        known = spark.read.parquet(*slices).groupBy("blob").agg(F.flatten(F.collect_set("versions")).alias("_known"))
        texts = texts.join(known, "blob", "left").withColumn("todo", F.array_except(wanted, F.coalesce("_known", F.array().cast("array<string>"))))
        texts = texts.filter("size(todo) > 0").drop("_known")
    else:
        texts = texts.withColumn("todo", wanted)
    # Each map task drops its own copies first, so a text that fills a third of the corpus moves once a task.
    unseen = texts.dropDuplicates(["blob"])
    hits = F.concat(*[_hits(F.col("text"), rule) for rule in rules])
    unseen.select("blob", F.col("todo").alias("versions"), hits.alias("hits")).write.parquet(new_version_path(ledger))
    return spark.read.parquet(*committed_versions(spark, ledger))


def spans(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(blob, spans, shown) of the blobs with findings under ``rules``.

    spans: (start, order, end, kind) in code points, end exclusive, by start
    and then rule order. shown: (start, length) of the text between spans,
    each followed by one or more spans."""
    about = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.struct(F.lit(i).alias("order"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least")))])
    hits = ledger.filter("size(hits) > 0").select("blob", F.posexplode("hits").alias("at", "hit")).select("blob", "at", "hit.*")
    before = Window.partitionBy("blob", "version").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("blob").orderBy("start", "order", "end").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        hits.withColumn("rule", about[F.col("version")])
        .filter("rule is not null")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
        .filter(F.col("value") >= F.col("rule.least"))
        .select("blob", (F.col("end") - F.col("length")).alias("start"), "rule.order", "end", "rule.kind")
        .withColumn("_past", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    )
    shown = F.when((F.col("start") > F.col("_past")) | (F.col("_past") == 0), F.struct(F.col("_past").alias("start"), (F.col("start") - F.col("_past")).alias("length")))
    return placed.groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("start", "order", "end", "kind"))).alias("spans"),
        F.sort_array(F.collect_list(shown)).alias("shown"),
        F.max("end").alias("last"),
    )


def scan_documents(docs: DataFrame, ledger: str | None = None, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """Adds blob, spans, shown and last (see ``spans``) to each document.

    Documents are addressed by the SHA-256 of their text, and findings are
    joined back to every document that holds the text. Without a ``ledger``
    folder a new one is made, so everything is scanned. A null text counts as
    empty; repeated rows each get the findings; documents without findings
    have nulls. Other columns are kept, apart from those named like a result.
    """
    ledger = ledger or new_output_dir(docs.sparkSession, "secret_ledger")
    addressed = docs.drop("spans", "shown", "last").withColumn("blob", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    scanned = scan_new(addressed.select("blob", F.coalesce(F.col(text_col), F.lit("")).alias("text")), ledger, rules)
    findings = materialize(spans(scanned, rules), "secret_spans")
    return addressed.join(findings, "blob", "left")


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, the spans as ``kind:start:end``
    joined by commas, and the SHA-256 of that list."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = scan_documents(docs).select("doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")).alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("bigint")
    listed = F.array_join(F.transform("s", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES], F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )


def mask_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]`` and
    ``n_chars``, where there is one, brought up to date. Documents without
    secrets stay as they are, and so do all other columns."""
    # In a struct of their own, the other columns can't clash with the findings.
    others = [name for name in docs.columns if name != "text"]
    found = scan_documents(docs.select("text", F.struct(*(F.col(f"`{name}`") for name in others)).alias("_others")), ledger)
    parts = F.transform("shown", lambda s: F.concat(F.substring("text", s["start"].cast("int") + 1, s["length"].cast("int")), F.lit(MASK)))
    tail = F.substring("text", F.col("last").cast("int") + 1, F.length("text"))
    masked = found.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(parts, ""), tail)))
    columns = {name: F.col("_others")[name] for name in others} | {"text": F.col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("spans").isNull(), columns["n_chars"]).otherwise(length)
    return masked.select(*(columns[name].alias(name) for name in docs.columns))
