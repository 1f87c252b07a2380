"""Structured Streaming jobs over landing folders.

Sources are folders that a crawler or file transfer fills with Parquet files
in landing order (one file per landed chunk). Each job reads its folder with
``readStream`` and an explicit schema, keeps its progress and operator state
in a checkpoint folder, and writes results through ``foreachBatch`` into
append-only batch logs (``sources.store.BatchLog``). A replayed micro-batch
finds its slice already committed and leaves it, so a restart from the last
checkpoint ends in the same state.

``run`` drains everything that has landed (``availableNow``) and stops; the
same queries run continuously with another trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import html, listing, merge, responses, sessions, statements
from ..operators.facts import stored_facts
from ..sources.store import BatchLog, materialize, new_version_path, newest_slices, write_snapshot
from ..sources.tables import SCHEMAS

LATE_AFTER = "24 hours"
WINDOW = "1 hour"
SESSION_GAP_SECONDS = 30 * 60
COUNT_KEYS = ["window_start", "hour", "status", "stock_id"]


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output logs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def log(self, spark: SparkSession, name: str) -> BatchLog:
        return BatchLog(spark, f"{self.root}/{name}")


def landing_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def run(query_builder, checkpoint: str) -> None:
    """Start a streaming write, drain what has landed, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------ current responses

def current_responses_stream(spark: SparkSession, landing_dir: str, out_root: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Keep the current response per (stock_id, basis) as responses land.

    Each micro-batch appends the winners among its own rows, and the table is
    the winner per key over all slices. From time to time the slices so far are
    merged into one, without the responses that lost. The choice goes by fetch time, so a
    late-landing older response never replaces a newer one and a late newer
    one does. No page text is kept in streaming state.
    """
    paths = StreamPaths(out_root)
    log = paths.log(spark, "current")
    src = landing_stream(spark, landing_dir, "fetch_responses", files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.merge_slices(batch_id, responses.current_responses)
        log.write(responses.current_responses(batch), batch_id)

    run(src.writeStream.foreachBatch(apply), paths.checkpoint)
    return current_table(spark, out_root)


def current_table(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The current responses so far; None before anything has landed."""
    landed = StreamPaths(out_root).log(spark, "current").read()
    return None if landed is None else responses.current_responses(landed)


# -------------------------------------------------------- status windows

def _digest(df: DataFrame) -> DataFrame:
    return df.withColumn("_digest", F.sha2("html", 256)).withColumn("_null", F.col("html").isNull())


def fetch_status_windows_stream(spark: SparkSession, landing_dir: str, out_root: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Hourly counts of distinct responses and stocks per status.

    A row counts when it landed at most 24 hours after it was fetched; later
    rows go to the ``late`` side output. Verbatim repeats are dropped with a
    watermark of 24 hours on fetched_at, which bounds the de-duplication
    state; a row that is on time is never behind that watermark because
    files land in order. Counts are kept per (window, status, stock) in the
    state store and summed per (window, status) at the end.
    """
    paths = StreamPaths(out_root)
    src = _digest(landing_stream(spark, landing_dir, "fetch_responses", files_per_batch))
    is_late = (F.col("landed_at") - F.col("fetched_at")) > F.expr(f"INTERVAL {LATE_AFTER}")
    late_log, counts_log = paths.log(spark, "late"), paths.log(spark, "counts")

    late = src.filter(is_late).select("stock_id", "basis", "status", "fetched_at", "landed_at")
    run(late.writeStream.foreachBatch(lambda b, i: late_log.write(b, i)), paths.checkpoint + "-late")

    # Watermarks need a zoned timestamp; the session time zone maps fetched_at
    # to one and back unchanged.
    on_time = (
        src.filter(~is_late)
        .withColumn("_event", F.col("fetched_at").cast("timestamp"))
        .withWatermark("_event", LATE_AFTER)
        .dropDuplicates(["stock_id", "basis", "url", "status", "_event", "fetched_at", "landed_at", "_digest", "_null"])
    )
    # Zones off the full hour shift the watermark's windows, so the hour itself is a key too.
    counts = on_time.groupBy(F.window("_event", WINDOW), _hour("fetched_at").alias("hour"), "status", "stock_id").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("window.start").alias("window_start"), "hour", "status", "stock_id", "n")

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts_log.merge_slices(batch_id, lambda log: newest_slices(log, COUNT_KEYS))
        counts_log.write(batch, batch_id)

    run(counts.writeStream.outputMode("update").foreachBatch(apply), paths.checkpoint)
    return status_windows_table(spark, out_root)


def _hour(name: str) -> Column:
    """The start of the hour of a time without zone, whatever the session's zone."""
    return F.date_trunc("hour", name).cast("timestamp_ntz")


def status_windows_table(spark: SparkSession, out_root: str) -> DataFrame:
    per_stock = StreamPaths(out_root).log(spark, "counts").latest_per_key(COUNT_KEYS)
    return per_stock.groupBy("hour", "status").agg(
        F.sum("n").cast("bigint").alias("n_responses"),
        F.count_distinct("stock_id").cast("bigint").alias("n_stocks"),
    ).select(
        F.col("hour").alias("window_start"), (F.col("hour") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
        "status", "n_responses", "n_stocks",
    )


def late_rows_table(spark: SparkSession, out_root: str) -> DataFrame | None:
    return StreamPaths(out_root).log(spark, "late").read()


# --------------------------------------------------------- fetch sessions

def sessions_of(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of each stock's fetches: a new session starts when a fetch comes
    more than ``gap_seconds`` after the previous one (see ``operators.sessions``)."""
    return sessions.sessions_of(events, gap_seconds)


def fetch_sessions_stream(spark: SparkSession, landing_dir: str, out_root: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Sessions of each stock's fetch attempts, however late rows land.

    Each micro-batch appends its new distinct rows to an ``events`` log and
    recomputes the sessions of the stocks it touched from their events; the
    session table is the newest slice per stock.
    """
    paths = StreamPaths(out_root)
    events_log, sessions_log = paths.log(spark, "events"), paths.log(spark, "sessions")
    src = _digest(landing_stream(spark, landing_dir, "fetch_responses", files_per_batch))
    cols = ["stock_id", "basis", "url", "status", "fetched_at", "landed_at", "_digest", "_null"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*cols).distinct()
        seen = events_log.read()
        if seen is not None:
            # subtract compares NULLs as equal, so a repeated empty body is a repeat too.
            touched_seen = seen.select(*cols).join(fresh.select("stock_id").distinct(), "stock_id", "left_semi")
            fresh = fresh.subtract(touched_seen)
        events_log.write(fresh, batch_id)
        touched = batch.select("stock_id").distinct()
        all_events = events_log.read().join(touched, "stock_id", "left_semi").drop("batch_id", "attempt")
        sessions_log.merge_slices(batch_id, lambda log: newest_slices(log, ["stock_id"]))
        sessions_log.write(sessions_of(all_events), batch_id)

    run(src.writeStream.foreachBatch(apply), paths.checkpoint)
    return sessions_log.latest_per_key(["stock_id"]).select(
        "stock_id",
        F.col("session_start").cast("timestamp_ntz").alias("session_start"),
        F.col("session_end").cast("timestamp_ntz").alias("session_end"),
        F.col("n_attempts").cast("bigint"), F.col("n_429").cast("bigint"), F.col("n_200").cast("bigint"),
    )


# --------------------------------------------------------- listing ingest

def listing_ingest_stream(spark: SparkSession, landing_dir: str, stocks: DataFrame, out_root: str,
                          index_ids: tuple[int, ...] | None = None, files_per_batch: int = 1) -> DataFrame:
    """Insert new listings into the stock master as listing files land.

    A listing file may land in parts and in any order. Its lines are kept in
    the ``lines`` log, and the file is processed once they run from line 1,
    the header, without a gap; lines that land after that are added when
    they close the next gap. Bad lines go to the ``quarantine`` log; accepted records whose (index_id, symbol) is new are
    appended to ``new_stocks`` with ids above every id given so far.
    ``index_ids`` limits which indexes' records are inserted.
    """
    paths = StreamPaths(out_root)
    new_log, bad_log, lines_log = (paths.log(spark, name) for name in ("new_stocks", "quarantine", "lines"))
    src = landing_stream(spark, landing_dir, "listing_lines", files_per_batch)
    base = stocks.select(*merge.STOCK_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines_log.write(batch, batch_id)
        touched = batch.select("file_name").distinct()
        lines = lines_log.read().drop("batch_id", "attempt").join(touched, "file_name", "left_semi")
        whole = lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("n"), F.min("line_no").alias("low"), F.max("line_no").alias("high"))
        whole = whole.filter("low = 1 and n = high").select("file_name")
        parsed = listing.parse_listing_lines(lines.join(whole, "file_name", "left_semi"))
        bad, seen = parsed.filter(F.col("reason").isNotNull()), bad_log.read()
        if seen is not None:
            bad = bad.join(seen.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        bad_log.write(bad, batch_id)
        added = new_log.read()
        current = base if added is None else base.unionByName(added.select(*merge.STOCK_COLUMNS))
        records = listing.listing_records(parsed)
        if index_ids is not None:
            records = records.filter(F.col("index_id").isin(*index_ids))
        nxt = merge.insert_new_stocks(current, records)
        new_log.write(nxt.join(current.select("stock_id"), "stock_id", "left_anti"), batch_id)

    run(src.writeStream.foreachBatch(apply), paths.checkpoint)
    added = new_log.read()
    return base if added is None else base.unionByName(added.select(*merge.STOCK_COLUMNS))


# ------------------------------------------------- fundamentals refresh

def fundamentals_refresh_stream(spark: SparkSession, landing_dir: str, stale: DataFrame, stored_wide: DataFrame,
                                as_of, out_root: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the facts store current as crawl responses land.

    The stale stocks are fixed when the job starts. Each micro-batch appends
    the winners among its own responses to a log, from which the current
    response per (stock, basis) is chosen by fetch time, so a later fetch
    supersedes an earlier one whatever the landing order. It then re-decides
    the stale stocks that it has responses for: it parses their
    current usable pages once, chooses the basis (a doubtful consolidated
    page waits for an 'ok' standalone one), and appends per stock the
    decision, then the page facts, then the chosen pages. The facts store is
    the stored facts with the newest decided page facts of each stock
    replacing rows of the same key.
    """
    paths = StreamPaths(out_root)
    cur_log = paths.log(spark, "current")
    decisions, facts_log, pages_log = (paths.log(spark, n) for n in ("decisions", "facts", "pages"))
    # Narrow tables that pick pages are written first: Spark then knows how small they are,
    # and sends them to the pages instead of moving page texts to them.
    stale_ids = materialize(stale.select("stock_id"), "stale")
    src = landing_stream(spark, landing_dir, "fetch_responses", files_per_batch)
    src = src.filter(F.col("basis").isin(*responses.BASES)).join(stale_ids, "stock_id", "left_semi")

    def apply(batch: DataFrame, batch_id: int) -> None:
        cur_log.merge_slices(batch_id, responses.current_responses)
        cur_log.write(responses.current_responses(batch), batch_id)
        landed = cur_log.read()
        touched = materialize(landed.filter(F.col("batch_id") == batch_id).select("stock_id").distinct(), "touched")
        # Parsing, the choice and the saved pages all read the current pages, whose texts move only once.
        current = materialize(responses.current_responses(landed, only=touched), "current")
        parsed = html.parse_statement_pages(current.filter("usable"), statements.PAGE_KEYS)
        # Decisions, facts and pages all read the parsed pages, so these are written once.
        judged = materialize(statements.with_spine(statements.analyze_sections(parsed, as_of)), "judged")
        choice = materialize(responses.choose_basis(touched, current, statements.page_verdicts(judged)), "choice")
        chosen = judged.join(choice.filter(F.col("basis").isNotNull()).select("stock_id", "basis"),
                             statements.PAGE_KEYS, "left_semi")
        reason = F.coalesce(F.col("c.reason"), F.col("j.label_problem"))
        decided = choice.alias("c").join(
            chosen.select("stock_id", "label_problem").alias("j"), "stock_id", "left"
        ).select("stock_id", "c.basis", reason.alias("reason"))
        decisions.write(decided, batch_id)
        facts_log.write(statements.page_facts(chosen), batch_id)
        keep = materialize(chosen.filter(statements.yields_facts()).select(*statements.PAGE_KEYS), "saved")
        pages_log.write(current.join(keep, statements.PAGE_KEYS, "left_semi").select("stock_id", "html"), batch_id)

    run(src.writeStream.foreachBatch(apply), paths.checkpoint)
    write_snapshot(stream_rejections(spark, out_root, stale_ids), new_version_path(f"{out_root}/rejected"))
    return refreshed_facts(spark, out_root, stored_wide)


def stream_rejections(spark: SparkSession, out_root: str, stale_ids: DataFrame) -> DataFrame:
    """(stock_id, reason) of the stale stocks without facts from what has landed
    so far; ``no_response`` where nothing has landed for a stock."""
    log = StreamPaths(out_root).log(spark, "decisions").latest_per_key(["stock_id"])
    if log is None:
        return stale_ids.select("stock_id", F.lit("no_response").alias("reason"))
    decided = log.select("stock_id", "reason", F.lit(True).alias("_decided"))
    reason = F.when(F.col("_decided").isNull(), "no_response").otherwise(F.col("reason"))
    return stale_ids.join(decided, "stock_id", "left").select("stock_id", reason.alias("reason")).filter("reason is not null")


def refreshed_facts(spark: SparkSession, out_root: str, stored_wide: DataFrame) -> DataFrame:
    """The stored facts with each stock's newest decided page facts merged in."""
    paths = StreamPaths(out_root)
    stored = stored_facts(stored_wide)
    dec = paths.log(spark, "decisions").read()
    if dec is None:
        return stored
    newest = dec.groupBy("stock_id").agg(F.max("batch_id").alias("batch_id"))
    facts = paths.log(spark, "facts").read()
    if facts is None:
        return stored
    current = facts.join(newest, ["stock_id", "batch_id"]).drop("batch_id", "attempt", "basis")
    return merge.upsert_facts(stored, current)
