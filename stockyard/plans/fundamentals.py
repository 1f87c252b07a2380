"""Fundamentals refresh: from the crawl log to the yearly facts store.

Stages (each a set-based Spark step):

1. stale stocks of the index (keys and dates only; no HTML is read)
2. their current crawl responses (latest per stock and basis)
3. one HTML parse per usable response, materialized once for all consumers
4. verdict per page and the basis choice per stock
5. aligned page facts, merged into the stored long facts -> facts snapshot
6. chosen pages, upserted into the page store -> page snapshot (after 5)
7. rejected stocks with their reasons

``FundamentalsRefresh`` commits each stage to its own folder under a run
directory; a run started again with the same directory skips committed
stages, so an interrupted refresh resumes to the state of one clean run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import parse_as_of
from ..operators import facts as facts_ops
from ..operators import estimates, html, merge, refresh, responses, shareholding, statements
from ..session import new_output_dir, state_dir
from ..sources import files, store
from ..sources.tables import Tables
from .defaults import AS_OF, INDEX_ID

KEYS = statements.PAGE_KEYS


# ----------------------------------------------------------- parsed pages

def analyzed_pages(pages: DataFrame, as_of, keys=KEYS) -> DataFrame:
    """Parse usable pages and analyse their statements (verdict, spine, labels)."""
    parsed = html.parse_statement_pages(pages, keys)
    return statements.with_spine(statements.analyze_sections(parsed, as_of))


def _all_usable_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    current = responses.current_responses(Tables(spark, data_dir).fetch_responses)
    return html.parse_statement_pages(current.filter("usable"), KEYS)


def _all_usable_analyzed(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return statements.analyze_sections(_all_usable_parsed(spark, data_dir), as_of)


def statement_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five statement tables of every usable current response, or the structural error."""
    return statements.statement_sections(_all_usable_parsed(spark, data_dir))


def period_headers(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each statement header as a year or TTM column, with whether it is kept."""
    return statements.period_headers(statements.analyze_periods(_all_usable_parsed(spark, data_dir), as_of))


def section_doubt(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Sections that look out of date or too short to trust."""
    return statements.section_doubt(statements.analyze_periods(_all_usable_parsed(spark, data_dir), as_of))


def clean_cells(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every statement cell parsed into a number, or marked bad."""
    return statements.clean_cells(_all_usable_analyzed(spark, data_dir, as_of))


def metric_names(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every statement row label turned into a metric name."""
    return statements.metric_names(_all_usable_analyzed(spark, data_dir, as_of))


def cells_by_period(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each statement row's value at each kept year."""
    return statements.cells_by_period(_all_usable_analyzed(spark, data_dir, as_of))


def page_verdict(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each usable page judged by its first failing section."""
    return statements.page_verdicts(_all_usable_analyzed(spark, data_dir, as_of))


# ------------------------------------------------------------ the refresh

INPUTS = ("stock_master", "page_snapshots", "yearly_financials", "fetch_responses")


def _run_dir(spark: SparkSession, data_dir: str, index_id: int, as_of) -> str:
    """The folder of one run: the same after a restart, another once the inputs changed."""
    files = store.input_state(spark, *(f"{data_dir}/{name}.parquet" for name in INPUTS))
    ident = f"{data_dir}|{index_id}|{parse_as_of(as_of).isoformat()}|{files}"
    return state_dir(spark, f"fundamentals-refresh/{hashlib.sha1(ident.encode()).hexdigest()[:16]}")


class FundamentalsRefresh:
    """One refresh at clock ``as_of`` of the stale stocks of an index, or of
    every index if it is None. ``responses_now`` replaces the crawl log."""

    def __init__(self, spark: SparkSession, data_dir: str, index_id: int | None = INDEX_ID, as_of=AS_OF,
                 run_dir: str | None = None, responses_now: DataFrame | None = None):
        self.spark = spark
        self.responses_now = responses_now
        self.tables = Tables(spark, data_dir)
        self.index_id = index_id
        self.as_of = as_of
        self.run_dir = run_dir or new_output_dir(spark, "fundamentals-refresh")

    # A stage's output lives in ``<run_dir>/<stage>.<attempt>``; the first
    # committed attempt is the stage's result.
    def _stage(self, name: str, build) -> DataFrame:
        attempt = 0
        while True:
            path = f"{self.run_dir}/{name}.{attempt}"
            if not store.exists(self.spark, path):
                return store.write_snapshot(build(), path)
            if store.is_committed(self.spark, path):
                return self.spark.read.parquet(path)
            attempt += 1

    def stale(self) -> DataFrame:
        t = self.tables
        return refresh.stale_stocks(t.stock_master, t.page_snapshots, self.index_id, self.as_of)

    def current(self) -> DataFrame:
        """Current responses of stale stocks, selected before any page text moves."""
        def build():
            stale = self.stale().select("stock_id")
            if self.responses_now is not None:
                return self.responses_now.join(stale, "stock_id", "left_semi")
            return responses.current_responses(self.tables.fetch_responses, only=stale)
        return self._stage("current", build)

    def analyzed(self) -> DataFrame:
        return self._stage("parsed", lambda: analyzed_pages(self.current().filter("usable"), self.as_of))

    def choice(self) -> DataFrame:
        return self._stage("choice", lambda: responses.choose_basis(
            self.stale().select("stock_id"), self.current(), statements.page_verdicts(self.analyzed())
        ))

    def chosen(self) -> DataFrame:
        """Analysed pages that were chosen for their stock."""
        picked = self.choice().filter(F.col("basis").isNotNull()).select("stock_id", "basis")
        return self.analyzed().join(picked, KEYS, "left_semi")

    def page_facts(self) -> DataFrame:
        return statements.page_facts(self.chosen())

    def year_spine(self) -> DataFrame:
        return statements.year_spine(self.chosen())

    def facts(self) -> DataFrame:
        stored = facts_ops.stored_facts(self.tables.yearly_financials)
        return self._stage("facts", lambda: merge.upsert_facts(stored, self.page_facts()))

    def saved_pages(self) -> DataFrame:
        """Chosen pages that gave facts, with their HTML."""
        with_facts = self.chosen().filter(statements.yields_facts()).select(*KEYS)
        return self.current().join(with_facts, KEYS, "left_semi").select("stock_id", "html")

    def pages(self) -> DataFrame:
        return self._stage("pages", lambda: merge.upsert_pages(
            self.tables.page_snapshots, self.saved_pages(), self.as_of
        ))

    def rejected(self) -> DataFrame:
        """Stale stocks without facts from this run, with the reason."""
        def build():
            by_choice = self.choice().filter(F.col("reason").isNotNull()).select(
                F.col("stock_id"), F.col("reason")
            )
            by_label = self.chosen().filter(F.col("label_problem").isNotNull()).select(
                "stock_id", F.col("label_problem").alias("reason")
            )
            return by_choice.unionByName(by_label)
        return self._stage("rejected", build)

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Commit facts, then pages, then rejections; return the facts.

        ``stop_after`` ends the run early after the named stage, as an
        interruption would."""
        facts = self.facts()
        if stop_after == "facts":
            return facts
        self.pages()
        if stop_after == "pages":
            return facts
        self.rejected()
        return facts


def choose_statement_basis(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF) -> DataFrame:
    """Per stale stock: consolidated, standalone on fallback, or the reason for neither."""
    return FundamentalsRefresh(spark, data_dir, index_id, as_of).choice()


def basis_outcomes(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF) -> DataFrame:
    """How the stale stocks of an index fared: how many used the consolidated
    page, how many fell back to standalone, and how many were rejected, by reason."""
    choice = FundamentalsRefresh(spark, data_dir, index_id, as_of).choice()
    outcome = F.coalesce(F.col("basis"), F.col("reason"))
    return choice.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.max(F.col("basis").isNotNull()).alias("used"),
    )


def basis_fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stocks of every past refresh fared: shares that used the
    consolidated page, fell back to standalone, or were rejected, by reason.

    Each day's pages are the responses fetched that day for its listed stocks,
    judged by that day's clock."""
    t = Tables(spark, data_dir)
    asked = t.refresh_requests.select("run_day", "index_id", "stock_id").distinct()
    log = t.fetch_responses.withColumn("run_day", F.to_date("fetched_at"))
    current = store.materialize(
        responses.current_responses(log, only=asked.select("run_day", "stock_id"), per=["run_day"]), "responses-by-day"
    )
    parsed = html.parse_statement_pages(current.filter("usable"), [*KEYS, "run_day"])
    judged = statements.analyze_sections(parsed, F.year("run_day"))
    verdicts = statements.page_verdicts(judged, [*KEYS, "run_day"])
    return responses.fallback_rates(responses.choose_basis(asked, current, verdicts, ["run_day", "stock_id"]))


def year_spine(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF) -> DataFrame:
    """All years of each chosen page, TTM year included, with the sections holding each."""
    return FundamentalsRefresh(spark, data_dir, index_id, as_of).year_spine()


def page_facts(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF) -> DataFrame:
    """Aligned facts of each chosen page, zeros where a section lacks a year."""
    return FundamentalsRefresh(spark, data_dir, index_id, as_of).page_facts()


def load_fundamentals(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF) -> DataFrame:
    """Refresh stale stocks and return the next long facts store."""
    return FundamentalsRefresh(spark, data_dir, index_id, as_of).run()


def resume_fundamentals_refresh(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF,
                                run_dir: str | None = None) -> DataFrame:
    """Run or resume the refresh of (data_dir, index_id, as_of) in its fixed
    run directory: committed stages are reused, missing ones are computed."""
    job = FundamentalsRefresh(spark, data_dir, index_id, as_of,
                              run_dir or _run_dir(spark, data_dir, index_id, as_of))
    return job.run()


def upsert_pages(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF) -> DataFrame:
    """The next page store after a refresh (written after the facts)."""
    job = FundamentalsRefresh(spark, data_dir, index_id, as_of)
    job.run(stop_after="pages")
    return job.pages()


def pivot_fundamentals(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF) -> DataFrame:
    """The refreshed facts in the stored wide form, written as a new snapshot."""
    facts = FundamentalsRefresh(spark, data_dir, index_id, as_of).run()
    wide = facts_ops.pivot_fundamentals(facts)
    return store.write_snapshot(wide, new_output_dir(spark, "yearly_financials"))


def refresh_from_page_folder(spark: SparkSession, data_dir: str, page_folder: str, as_of=AS_OF) -> DataFrame:
    """Refresh the stale stocks of every index from saved HTML files, laid out
    as ``<basis>/<stock_id>.html``, and return the next long facts store."""
    pages = files.read_page_folder(spark, page_folder).withColumns({"status": F.lit(200), "usable": F.col("html") != ""})
    return FundamentalsRefresh(spark, data_dir, None, as_of, responses_now=pages).run()


def every_usable_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable responses ever fetched, one per stock, basis and fetch time."""
    usable = responses.usable_responses(Tables(spark, data_dir).fetch_responses)
    return responses.current_responses(usable, per=["fetched_at"])


def _facts_of_every_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of every page ever fetched, each judged by the clock of its own fetch."""
    keys = [*KEYS, "fetched_at"]
    parsed = html.parse_statement_pages(every_usable_fetch(spark, data_dir), keys)
    judged = statements.with_spine(statements.analyze_sections(parsed, F.year("fetched_at"))).filter("verdict = 'ok'")
    return statements.page_facts(judged, keys)


def fundamentals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each yearly figure became known and was revised, from every page
    ever fetched, each judged by the clock of its own fetch."""
    return facts_ops.fact_versions(_facts_of_every_fetch(spark, data_dir))


def point_in_time_panel(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """For every Monday, the latest yearly figures known about each stock by
    then, for backtests that must not use later knowledge. Blank cells and
    trailing-twelve-months values don't count."""
    reported = _facts_of_every_fetch(spark, data_dir).filter("NOT is_filled AND NOT is_ttm")
    return facts_ops.known_by_week(store.materialize(reported, "reported-facts"), as_of)


def load_quarterly_shareholding(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarterly shareholding history of every stock, from every page ever
    fetched. Writes ``shareholding`` and ``skipped``, the pages that added
    nothing with the reason, under ``out_dir`` and returns the first."""
    out = out_dir or new_output_dir(spark, "quarterly-shareholding")
    tables = store.materialize(shareholding.quarterly_tables(every_usable_fetch(spark, data_dir)), "quarterly-tables")
    store.write_snapshot(tables.filter("reason IS NOT NULL").select(*shareholding.PAGE, "reason"), f"{out}/skipped")
    return store.write_snapshot(shareholding.quarterly_shareholding(tables), f"{out}/shareholding")


def estimate_blank_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stored zeros would be if the figures had been reported, and the same
    for held-out figures, to judge the estimates by."""
    return estimates.estimate_blanks(fundamentals_long(spark, data_dir))


def audit_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved page: what keeps it from giving facts, or how many of its facts
    the store lacks or holds with another value, as after a crash between the
    two writes."""
    t = Tables(spark, data_dir)
    judged = store.materialize(analyzed_pages(t.page_snapshots, None, ["stock_id"]), "saved-pages").withColumn(
        "problem", F.when(F.col("verdict") != "ok", F.col("verdict")).otherwise(F.col("label_problem"))
    )
    facts = statements.page_facts(judged.filter(F.col("problem").isNull()), ["stock_id"])
    return facts_ops.audit_facts(judged, facts, t.yearly_financials)


def fundamentals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored wide facts as one row per stock, year and metric."""
    return facts_ops.fundamentals_long(Tables(spark, data_dir).yearly_financials)


# ----------------------------------------------------------------- replay

class FundamentalsReplay:
    """Re-parse recently saved pages and merge their facts, fetching nothing."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=AS_OF):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.as_of = as_of
        self.run_dir = new_output_dir(spark, "fundamentals-replay")

    def analyzed(self) -> DataFrame:
        pages = refresh.younger_pages(self.tables.page_snapshots, self.as_of).withColumn(
            "basis", F.lit("snapshot")
        )
        return store.write_snapshot(analyzed_pages(pages, self.as_of), f"{self.run_dir}/parsed")

    def run(self) -> DataFrame:
        analyzed = self.analyzed()
        ok = analyzed.filter(F.col("verdict") == "ok")
        stored = facts_ops.stored_facts(self.tables.yearly_financials)
        facts = store.write_snapshot(
            merge.upsert_facts(stored, statements.page_facts(ok)), f"{self.run_dir}/facts"
        )
        rejected = analyzed.select(
            "stock_id",
            F.when(F.col("verdict") != "ok", F.col("verdict")).otherwise(F.col("label_problem")).alias("reason"),
        ).filter(F.col("reason").isNotNull())
        store.write_snapshot(rejected, f"{self.run_dir}/rejected")
        return facts


def replay_fundamentals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rebuild facts from pages saved in the last 30 days and merge them."""
    return FundamentalsReplay(spark, data_dir, as_of).run()


# Reference SQL (DuckDB, tables as views under their names).

FUNDAMENTALS_LONG_SQL = """
SELECT stock_id, year, metric, value
FROM (UNPIVOT (SELECT DISTINCT * FROM yearly_financials)
      ON COLUMNS(* EXCLUDE (stock_id, year)) INTO NAME metric VALUE value)
"""
