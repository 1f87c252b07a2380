"""The crawl log: current responses, usable responses and basis choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize
from .prefilter import likely_members

BASES = ("consolidated", "standalone")

RESPONSE_COLUMNS = ["stock_id", "basis", "url", "status", "html", "fetched_at", "landed_at"]


def is_usable(status="status", html="html"):
    return (F.col(status) == 200) & F.col(html).isNotNull() & (F.col(html) != "")


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses that can be parsed: status 200 and a non-empty body."""
    return responses.filter(is_usable())


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses with a basis other than consolidated or standalone."""
    return responses.filter(~F.col("basis").isin(*BASES) | F.col("basis").isNull())


def current_responses(responses: DataFrame, only: DataFrame | None = None, per: Sequence[str] = ()) -> DataFrame:
    """One row per (stock_id, basis): the current response plus ``usable``.
    With ``per``, each value of those columns has a current response of its own.

    The winner has the latest fetched_at, then the latest landed_at, then
    status 200, then the longer html; the rest only makes ties deterministic.
    So the result depends only on fetched_at order, not on landing order.

    The latest times come first, from narrow columns. They decide in each task
    which responses can still win, and only those page texts are moved. With
    ``only``, keys that it lacks are dropped before that. Maxima are combined
    map-side, so a stock that dominates the log never lands whole in one task.
    """
    log = responses.filter(F.col("basis").isin(*BASES))
    keys = ["stock_id", "basis", *per]
    latest = log.groupBy(*keys).agg(F.max(F.struct("fetched_at", "landed_at")).alias("t"))
    if only is not None:
        latest = latest.join(only, only.columns, "left_semi")
    times = [name for name in ("fetched_at", "landed_at") if name not in keys]
    latest = materialize(latest.select(*keys, *(f"t.{name}" for name in times)), "latest-responses")
    near = likely_members(log, latest, [*keys, *times])
    rank = F.struct(
        "fetched_at", "landed_at", (F.col("status") == 200).alias("is_200"),
        F.coalesce(F.length("html"), F.lit(-1)).alias("html_len"), "html", "url", "status",
    )
    best = near.groupBy(*keys).agg(F.max(rank).alias("r"))
    if only is not None:
        best = best.join(latest.select(*keys), keys, "left_semi")
    columns = [*RESPONSE_COLUMNS, *(name for name in per if name not in RESPONSE_COLUMNS)]
    return best.select(*(name if name in keys else f"r.{name}" for name in columns)).withColumn("usable", is_usable())


def choose_basis(stale: DataFrame, current: DataFrame, verdicts: DataFrame, keys: Sequence[str] = ("stock_id",)) -> DataFrame:
    """Per row of ``stale``: the basis whose page is used, or the reason for none.

    Consolidated is used when its verdict is 'ok'. Only a 'doubtful'
    consolidated page falls back to an 'ok' standalone page; a consolidated
    response that is missing, not 200, empty or broken is the reason itself.
    Responses and verdicts belong to the row with the same ``keys``.
    """
    keys = list(keys)
    judged = current.join(verdicts, [*keys, "basis"], "left").select(
        *keys, "basis",
        F.struct("status", "usable", "verdict").alias("v"),
    )
    per_stock = judged.groupBy(*keys).agg(
        F.max(F.when(F.col("basis") == "consolidated", F.col("v"))).alias("c"),
        F.max(F.when(F.col("basis") == "standalone", F.col("v"))).alias("s"),
    )
    j = stale.join(per_stock, keys, "left")
    c, s = F.col("c"), F.col("s")
    standalone_ok = s.isNotNull() & (s["status"] == 200) & s["usable"] & (s["verdict"] == "ok")
    basis = (
        F.when(c.isNull() | (c["status"] != 200) | ~c["usable"], F.lit(None))
        .when(c["verdict"] == "ok", F.lit("consolidated"))
        .when((c["verdict"] == "doubtful") & standalone_ok, F.lit("standalone"))
    )
    reason = (
        F.when(c.isNull(), F.lit("no_response"))
        .when(c["status"] != 200, F.lit("not_200"))
        .when(~c["usable"], F.lit("empty_page"))
        .when(c["verdict"] == "ok", F.lit(None))
        .when(c["verdict"] == "doubtful", F.when(standalone_ok, F.lit(None)).otherwise(F.lit("still_doubtful")))
        .otherwise(c["verdict"])
    )
    return j.select(*stale.columns, basis.cast("string").alias("basis"), reason.cast("string").alias("reason"))


def fallback_rates(choices: DataFrame) -> DataFrame:
    """Per refresh (run_day, index_id) and outcome (the basis used, or the
    reason for none): its stocks, all stocks of the refresh, and their ratio."""
    counts = choices.groupBy("run_day", "index_id", F.coalesce("basis", "reason").alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_stocks")
    )
    requested = F.sum("n_stocks").over(Window.partitionBy("run_day", "index_id"))
    return counts.withColumn("n_requested", requested).withColumn("rate", F.col("n_stocks") / F.col("n_requested"))
