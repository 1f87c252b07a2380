"""Yearly facts in long and wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import parse_as_of
from ..sources.tables import METRIC_COLUMNS


def fundamentals_long(wide: DataFrame, metrics: list[str] = METRIC_COLUMNS) -> DataFrame:
    """One row per non-NULL metric cell: stock_id, year, metric, value.

    ``unpivot`` is a narrow expand: each wide row becomes up to 38 long rows
    in the same task, with no shuffle.
    """
    return (
        wide.unpivot(["stock_id", "year"], metrics, "metric", "value")
        .filter(F.col("value").isNotNull())
    )


def stored_facts(wide: DataFrame) -> DataFrame:
    """Long facts of the store, with NULL flags (their origin is unknown)."""
    return fundamentals_long(wide).select(
        "stock_id", "year", "metric", "value",
        F.lit(None).cast("boolean").alias("is_filled"),
        F.lit(None).cast("boolean").alias("is_ttm"),
    )


def pivot_fundamentals(facts: DataFrame, metrics: list[str] = METRIC_COLUMNS) -> DataFrame:
    """One row per (stock_id, year), one column per known metric.

    The pivot values are given, so Spark skips the job that would find them;
    metrics outside the list get no column (they stay in the long table),
    but their (stock_id, year) still has a row.
    """
    wide = (
        facts.groupBy("stock_id", "year")
        .pivot("metric", metrics)
        .agg(F.first("value"))
    )
    return wide.select("stock_id", "year", *[F.col(m).cast("double").alias(m) for m in metrics])


def audit_facts(pages: DataFrame, facts: DataFrame, wide: DataFrame) -> DataFrame:
    """Per page (stock_id, problem): how many of its facts there are, how many
    the store lacks, and how many it holds with another value."""
    stored = fundamentals_long(wide).withColumnRenamed("value", "_stored")
    compared = facts.select("stock_id", "year", "metric", "value").join(stored, ["stock_id", "year", "metric"], "left")
    counts = compared.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_if(F.col("_stored").isNull()).alias("n_missing"),
        F.count_if(F.col("_stored") != F.col("value")).alias("n_different"),
    )
    return pages.select("stock_id", "problem").join(counts, "stock_id", "left").fillna(0, ["n_facts", "n_missing", "n_different"])


def fact_versions(facts: DataFrame) -> DataFrame:
    """When each value of (stock_id, basis, year, metric) was known: one row
    for the first value and for every value unlike the one before, from its
    fetched_at until the next one's."""
    key = ["stock_id", "basis", "year", "metric"]
    in_time = Window.partitionBy(*key).orderBy("fetched_at")
    starts = facts.select(
        *key, "value", F.col("fetched_at").alias("known_from"),
        (F.lag(F.lit(True)).over(in_time).isNull() | ~F.lag("value").over(in_time).eqNullSafe(F.col("value"))).alias("_starts"),
    ).filter("_starts")
    known_to = F.lead("known_from").over(Window.partitionBy(*key).orderBy("known_from"))
    return starts.select(*key, "value", "known_from", known_to.alias("known_to"))


def company_facts(wide: DataFrame, clusters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One value per company, year and metric: that of the listing whose page
    was saved last, ties going to the lowest stock_id.

    Listings without a cluster are companies of their own. The narrow wide
    rows are joined first and unpivoted after that; the best listing is a max
    over a sort key, combined map-side."""
    saved = snapshots.groupBy("stock_id").agg(F.max("modifiedon").alias("_saved"))
    listings = wide.join(clusters.select("stock_id", "cluster_id"), "stock_id", "left").join(saved, "stock_id", "left")
    owner = [F.coalesce("cluster_id", "stock_id").alias("company_id"), "stock_id", "year", "_saved"]
    long = listings.select(*owner, *METRIC_COLUMNS).unpivot(
        ["company_id", "stock_id", "year", "_saved"], METRIC_COLUMNS, "metric", "value"
    ).filter(F.col("value").isNotNull())
    # A null date sorts below any date.
    best = F.max(F.struct("_saved", (-F.col("stock_id")).alias("_first"), "value"))
    return long.groupBy("company_id", "year", "metric").agg(
        best.alias("b"), F.count(F.lit(1)).alias("n_listings"), (F.min("value") == F.max("value")).alias("listings_agree")
    ).select("company_id", "year", "metric", "b.value", (-F.col("b._first")).alias("source_stock_id"), "n_listings", "listings_agree")


def known_by_week(facts: DataFrame, as_of) -> DataFrame:
    """The latest figures known about each stock on every Monday up to ``as_of``.

    ``facts`` has (stock_id, basis, year, metric, value, fetched_at). A figure is
    known from the Monday after its fetch. A stock's consolidated figures count
    from the first Monday that has any, its standalone ones until then. Fetches
    are reduced to one row per Monday first, so later steps don't grow with
    the number of fetches."""
    monday = F.next_day(F.to_date("fetched_at"), "Mon")
    key = ["stock_id", "basis", "metric"]
    newest = F.max(F.struct("year", "fetched_at", "value"))
    weekly = facts.withColumn("start", monday).filter(F.col("start") <= F.lit(parse_as_of(as_of).date()))
    weekly = weekly.groupBy(*key, "start").agg(newest.alias("r"))
    in_time = Window.partitionBy(*key).orderBy("start")
    spans = weekly.select(
        *key, "start", F.max("r").over(in_time).alias("r"),
        F.coalesce(F.date_sub(F.lead("start").over(in_time), 7), F.lit(parse_as_of(as_of).date())).alias("end"),
    )
    switched = weekly.filter("basis = 'consolidated'").groupBy("stock_id").agg(F.min("start").alias("_switch"))
    last = F.when(F.col("basis") == "standalone", F.least("end", F.date_sub("_switch", 7))).otherwise(F.col("end"))
    shown = spans.join(switched, "stock_id", "left").withColumn("end", last).filter("start <= end")
    return shown.select(
        F.explode(F.sequence("start", "end", F.expr("INTERVAL 7 DAYS"))).alias("panel_date"), "stock_id", "metric", "basis",
        "r.year", "r.value", F.col("r.fetched_at").alias("known_from"),
    )
