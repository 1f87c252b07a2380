"""Company search: search terms, first hits and the resolved company URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import search_hits, strip_rights_suffix, trim_space


def search_terms(unenriched: DataFrame) -> DataFrame:
    """Ticker and name search terms with rights-entitlement suffixes removed."""
    return unenriched.select(
        "stock_id",
        strip_rights_suffix("symbol").alias("ticker_term"),
        strip_rights_suffix("name").alias("name_term"),
    )


def first_search_hit(search_results: DataFrame) -> DataFrame:
    """Per query: hit count and first hit URL of its latest response.

    The latest response per query is a max over (fetched_at, body length,
    body), combined map-side, so a query searched very often stays cheap.
    """
    latest = search_results.groupBy("query").agg(
        F.max(F.struct("fetched_at", F.length("body").alias("n"), "body")).alias("r")
    )
    hits = search_hits(F.col("r.body"))
    return latest.select(
        "query",
        F.size(hits).alias("_n"),
        F.get(hits, 0)["url"].alias("first_url"),
        hits.isNull().alias("_bad"),
    ).select(
        "query",
        F.when(~F.col("_bad"), F.col("_n")).cast("int").alias("n_hits"),
        "first_url",
    )


def resolve_company_url(terms: DataFrame, hits: DataFrame, base_url: str) -> DataFrame:
    """The company page URL per stock: the ticker's first hit, else the name's
    when the ticker search found nothing.

    Reasons: 'no_search' (ticker never searched), 'bad_response' (ticker body
    malformed; no fallback), 'not_found' (no usable name hit after an empty
    ticker result) and 'no_url' (the chosen first hit has no url).
    """
    h = hits.select(trim_space("query").alias("q"), "n_hits", "first_url")
    # Queries that differ only in surrounding white space collapse to one
    # trimmed term; keep the one with most hits so the join stays one-to-one.
    h = h.groupBy("q").agg(F.max(F.struct("n_hits", "first_url")).alias("h")).select(
        "q", "h.n_hits", "h.first_url"
    )
    tick = h.select(F.col("q").alias("_tq"), F.col("n_hits").alias("t_n"), F.col("first_url").alias("t_url"))
    name = h.select(F.col("q").alias("_nq"), F.col("n_hits").alias("n_n"), F.col("first_url").alias("n_url"))
    j = (
        terms.withColumn("_t", trim_space("ticker_term"))
        .withColumn("_nm", trim_space("name_term"))
        .join(tick, F.col("_t") == F.col("_tq"), "left")
        .join(name, F.col("_nm") == F.col("_nq"), "left")
    )
    ticker_found = F.col("_tq").isNotNull()
    via = (
        F.when(~ticker_found, F.lit(None))
        .when(F.col("t_n").isNull(), F.lit(None))
        .when(F.col("t_n") > 0, F.lit("ticker"))
        .when(F.col("n_n") > 0, F.lit("name"))
    )
    picked = F.when(via == "ticker", F.col("t_url")).when(via == "name", F.col("n_url"))
    reason = (
        F.when(~ticker_found, F.lit("no_search"))
        .when(F.col("t_n").isNull(), F.lit("bad_response"))
        .when(via.isNull(), F.lit("not_found"))
        .when(picked.isNull(), F.lit("no_url"))
    )
    return j.select(
        "stock_id",
        F.when(reason.isNull(), F.concat(F.lit(base_url.rstrip("/")), picked)).alias("url"),
        F.when(reason.isNull(), via).alias("via"),
        reason.alias("reason"),
    )
