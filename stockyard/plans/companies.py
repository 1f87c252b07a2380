"""Company-level jobs: identity clusters, twin-listing sectors, near-duplicate
descriptions, peer groups, the sector classifier and the rejection report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classify, comparables, facts, identity, listing, responses, search, similarity
from ..operators.refresh import stale_stocks
from ..sources import store
from ..sources.tables import Tables
from . import stocks as stock_jobs
from .defaults import AS_OF, BASE_URL, INDEX_ID
from .fundamentals import FundamentalsRefresh

IDENTITY_INDEXES = (1, 2)


def identity_clusters(t: Tables, base_url: str = BASE_URL) -> DataFrame:
    """Connected components of stocks linked by a shared ISIN or a shared
    resolved company URL (URLs resolved for every stock of indexes 1 and 2)."""
    master = t.stock_master
    listed = master.filter(F.col("index_id").isin(*IDENTITY_INDEXES))
    urls = search.resolve_company_url(
        search.search_terms(listed), search.first_search_hit(t.search_results), base_url
    ).filter(F.col("url").isNotNull())
    memberships = (
        master.filter(F.col("isin_number").isNotNull())
        .select("stock_id", F.concat(F.lit("isin:"), "isin_number").alias("key"))
        .unionByName(urls.select("stock_id", F.concat(F.lit("url:"), "url").alias("key")))
    )
    return identity.company_clusters(master.select("stock_id"), memberships)


def company_identity_clusters(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    """Each stock's company cluster (smallest stock id) and the cluster's size."""
    return identity_clusters(Tables(spark, data_dir), base_url)


def sector_from_twin_listing(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    """A sector for unenriched stocks, taken from another listing of the same company."""
    t = Tables(spark, data_dir)
    return identity.twin_sector_proposals(t.stock_master, identity_clusters(t, base_url))


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stocks whose descriptions are nearly the same text."""
    docs = Tables(spark, data_dir).stock_master.filter(F.col("about").isNotNull()).select("stock_id", "about")
    return similarity.near_duplicates(docs)


def description_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stocks that carry the same description: copied boilerplate, or
    listings of one company if they share an ISIN."""
    return similarity.copy_groups(Tables(spark, data_dir).stock_master)


def comparable_companies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The companies whose descriptions are most like each company's own, as a
    peer group for comparing figures."""
    return comparables.comparable_companies(Tables(spark, data_dir).stock_master, k)


def company_fundamentals(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    """One set of yearly facts per company, so that a company listed on several
    exchanges counts once."""
    t = Tables(spark, data_dir)
    return facts.company_facts(t.yearly_financials, identity_clusters(t, base_url), t.page_snapshots)


def sector_classifier(spark: SparkSession, data_dir: str, holdout_modulus: int = 5) -> DataFrame:
    """Predicted sector of unenriched stocks from their page description, plus
    predictions for held-out labelled stocks (stock_id divisible by 5)."""
    t = Tables(spark, data_dir)
    labelled = t.stock_master.filter(
        F.col("sector").isNotNull() & (F.col("sector") != "") & F.col("about").isNotNull()
    ).select("stock_id", "about", "sector")
    held = F.col("stock_id") % holdout_modulus == 0
    model = classify.sector_model(labelled.filter(~held))
    waiting = t.stock_master.filter(F.col("sector").isNull()).select("stock_id")
    pages = responses.current_responses(
        t.fetch_responses.filter(F.col("basis") == "consolidated").join(waiting, "stock_id", "left_semi")
    )
    todo = stock_jobs.profiles_of(pages).filter(F.col("error").isNull()).select("stock_id", "about")
    rows = todo.withColumn("held_out", F.lit(False)).unionByName(
        labelled.filter(held).select("stock_id", "about").withColumn("held_out", F.lit(True))
    )
    return classify.predict_sectors(model, rows)


def rejected_records(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID, as_of=AS_OF,
                     base_url: str = BASE_URL) -> DataFrame:
    """Every item the loaders skipped, by stage ('listing', 'enrich',
    'statements'), with the reason; one row per stage and item."""
    t = Tables(spark, data_dir)
    parsed = listing.parse_listing_lines(t.listing_lines)
    bad_lines = parsed.filter(F.col("reason").isNotNull()).select(
        F.lit("listing").alias("stage"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("item"),
        "reason",
    )
    waiting = stock_jobs.unenriched(t.stock_master, index_id)
    urls = stock_jobs.resolved_urls(waiting, t.search_results, base_url).select("url")
    stale = stale_stocks(t.stock_master, t.page_snapshots, index_id, as_of)
    current = store.materialize(stock_jobs.pages_of_urls(t.fetch_responses, urls, stale), "current_responses")
    enrich = stock_jobs.enrichment(waiting, t.search_results, current, base_url)
    not_enriched = enrich.filter(F.col("reason").isNotNull()).select(
        F.lit("enrich").alias("stage"), F.col("stock_id").cast("string").alias("item"), "reason"
    )
    refresh = FundamentalsRefresh(spark, data_dir, index_id, as_of, responses_now=current)
    statements = refresh.rejected().select(
        F.lit("statements").alias("stage"), F.col("stock_id").cast("string").alias("item"), "reason"
    )
    allrows = bad_lines.unionByName(not_enriched).unionByName(statements)
    return allrows.groupBy("stage", "item").agg(F.min("reason").alias("reason"))
