"""Stock master jobs: indexes, listings, insert-if-absent, search and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import html, listing, merge, name_match, renames, responses, search
from ..session import new_output_dir
from ..sources import files, store
from ..sources.tables import Tables
from .defaults import BASE_URL, INDEX_ID, INDEX_NAME


# ---------------------------------------------------------------- indexes

def find_index(indexes: DataFrame, name: str) -> DataFrame:
    """The lowest-id index whose stored name equals the upper-cased argument."""
    return indexes.filter(F.col("name") == name.upper()).orderBy("index_id").limit(1)


def loadable_csv(indexes: DataFrame) -> DataFrame:
    """Indexes whose listing is a CSV file: linktype 'csv' and a link containing 'csv'."""
    return indexes.filter(
        (F.lower("linktype") == "csv") & F.lower("link").contains("csv")
    )


def index_lookup(spark: SparkSession, data_dir: str, name: str = "nse") -> DataFrame:
    """The one index row for an exchange name given in any case."""
    return find_index(Tables(spark, data_dir).market_indexes, name)


def csv_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexes whose listing can be loaded as a CSV file."""
    return loadable_csv(Tables(spark, data_dir).market_indexes)


# ---------------------------------------------------------------- listings

def parsed_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.parse_listing_lines(Tables(spark, data_dir).listing_lines)


def ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed listing files; write accepted records and quarantined lines.

    Returns every data line with its parsed fields and reason (NULL when
    accepted), read back from the two written tables.
    """
    parsed = store.materialize(parsed_listing(spark, data_dir), "listing-parsed")
    out = new_output_dir(spark, "listing-ingest")
    cols = ["index_id", "file_name", "line_no", "symbol", "name", "date_of_listing", "isin_number", "reason"]
    accepted = store.write_snapshot(parsed.filter(F.col("reason").isNull()).select(*cols), f"{out}/accepted")
    rejected = store.write_snapshot(parsed.filter(F.col("reason").isNotNull()).select(*cols), f"{out}/quarantine")
    return accepted.unionByName(rejected)


def listing_records(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID) -> DataFrame:
    """One conformed listing record per symbol of an index."""
    return listing.listing_records(parsed_listing(spark, data_dir), index_id)


def insert_new_stocks(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID) -> DataFrame:
    """Insert-if-absent merge of the index's listing records; written as a new snapshot."""
    t = Tables(spark, data_dir)
    records = listing.listing_records(parsed_listing(spark, data_dir), index_id)
    nxt = merge.insert_new_stocks(t.stock_master, records)
    return store.write_snapshot(nxt, new_output_dir(spark, "stock_master"))


def listing_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed listing file: lines, accepted, quarantined by reason, new symbols."""
    return listing.file_coverage(parsed_listing(spark, data_dir), Tables(spark, data_dir).stock_master)


def listing_delta(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID) -> DataFrame:
    """New, absent and changed symbols of an index's landed listing."""
    records = listing.listing_records(parsed_listing(spark, data_dir), index_id)
    return listing.listing_delta(records, Tables(spark, data_dir).stock_master, index_id)


# ---------------------------------------------------------- search & resolve

def unenriched(stocks: DataFrame, *index_ids: int) -> DataFrame:
    return stocks.filter(F.col("index_id").isin(*index_ids) & F.col("sector").isNull())


def search_terms(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID) -> DataFrame:
    """Ticker and name search terms of unenriched stocks, '-RE' suffixes removed."""
    return search.search_terms(unenriched(Tables(spark, data_dir).stock_master, index_id))


def first_search_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit count and first hit URL of each query's latest search response."""
    return search.first_search_hit(Tables(spark, data_dir).search_results)


def resolved_urls(stocks: DataFrame, search_results: DataFrame, base_url: str) -> DataFrame:
    return search.resolve_company_url(
        search.search_terms(stocks), search.first_search_hit(search_results), base_url
    )


def resolve_company_url(spark: SparkSession, data_dir: str, index_id: int = INDEX_ID,
                        base_url: str = BASE_URL) -> DataFrame:
    """The company page URL of each unenriched stock, or why there is none."""
    t = Tables(spark, data_dir)
    return resolved_urls(unenriched(t.stock_master, index_id), t.search_results, base_url)


# ---------------------------------------------------------------- profiles

def profiles_of(current: DataFrame) -> DataFrame:
    """Company profiles of the usable current responses."""
    return html.company_profiles(current.filter("usable"), ["stock_id", "basis", "url"])


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, description, links, sector and industry of every usable page."""
    current = responses.current_responses(Tables(spark, data_dir).fetch_responses)
    return profiles_of(current)


def update_stock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write consolidated profiles into the stock master by stock_id (new snapshot)."""
    t = Tables(spark, data_dir)
    prof = profiles_of(responses.current_responses(t.fetch_responses)).filter(
        (F.col("basis") == "consolidated") & F.col("error").isNull()
    )
    nxt = merge.update_stock_profile(t.stock_master, prof)
    return store.write_snapshot(nxt, new_output_dir(spark, "stock_master"))


def profiles_by_url(current: DataFrame) -> DataFrame:
    """One profile per page URL: the latest usable response at that URL."""
    latest = (
        current.filter("usable")
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "stock_id", "basis", "html")).alias("r"))
        .select("url", "r.stock_id", "r.basis", "r.html")
    )
    return html.company_profiles(latest, ["url"])


def pages_of_urls(log: DataFrame, urls: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Current responses of the stocks that were ever fetched from ``urls``
    (column url), and of ``others`` (column stock_id)."""
    wanted = log.select("stock_id", "url").join(urls.filter("url IS NOT NULL"), "url", "left_semi").select("stock_id")
    if others is not None:
        wanted = wanted.unionByName(others.select("stock_id"))
    return responses.current_responses(log, only=wanted.distinct())


def enrichment(todo: DataFrame, search_results: DataFrame, current: DataFrame, base_url: str) -> DataFrame:
    """Per unenriched stock: the resolved URL, its profile, and the reason it
    cannot be enriched ('no_page', a resolve or profile error)."""
    resolved = resolved_urls(todo, search_results, base_url)
    # Only pages at resolved URLs are read, so the HTML pass scales with the
    # stocks waiting for enrichment, not with the whole crawl.
    wanted = current.join(resolved.select("url").filter(F.col("url").isNotNull()), "url", "left_semi")
    prof = profiles_by_url(wanted)
    j = resolved.join(prof, "url", "left")
    return j.select(
        "stock_id", "url", "sector", "industry", "about",
        F.coalesce(
            F.col("reason"),
            F.when(F.col("error").isNotNull(), F.col("error")),
            F.when(F.col("url").isNotNull() & F.col("name").isNull() & F.col("error").isNull(), F.lit("no_page")),
        ).alias("reason"),
    )


def load_stocks(spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME,
                base_url: str = BASE_URL) -> DataFrame:
    """Add an exchange's new listings, then enrich its unenriched stocks.

    Nothing changes unless the named index is a loadable CSV index. Stocks
    that cannot be enriched are written to a rejection table beside the new
    stock master snapshot.
    """
    t = Tables(spark, data_dir)
    out = new_output_dir(spark, "load-stocks")
    index = find_index(t.market_indexes, index_name)
    chosen = loadable_csv(index).select("index_id").collect()
    if not chosen:
        return store.write_snapshot(t.stock_master.select(*merge.STOCK_COLUMNS), f"{out}/stock_master")
    return _insert_and_enrich(t, parsed_listing(spark, data_dir), [chosen[0]["index_id"]], base_url, out)


def load_listing_folder(spark: SparkSession, data_dir: str, listing_folder: str, base_url: str = BASE_URL) -> DataFrame:
    """Add the new listings of every exchange with a CSV listing from its
    downloaded files, laid out as ``<index_id>/<name>.csv``, then enrich the
    unenriched stocks of these exchanges. Results are written as by ``load_stocks``."""
    t = Tables(spark, data_dir)
    indexes = [row.index_id for row in loadable_csv(t.market_indexes).select("index_id").distinct().collect()]
    lines = files.read_listing_folder(spark, listing_folder)
    return _insert_and_enrich(t, listing.parse_listing_lines(lines), indexes, base_url, new_output_dir(spark, "load-stocks"))


def _insert_and_enrich(t: Tables, listed: DataFrame, indexes: list[int], base_url: str, out: str) -> DataFrame:
    parsed = store.write_snapshot(listed, f"{out}/listing")
    store.write_snapshot(parsed.filter(F.col("reason").isNotNull()), f"{out}/listing_quarantine")
    records = listing.listing_records(parsed.filter(F.col("index_id").isin(*indexes)))
    inserted = store.write_snapshot(merge.insert_new_stocks(t.stock_master, records), f"{out}/inserted")
    waiting = unenriched(inserted, *indexes)
    current = pages_of_urls(t.fetch_responses, resolved_urls(waiting, t.search_results, base_url).select("url"))
    enrich = store.write_snapshot(enrichment(waiting, t.search_results, current, base_url), f"{out}/enrichment")
    store.write_snapshot(enrich.filter(F.col("reason").isNotNull()).select("stock_id", "reason"),
                         f"{out}/not_enriched")
    profiles = enrich.filter(F.col("reason").isNull()).select("stock_id", "sector", "industry", "about")
    return store.write_snapshot(merge.update_stock_profile(inserted, profiles), f"{out}/stock_master")


# ------------------------------------------------------------ same company

def dual_listed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISINs listed on more than one exchange, with their stocks and indexes."""
    s = Tables(spark, data_dir).stock_master.filter(F.col("isin_number").isNotNull())
    return (
        s.groupBy("isin_number")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.sort_array(F.collect_list("stock_id")).alias("stock_ids"),
            F.sort_array(F.collect_set("index_id")).alias("index_ids"),
        )
        .filter(F.size("index_ids") >= 2)
    )


def match_listings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing on another exchange of stocks without an ISIN, by company name."""
    return name_match.match_by_name(Tables(spark, data_dir).stock_master)


def merge_renamed_stocks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gives each listing one id after its ticker changed; returns the next long
    facts. Under ``out_dir`` it writes ``facts``, ``stock_master``,
    ``page_snapshots`` and ``retired`` (each retired id with the one that
    replaces it)."""
    t = Tables(spark, data_dir)
    out = out_dir or new_output_dir(spark, "merge-renamed")
    renamed = store.materialize(renames.renamed_listings(t.stock_master), "renamed")
    facts = store.write_snapshot(renames.merge_facts(t.yearly_financials, renamed), f"{out}/facts")
    store.write_snapshot(renames.merge_saved_pages(t.page_snapshots, renamed), f"{out}/page_snapshots")
    store.write_snapshot(renames.merge_stocks(t.stock_master, renamed), f"{out}/stock_master")
    store.write_snapshot(renamed.filter("stock_id <> keeps_id").withColumnRenamed("keeps_id", "replaced_by"), f"{out}/retired")
    return facts


# Reference SQL (DuckDB, tables as views under their names) for the default parameters.

INDEX_LOOKUP_SQL = """
SELECT * FROM market_indexes WHERE name = upper('nse') ORDER BY index_id LIMIT 1
"""

CSV_INDEXES_SQL = """
SELECT * FROM market_indexes WHERE lower(linktype) = 'csv' AND contains(lower(link), 'csv')
"""

SEARCH_TERMS_SQL = """
SELECT stock_id,
       regexp_replace(trim(symbol), '-re[0-9]*$', '', 'i') AS ticker_term,
       regexp_replace(trim(name), '-re[0-9]*$', '', 'i') AS name_term
FROM stock_master WHERE index_id = 1 AND sector IS NULL
"""

DUAL_LISTED_COMPANIES_SQL = """
SELECT isin_number, count(*) AS n_listings,
       list_sort(list(stock_id)) AS stock_ids,
       list_sort(list(DISTINCT index_id)) AS index_ids
FROM stock_master WHERE isin_number IS NOT NULL
GROUP BY isin_number HAVING count(DISTINCT index_id) >= 2
"""
