"""Exchange listings: landed CSV lines to typed, conformed listing records.

Listing files land as one row per physical line. Parsing stays in native
Spark: a quote-aware ``split`` turns a line into fields, each file's header
gives the field positions, and ``try_to_date`` types the listing date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_space

# A comma that is followed by an even number of double quotes up to the end
# of the line lies outside any quoted field.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Listing columns a file's header must name (after normalisation), with the
# column they become.
REQUIRED_COLUMNS = {
    "symbol": "symbol",
    "name_of_company": "name",
    "date_of_listing": "date_of_listing",
    "isin_number": "isin_number",
}

LISTING_DATE_FORMAT = "dd-MMM-yyyy"


def _unquote(field: Column) -> Column:
    f = trim_space(field)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
    return trim_space(F.when(quoted, inner).otherwise(f))


def csv_fields(line) -> Column:
    """Fields of one CSV line: comma-separated, double-quoted fields with
    doubled quotes inside, each trimmed; a trailing carriage return is dropped."""
    text = F.regexp_replace(line, "\r$", "")
    return F.transform(F.split(text, _FIELD_SEPARATOR), _unquote)


def normalize_header(name: Column) -> Column:
    """Trimmed, lower-cased, each space turned into '_'."""
    return F.replace(F.lower(trim_space(name)), F.lit(" "), F.lit("_"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with repeated copies of one (file_name, line_no) dropped."""
    return lines.dropDuplicates(["file_name", "line_no"])


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank data line: the parsed fields and a reason.

    reason is NULL for an accepted line, else 'missing_column' (the header
    lacks a required column), 'bad_shape' (field count differs from the
    header's), 'empty_symbol' or 'bad_date'.
    """
    lines = distinct_lines(lines)
    headers = lines.groupBy("file_name").agg(
        F.min(F.struct("line_no", "line")).alias("h")
    ).select(
        "file_name",
        F.col("h.line_no").alias("_header_no"),
        F.transform(csv_fields(F.col("h.line")), normalize_header).alias("_header"),
    )
    data = lines.join(headers, "file_name").filter(
        (F.col("line_no") > F.col("_header_no"))
        & (trim_space(F.regexp_replace("line", "\r$", "")) != "")
    )
    data = data.withColumn("_fields", csv_fields(F.col("line")))
    pos = {
        out: F.array_position("_header", header) for header, out in REQUIRED_COLUMNS.items()
    }
    missing = F.lit(False)
    for p in pos.values():
        missing = missing | (p == 0)
    field = {out: F.when(p > 0, F.get("_fields", (p - 1).cast("int"))) for out, p in pos.items()}
    date_text = field["date_of_listing"]
    date = F.when(date_text != "", F.try_to_date(date_text, LISTING_DATE_FORMAT))
    reason = (
        F.when(missing, F.lit("missing_column"))
        .when(F.size("_fields") != F.size("_header"), F.lit("bad_shape"))
        .when(F.coalesce(field["symbol"], F.lit("")) == "", F.lit("empty_symbol"))
        .when((F.coalesce(date_text, F.lit("")) != "") & date.isNull(), F.lit("bad_date"))
    )
    return data.select(
        "index_id", "file_name", "line_no",
        field["symbol"].alias("symbol"),
        field["name"].alias("name"),
        date.alias("date_of_listing"),
        field["isin_number"].alias("isin_number"),
        reason.alias("reason"),
        "landed_at",
    )


def listing_records(parsed: DataFrame, index_id: int | None = None) -> DataFrame:
    """One record per (index_id, symbol): the accepted line that landed
    first, ordered by landed_at, file_name, line_no.

    The first record is a min over a sort key, combined map-side, so a symbol
    repeated across many files never gathers in one task.
    """
    ok = parsed.filter(F.col("reason").isNull())
    if index_id is not None:
        ok = ok.filter(F.col("index_id") == index_id)
    first = ok.groupBy("index_id", "symbol").agg(
        F.min(F.struct("landed_at", "file_name", "line_no", "name", "date_of_listing", "isin_number")).alias("r")
    )
    return first.select(
        "index_id", "symbol", "r.name", "r.date_of_listing", "r.isin_number", "r.file_name", "r.line_no",
    )


def listing_delta(records: DataFrame, stocks: DataFrame, index_id: int) -> DataFrame:
    """New, absent and changed symbols of an index versus the stock master."""
    lst = records.filter(F.col("index_id") == index_id).select(
        "symbol", F.col("name").alias("listing_name"), F.col("isin_number").alias("l_isin")
    )
    # A master row without a symbol cannot be compared with any listing line;
    # of rows that share a symbol the oldest stock counts.
    known = stocks.filter((F.col("index_id") == index_id) & F.col("symbol").isNotNull())
    mst = known.groupBy(F.col("symbol").alias("m_symbol")).agg(F.min(F.struct("stock_id", "name", "isin_number")).alias("m")).select(
        "m_symbol", F.col("m.name").alias("master_name"), F.col("m.isin_number").alias("m_isin")
    )
    j = lst.join(mst, lst["symbol"] == mst["m_symbol"], "full_outer")
    in_l, in_m = F.col("symbol").isNotNull(), F.col("m_symbol").isNotNull()
    differs = ~F.col("listing_name").eqNullSafe(F.col("master_name")) | ~F.col("l_isin").eqNullSafe(F.col("m_isin"))
    change = (
        F.when(in_l & ~in_m, F.lit("new"))
        .when(~in_l & in_m, F.lit("absent"))
        .when(differs, F.lit("changed"))
    )
    return j.select(
        F.lit(index_id).cast("int").alias("index_id"),
        F.coalesce("symbol", "m_symbol").alias("symbol"),
        change.alias("change"),
        "listing_name", "master_name",
    ).filter(F.col("change").isNotNull())


def file_coverage(parsed: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per landed listing file: data lines, accepted lines, quarantined lines
    by reason, and accepted symbols not yet in the stock master."""
    known = stocks.select("index_id", "symbol", F.lit(True).alias("_known"))
    j = parsed.join(known, ["index_id", "symbol"], "left")
    ok = F.col("reason").isNull()

    def n(c):
        return F.count(F.when(c, 1)).cast("bigint")

    return j.groupBy("index_id", "file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        n(ok).alias("n_accepted"),
        n(F.col("reason") == "missing_column").alias("n_missing_column"),
        n(F.col("reason") == "bad_shape").alias("n_bad_shape"),
        n(F.col("reason") == "empty_symbol").alias("n_empty_symbol"),
        n(F.col("reason") == "bad_date").alias("n_bad_date"),
        F.count_distinct(F.when(ok & F.col("_known").isNull(), F.col("symbol"))).cast("bigint").alias("n_new_symbols"),
    )
