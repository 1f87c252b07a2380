"""Quarterly shareholding from the second tab of the shareholding section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import bind, cell_is_bad, cell_is_blank, cell_value, metric_name
from .html import parse_statement_pages

QUARTERLY_TAB = [("shareholding", "quarterly-shp")]
PAGE = ["stock_id", "basis", "fetched_at"]


def quarterly_tables(pages: DataFrame) -> DataFrame:
    """The quarterly table of each page: its quarters (quarter_end, pos), rows
    (metric, cells), and the reason if it adds nothing.

    A header such as 'Mar 2026' is the last day of that month. Of two columns
    for one quarter the right one counts; other columns don't."""
    table = F.get("sections", 0)
    quarter = lambda h: F.when(h.rlike(r"^[A-Za-z]{3} [0-9]{4}$"), F.last_day(F.try_to_date(F.concat(F.lit("01 "), h), "dd MMM yyyy")))
    columns = F.transform(table["headers"], lambda h, i: F.struct(quarter(h).alias("quarter_end"), i.alias("pos")))
    named = F.transform(table["rows"], lambda r: F.struct(F.when(F.size(r) > 0, metric_name(F.get(r, 0))).alias("metric"), r.alias("cells")))
    found = parse_statement_pages(pages, PAGE, QUARTERLY_TAB).select(*PAGE, table["error"].alias("error"), columns.alias("c"), named.alias("rows"))
    last = lambda c: ~F.exists("c", lambda other: (other["pos"] > c["pos"]) & (other["quarter_end"] == c["quarter_end"]))
    found = found.withColumn("quarters", F.filter("c", lambda c: c["quarter_end"].isNotNull() & F.coalesce(last(c), F.lit(True))))
    metrics = F.transform("rows", lambda r: r["metric"])
    any_cell = lambda check: F.exists("rows", lambda r: F.exists("quarters", lambda q: check(r["cells"], q["pos"])))
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.exists(metrics, lambda m: m.isNull()), F.lit("blank_label"))
        .when(bind(metrics, lambda m: F.size(F.array_distinct(m)) < F.size(m)), F.lit("repeated_label"))
        .when(any_cell(lambda cells, pos: pos >= F.size(cells)), F.lit("short_row"))
        .when(any_cell(lambda cells, pos: F.coalesce(cell_is_bad(F.get(cells, pos)), F.lit(False))), F.lit("bad_number"))
        .when((F.size("quarters") == 0) | (F.size("rows") == 0), F.lit("no_figures"))
    )
    return found.select(*PAGE, "quarters", "rows", reason.alias("reason"))


def quarterly_shareholding(tables: DataFrame) -> DataFrame:
    """(stock_id, quarter_end, metric, value, is_filled): each figure from the
    page fetched last that has it; of pages fetched at once the consolidated one counts."""
    rows = tables.filter(F.col("reason").isNull()).select(*PAGE, "quarters", F.inline("rows"))
    cells = rows.select(*PAGE, "metric", "cells", F.inline("quarters")).withColumn("raw", F.get("cells", F.col("pos")))
    latest = F.max(F.struct("fetched_at", F.col("basis") == "consolidated", cell_value("raw").alias("value"), cell_is_blank("raw").alias("is_filled")))
    return cells.groupBy("stock_id", "quarter_end", "metric").agg(latest.alias("r")).select("stock_id", "quarter_end", "metric", "r.value", "r.is_filled")
