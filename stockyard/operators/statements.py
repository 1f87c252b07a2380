"""Financial statements of parsed company pages, as native Spark expressions.

A parsed page is one row with ``sections``: five structs holding the header
texts and cell texts of a statement table (see ``operators.html``). All the
per-page logic -- period years, the trailing-twelve-months year, which
columns are kept, freshness doubt, number cleaning, the page verdict, the
year spine and the aligned facts -- is computed inside that row with
higher-order functions. No step here shuffles; the long tables are
``explode``s of the analysed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import parse_as_of
from ..functions.text import bind, cell_is_bad, cell_is_blank, cell_value, metric_name, period_year

# The section whose doubt never rejects a page.
UNDOUBTED_SECTION = "shareholding"

PAGE_KEYS = ["stock_id", "basis"]


def _stage(df: DataFrame, fn) -> DataFrame:
    return df.withColumn("sections", F.transform("sections", fn))


def analyze_periods(parsed: DataFrame, as_of) -> DataFrame:
    """Add to each section what its headers tell: years_raw, is_ttm, years, kept,
    kept_cols, n_years and doubtful.

    * ``years_raw``: year of each header (last token all digits), else NULL.
    * ``years``: the same, with a 'TTM' header set to the largest other year + 1.
    * ``kept``: a year that no header further right repeats.
    * ``doubtful``: neither the run year nor the year before is among the
      non-TTM years, or there are fewer than two of them.

    ``as_of`` is the run's clock, or a column with the run year of each page.
    None judges pages whatever their age: no section is doubtful.
    """
    if as_of is None or isinstance(as_of, Column):
        year = as_of
    else:
        year = F.lit(parse_as_of(as_of).year)
    df = _stage(parsed, lambda s: s.withField(
        "years_raw", F.transform(s["headers"], lambda h: period_year(h))
    ).withField(
        "is_ttm", F.transform(s["headers"], lambda h: h == F.lit("TTM"))
    ))
    df = _stage(df, lambda s: s.withField(
        "years", F.transform(
            s["headers"],
            lambda h, i: F.when(h == F.lit("TTM"), F.array_max(s["years_raw"]) + 1).otherwise(F.get(s["years_raw"], i)),
        )
    ))
    df = _stage(df, lambda s: s.withField(
        "kept", F.transform(
            s["years"],
            lambda y, i: y.isNotNull() & (F.size(F.filter(s["years"], lambda z, j: (j > i) & (z == y))) == 0),
        )
    ).withField(
        "n_years", F.size(F.filter(s["years_raw"], lambda y: y.isNotNull()))
    ))
    df = _stage(df, lambda s: s.withField(
        "kept_cols", F.filter(
            F.transform(s["years"], lambda y, i: F.struct(
                y.alias("year"),
                F.get(s["is_ttm"], i).alias("is_ttm"),
                i.alias("pos"),
                F.get(s["kept"], i).alias("kept"),
            )),
            lambda c: c["kept"],
        )
    ).withField(
        "doubtful",
        F.lit(False) if year is None else
        ~F.exists(s["years_raw"], lambda y: F.coalesce((y == year) | (y == year - 1), F.lit(False)))
        | (s["n_years"] < 2),
    ))
    return df


def analyze_sections(parsed: DataFrame, as_of) -> DataFrame:
    """Add to each section what ``analyze_periods`` finds, then bad_number,
    short_row and status from its cells; add the page verdict.

    ``status`` is the structural error, else 'bad_number', 'short_row',
    'doubtful' (never for shareholding) or 'ok'.
    """
    df = _stage(analyze_periods(parsed, as_of), lambda s: s.withField(
        "bad_number", F.exists(s["rows"], lambda r: F.exists(
            s["kept_cols"], lambda k: F.coalesce(cell_is_bad(F.get(r, k["pos"])), F.lit(False))
        ))
    ).withField(
        "short_row", F.exists(s["rows"], lambda r: F.exists(s["kept_cols"], lambda k: k["pos"] >= F.size(r)))
    ))
    df = _stage(df, lambda s: s.withField(
        "status",
        F.when(s["error"].isNotNull(), s["error"])
        .when(s["bad_number"], F.lit("bad_number"))
        .when(s["short_row"], F.lit("short_row"))
        .when(s["doubtful"] & (s["section"] != F.lit(UNDOUBTED_SECTION)), F.lit("doubtful"))
        .otherwise(F.lit("ok")),
    ))
    failing = F.get(F.filter("sections", lambda s: s["status"] != F.lit("ok")), 0)
    return df.withColumn("verdict", F.coalesce(failing["status"], F.lit("ok"))).withColumn(
        "failing_section", failing["section"]
    )


def _sections_long(analyzed: DataFrame, keys: list[str]) -> DataFrame:
    return analyzed.select(*keys, F.explode("sections").alias("s"))


def statement_sections(analyzed: DataFrame, keys: list[str] = PAGE_KEYS) -> DataFrame:
    return _sections_long(analyzed, keys).select(
        *keys,
        F.col("s.section").alias("section"),
        F.col("s.section_ord").alias("section_ord"),
        F.col("s.headers").alias("headers"),
        F.col("s.rows").alias("rows"),
        F.col("s.error").alias("error"),
    )


def period_headers(analyzed: DataFrame, keys: list[str] = PAGE_KEYS) -> DataFrame:
    s = _sections_long(analyzed, keys).filter(F.col("s.error").isNull())
    cols = F.transform(F.col("s.headers"), lambda h, i: F.struct(
        i.alias("position"),
        h.alias("header"),
        F.get(F.col("s.years"), i).alias("year"),
        F.get(F.col("s.is_ttm"), i).alias("is_ttm"),
        F.get(F.col("s.kept"), i).alias("kept"),
    ))
    return s.select(*keys, F.col("s.section").alias("section"), F.inline(cols))


def section_doubt(analyzed: DataFrame, keys: list[str] = PAGE_KEYS) -> DataFrame:
    return _sections_long(analyzed, keys).filter(F.col("s.error").isNull()).select(
        *keys,
        F.col("s.section").alias("section"),
        F.col("s.n_years").alias("n_years"),
        F.col("s.doubtful").alias("doubtful"),
    )


def _rows_long(analyzed: DataFrame, keys: list[str]) -> DataFrame:
    s = _sections_long(analyzed, keys).filter(F.col("s.error").isNull())
    return s.select(*keys, "s", F.posexplode("s.rows").alias("row_no", "cells"))


def clean_cells(analyzed: DataFrame, keys: list[str] = PAGE_KEYS) -> DataFrame:
    r = _rows_long(analyzed, keys)
    cells = F.filter(
        F.transform("cells", lambda c, i: F.struct(i.alias("position"), c.alias("raw"))),
        lambda x: x["position"] >= 1,
    )
    return r.select(*keys, F.col("s.section").alias("section"), "row_no", F.inline(cells)).select(
        *keys, "section", "row_no", "position", "raw",
        cell_value("raw").alias("value"),
        F.coalesce(cell_is_bad("raw"), F.lit(False)).alias("bad"),
    )


def _row_metric(cells: Column) -> Column:
    return F.when(F.size(cells) > 0, metric_name(F.get(cells, 0)))


def metric_names(analyzed: DataFrame, keys: list[str] = PAGE_KEYS) -> DataFrame:
    r = _rows_long(analyzed, keys)
    return r.select(
        *keys, F.col("s.section").alias("section"), "row_no",
        F.get("cells", 0).alias("label"),
        _row_metric(F.col("cells")).alias("metric"),
    )


def cells_by_period(analyzed: DataFrame, keys: list[str] = PAGE_KEYS) -> DataFrame:
    """Each row's value at each kept year; sections with a short row or a bad
    kept cell give nothing."""
    r = _rows_long(analyzed, keys).filter(~F.col("s.bad_number") & ~F.col("s.short_row"))
    per_year = F.transform("s.kept_cols", lambda k: F.struct(
        k["year"].alias("year"),
        cell_value(F.get(F.col("cells"), k["pos"])).alias("value"),
        k["is_ttm"].alias("is_ttm"),
        cell_is_blank(F.get(F.col("cells"), k["pos"])).alias("is_filled"),
    ))
    return r.select(
        *keys, F.col("s.section").alias("section"), "row_no",
        _row_metric(F.col("cells")).alias("metric"),
        F.inline(per_year),
    )


def page_verdicts(analyzed: DataFrame, keys: list[str] = PAGE_KEYS) -> DataFrame:
    return analyzed.select(*keys, "verdict", "failing_section")


def with_spine(analyzed: DataFrame) -> DataFrame:
    """Add ``spine``: the sorted distinct kept years over all five sections,
    and the page's label problem, if any ('blank_label' or 'repeated_label')."""
    metrics = F.flatten(F.transform(
        "sections", lambda s: F.transform(F.coalesce(s["rows"], F.array()), lambda r: _row_metric(r))
    ))
    spine = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "sections", lambda s: F.transform(F.coalesce(s["kept_cols"], F.array()), lambda k: k["year"])
    ))))
    label_problem = bind(metrics, lambda m: (
        F.when(F.exists(m, lambda x: x.isNull()), F.lit("blank_label"))
        .when(F.size(F.array_distinct(m)) < F.size(m), F.lit("repeated_label"))
    ))
    return analyzed.withColumn("spine", spine).withColumn("label_problem", label_problem)


def yields_facts() -> Column:
    """True for an analysed page whose aligned facts are not empty: no label
    problem, at least one kept year and at least one row."""
    return (
        F.col("label_problem").isNull()
        & (F.size("spine") > 0)
        & F.exists("sections", lambda s: F.size(F.coalesce(s["rows"], F.array())) > 0)
    )


def year_spine(spined: DataFrame, keys: list[str] = ["stock_id"]) -> DataFrame:
    """One row per page and spine year with the number of sections holding it."""
    return spined.select(*keys, "sections", F.explode("spine").alias("year")).select(
        *keys, "year",
        F.size(F.filter("sections", lambda s: F.exists(
            F.coalesce(s["kept_cols"], F.array()), lambda k: k["year"] == F.col("year")
        ))).alias("n_sections"),
    )


def page_facts(spined: DataFrame, keys: list[str] = PAGE_KEYS) -> DataFrame:
    """Aligned facts of pages without a label problem: each row's value at
    each spine year, 0.0 (filled) where its section lacks the year."""
    ok = spined.filter(F.col("label_problem").isNull())
    rows = ok.select(*keys, "spine", F.explode("sections").alias("s")).select(
        *keys, "spine", "s", F.explode(F.coalesce(F.col("s.rows"), F.array())).alias("cells")
    )
    at_year = rows.select(
        *keys, "s", "cells", _row_metric(F.col("cells")).alias("metric"), F.explode("spine").alias("year")
    )
    hit = at_year.select(
        *keys, "cells", "metric", "year",
        F.get(F.filter("s.kept_cols", lambda k: k["year"] == F.col("year")), 0).alias("hit"),
    )
    cell = hit.select(*keys, "metric", "year", "hit", F.get(F.col("cells"), F.col("hit.pos")).alias("cell"))
    return cell.select(
        *keys, "year", "metric",
        F.when(F.col("hit").isNull(), F.lit(0.0)).otherwise(cell_value("cell")).alias("value"),
        F.when(F.col("hit").isNull(), F.lit(True)).otherwise(cell_is_blank("cell")).alias("is_filled"),
        F.coalesce(F.col("hit.is_ttm"), F.lit(False)).alias("is_ttm"),
    )
