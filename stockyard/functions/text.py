"""Text cleaning expressions used across listings, searches and statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes with Unicode semantics, so a non-breaking space counts
# as white space exactly as it does for Python's str.strip().
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s"

# Bank statements use other labels for the three headline rows; these are
# renamed (case-sensitively, after spaces became '_') to the usual names.
METRIC_ALIASES = {
    "Revenue": "Sales",
    "Financing_Profit": "Operating_Profit",
    "Financing_Margin": "OPM",
}

# A cleaned cell is a number when it is an optional sign, ASCII digits with an
# optional fraction, and an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` computed once.

    Inside higher-order functions Spark evaluates expressions without
    common-subexpression elimination, so an expression used several times
    is recomputed each time; passing it through a one-element ``transform``
    names it once."""
    return F.get(F.transform(F.array(value), fn), 0)


def trim_space(c) -> Column:
    """Trim leading and trailing Unicode white space (tabs and NBSP included)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def strip_rights_suffix(c) -> Column:
    """Trim, then drop one trailing '-RE' plus optional digits, in any case.

    Rights-entitlement listings carry that suffix on ticker and name; the
    company is searched for without it. 'BOLT-RE' gives 'BOLT'; 'ACME' and
    'Agro-Research Ltd' are unchanged. NULL stays NULL.
    """
    return F.regexp_replace(trim_space(c), r"(?i)-re[0-9]*$", "")


def clean_cell_text(c) -> Column:
    """A statement cell with every '+', '%' and ',' removed."""
    return F.translate(col_of(c), "+%,", "")


def cell_value(c) -> Column:
    """The number in a raw statement cell; '' is 0.0; anything else is NULL."""
    return bind(clean_cell_text(c), lambda s: (
        F.when(s == "", F.lit(0.0))
        .when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    ))


def cell_is_bad(c) -> Column:
    return bind(clean_cell_text(c), lambda s: (s != "") & ~s.rlike(NUMBER_PATTERN))


def cell_is_blank(c) -> Column:
    return clean_cell_text(c) == ""


def metric_name(c) -> Column:
    """The metric column name for a statement row label.

    Removes '+', '%', ','; trims Unicode white space; turns each remaining
    white-space character into '_'; removes '.'; applies the bank aliases;
    lower-cases. An empty result is NULL.
    """
    cleaned = F.replace(
        F.regexp_replace(trim_space(F.translate(col_of(c), "+%,", "")), _ANY_SPACE, "_"), F.lit("."), F.lit("")
    )

    def finish(s: Column) -> Column:
        aliased = s
        for old, new in METRIC_ALIASES.items():
            aliased = F.when(s == old, F.lit(new)).otherwise(aliased)
        return bind(F.lower(aliased), lambda out: F.when(out == "", F.lit(None).cast("string")).otherwise(out))

    return bind(cleaned, finish)


def period_year(c) -> Column:
    """Year of a period header: its last space-separated token if all ASCII digits."""
    last = F.substring_index(col_of(c), " ", -1)
    return F.when(last.rlike("^[0-9]+$"), last.try_cast("int"))


def sector_industry_pieces(c) -> Column:
    """Pieces of a peers line: newlines removed, trimmed, split at each pair of
    white-space characters, empty pieces dropped."""
    s = trim_space(F.replace(col_of(c), F.lit("\n"), F.lit("")))
    return F.filter(F.split(s, r"(?U)\s\s"), lambda p: p != "")


def search_hits(body) -> Column:
    """A search body parsed as a JSON array of objects with ``url``, else NULL.

    Text after the array, single quotes and elements that aren't objects make
    the body malformed."""
    b = col_of(body)
    hits = F.from_json(b, "array<struct<url:string>>", {"allowSingleQuotes": "false"})
    items = F.from_json(b, "array<string>", {"allowSingleQuotes": "false"})
    objects = F.forall(items, lambda item: F.coalesce(F.trim(item).startswith("{"), F.lit(False)))
    return F.when(F.json_array_length(b).isNotNull() & trim_space(b).endswith("]") & objects, hits)
