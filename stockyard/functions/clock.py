"""Freshness rules on dated snapshots, with the run clock passed in.

A saved page is dated (a DATE, taken as midnight) and compared with the run's
``as_of`` timestamp. The cut-offs are turned into plain date literals on the
driver, so the comparison is a simple predicate that Parquet can push down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

DEFAULT_AS_OF = "2027-01-06 12:00:00"


def parse_as_of(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(str(as_of))


def as_of_literal(as_of) -> Column:
    return F.lit(parse_as_of(as_of)).cast("timestamp_ntz")


def older_than(modifiedon, as_of, days: int) -> Column:
    """True when as_of minus the date (at 00:00) is strictly more than ``days``."""
    limit = parse_as_of(as_of) - dt.timedelta(days=days)
    # date D (midnight) < limit  <=>  D < first date whose midnight >= limit
    cutoff = limit.date() if limit.time() == dt.time(0) else limit.date() + dt.timedelta(days=1)
    return col_of(modifiedon) < F.lit(cutoff)


def younger_than(modifiedon, as_of, days: int) -> Column:
    """True when as_of minus the date (at 00:00) is strictly less than ``days``."""
    limit = parse_as_of(as_of) - dt.timedelta(days=days)
    # date D (midnight) > limit  <=>  D > the date of limit
    return col_of(modifiedon) > F.lit(limit.date())
