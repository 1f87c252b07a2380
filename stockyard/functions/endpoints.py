"""Shapes of proxy endpoints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# A dotted quad with an optional port, as found inside free text. No word
# boundary and no range check: '1234.5.6.7' yields '234.5.6.7'.
ENDPOINT_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?"

# The same shape, required to be the whole value.
WHOLE_ENDPOINT_PATTERN = "^" + ENDPOINT_PATTERN + "$"

# Protocols a proxy list can be checked for.
CHECKABLE_PROTOCOLS = ("http", "https", "socks4", "socks5")


def endpoint_matches(text) -> Column:
    """All endpoint-shaped matches of a text, left to right."""
    return F.regexp_extract_all(col_of(text), F.lit(ENDPOINT_PATTERN), 0)


def is_endpoint_shape(c) -> Column:
    return col_of(c).rlike(WHOLE_ENDPOINT_PATTERN)


def host_of(c) -> Column:
    """The text before the first ':' (the whole value if there is none)."""
    return F.substring_index(col_of(c), ":", 1)
