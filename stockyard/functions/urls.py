"""Company page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def consolidated_url(base_url: str, symbol) -> Column:
    """``<base>/company/<symbol>/consolidated/``; the symbol is used verbatim."""
    return F.concat(F.lit(base_url.rstrip("/") + "/company/"), col_of(symbol), F.lit("/consolidated/"))


def standalone_url(base_url: str, symbol) -> Column:
    """The standalone-accounts page: the consolidated URL without its last folder."""
    return F.concat(F.lit(base_url.rstrip("/") + "/company/"), col_of(symbol), F.lit("/"))
