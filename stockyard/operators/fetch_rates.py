"""How often to fetch each page, given how often it changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize

#: Prices of a fetch that one pass tries.
TRIED = 64


def page_changes(responses: DataFrame) -> DataFrame:
    """(stock_id, changes, days) from all usable consolidated responses: how many
    pages differ from the page before, and the time from the first to the last.

    Fetches are put in order by ranges, so the fetches of one stock may be
    spread over many tasks; the edges of the ranges are compared afterwards."""
    tie = F.struct("landed_at", F.length("html").alias("n"), F.sha2("html", 256).alias("digest"))
    pages = responses.filter("basis = 'consolidated'").groupBy("stock_id", "fetched_at").agg(F.max(tie).alias("t"))
    pages = pages.select("stock_id", F.col("fetched_at").alias("at"), "t.digest")
    ranges = pages.repartitionByRange("stock_id", "at").withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "pages-by-time")
    before = F.lag("digest").over(Window.partitionBy("_range", "stock_id").orderBy("at"))
    parts = ranges.withColumn("_new", F.coalesce(before != F.col("digest"), F.lit(False))).groupBy("_range", "stock_id").agg(
        F.count_if("_new").alias("n"), F.min(F.struct("at", "digest")).alias("first"), F.max(F.struct("at", "digest")).alias("last")
    )
    earlier = F.lag("last.digest").over(Window.partitionBy("stock_id").orderBy("_range"))
    parts = parts.withColumn("n", F.col("n") + F.coalesce((earlier != F.col("first.digest")).cast("int"), F.lit(0)))
    return parts.groupBy("stock_id").agg(
        F.sum("n").alias("changes"), (_day(F.max("last.at")) - _day(F.min("first.at"))).alias("days")
    )


def _day(at: Column) -> Column:
    """A time without zone as days since 1970."""
    seconds = F.hour(at) * 3600 + F.minute(at) * 60 + F.extract(F.lit("SECOND"), at).cast("double")
    return F.unix_date(F.to_date(at)) + seconds / 86_400


def change_rates(stocks: DataFrame, changes: DataFrame, usual_days: float) -> DataFrame:
    """(stock_id, change_rate) of every stock, in changes per day. Stocks with
    few pages lean towards the rate of all; it is one in ``usual_days`` if no
    page ever changed."""
    total, days = changes.agg(F.sum("changes"), F.sum("days")).first()
    rate = total / days if total and days else 1 / usual_days
    return stocks.select("stock_id").join(changes, "stock_id", "left").fillna(0, ["changes", "days"]).select(
        "stock_id", ((F.col("changes") + 1) / (F.col("days") + F.lit(1 / rate))).alias("change_rate")
    )


def best_rates(rates: np.ndarray, price: float) -> np.ndarray:
    """Fetches per day at which one fetch more is worth ``price``.

    With x changes expected between two fetches, a fetch is worth
    (1 - (1 + x) exp(-x)) / rate; Newton's steps from above find that x."""
    worth = price * rates
    level = -np.log1p(-np.minimum(worth, 1 - 1e-16))
    x = np.sqrt(2 * level) + level
    for _ in range(12):
        x = x - (x - np.log1p(x) - level) * (1 + x) / x
    return np.where(worth < 1, rates / x, 0.0)


def plan_fetches(rates: DataFrame, per_day: float) -> DataFrame:
    """Adds fetches_per_day, which add up to ``per_day`` and keep as many saved
    pages current as possible.

    In the best plan one fetch more is worth the same for every stock that is
    fetched at all. Each pass sums the fetches at TRIED such prices at once
    and goes on between the two that enclose the total."""
    slowest = rates.agg(F.min("change_rate")).first()[0]
    if slowest is None:
        return rates.withColumn("fetches_per_day", F.lit(0.0))
    low, high = 0.0, 1 / slowest
    for _ in range(10):
        # The price spans many magnitudes at first, and little later on.
        prices = np.geomspace(low or high * 1e-12, high, TRIED) if not low or high / low > 2 else np.linspace(low, high, TRIED)

        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(TRIED)
            for batch in batches:
                rate = batch.change_rate.to_numpy()
                total += [best_rates(rate, price).sum() for price in prices]
            yield pd.DataFrame({"at": np.arange(TRIED), "total": total})

        sums = np.zeros(TRIED)
        for at, total in rates.select("change_rate").mapInPandas(summed, "at int, total double").groupBy("at").agg(F.sum("total")).collect():
            sums[at] = total
        above = int((sums >= per_day).sum())
        low, high = prices[max(above - 1, 0)], prices[min(above, TRIED - 1)]
        if high - low <= 1e-15 * high:
            break
    price, scale = low, per_day / sums[max(above - 1, 0)]

    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(fetches_per_day=best_rates(batch.change_rate.to_numpy(), price) * scale)

    return rates.mapInPandas(planned, "stock_id bigint, change_rate double, fetches_per_day double")
