"""Estimates of figures that were stored as 0 because their page cell was blank.

The logarithm of a figure is taken as its metric's level plus the stock's size
times what size means for that metric: a factorisation of the table of stocks
and metrics with one factor. Sales grow with size, a tax rate doesn't.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize

ROUNDS = 4
#: Width of the steps in which the logarithms of misses are counted.
STEP = 0.002
#: What estimates are multiplied with at most one of: the one that misses known figures least.
FACTORS = [math.exp(step / 20) for step in range(-10, 21)]


class Metric(NamedTuple):
    """level and slope give the logarithm of a figure from the stock's size."""

    level: float
    slope: float
    factor: float = 1.0


def held_out(modulus: int = 10) -> Column:
    """Marks cells that are estimated as if they were blank, to judge the estimates."""
    return (F.col("stock_id") + F.col("year") + F.length("metric")) % modulus == 0


def _per_metric(metrics: dict[str, Metric], field: str) -> Column:
    return F.create_map(*[F.lit(x) for name, m in metrics.items() for x in (name, float(getattr(m, field)))])


def _size(metrics: dict[str, Metric]) -> Column:
    """A stock's size by least squares from ``cells`` (metric, n, total), drawn
    a little towards 0, the size of an average stock."""
    level, slope = _per_metric(metrics, "level"), _per_metric(metrics, "slope")
    add = lambda of: F.aggregate("cells", F.lit(0.0), lambda total, c: total + of(c))
    return add(lambda c: slope[c["metric"]] * (c["total"] - c["n"] * level[c["metric"]])) / (1 + add(lambda c: c["n"] * slope[c["metric"]] ** 2))


def sized_cells(stocks: DataFrame, metrics: dict[str, Metric]) -> DataFrame:
    """(u, metric, n, total): the cells of each stock beside its size, which is
    worked out once per stock, before its cells are listed."""
    return stocks.select(_size(metrics).alias("u"), "cells").select("u", F.inline("cells"))


def fit_sizes(known: DataFrame) -> tuple[DataFrame, dict[str, Metric]]:
    """(stock_id, size) and the metrics that fit the known figures (stock_id, metric, log).

    Each stock is reduced to a count and a sum per metric first. Rounds then
    fit sizes and metrics in turn; a round returns one row per metric."""
    cells = known.groupBy("stock_id", "metric").agg(F.count(F.lit(1)).alias("n"), F.sum("log").alias("total"))
    stocks = materialize(cells.groupBy("stock_id").agg(F.collect_list(F.struct("metric", "n", "total")).alias("cells")), "metric-sums")
    start = stocks.select(F.inline("cells")).groupBy("metric").agg((F.sum("total") / F.sum("n")).alias("level"))
    metrics = {r.metric: Metric(r.level, 1.0) for r in start.collect()}
    for _ in range(ROUNDS if metrics else 0):
        sums = sized_cells(stocks, metrics).groupBy("metric").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("u")).alias("u"), F.sum(F.col("n") * F.col("u") ** 2).alias("uu"),
            F.sum("total").alias("y"), F.sum(F.col("u") * F.col("total")).alias("uy"),
        )
        for r in sums.collect():
            slope = (r.uy / r.n - r.u * r.y / r.n**2) / (r.uu / r.n - (r.u / r.n) ** 2 + 1e-9)
            metrics[r.metric] = Metric((r.y - slope * r.u) / r.n, slope)
    return stocks.select("stock_id", (_size(metrics) if metrics else F.lit(0.0)).alias("size")), metrics


def best_factors(misses: DataFrame) -> dict[str, tuple[float, float]]:
    """Per metric the factor with the least median miss, and the sum of signs,
    from (metric, sign, miss), the logarithm of estimate over figure.

    Misses are counted in narrow steps first. That rules out most factors, so
    only a few medians are taken over all figures."""
    step = F.round(F.col("miss") / STEP).cast("long")
    steps = defaultdict(list)
    for r in misses.groupBy("metric", step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.sum("sign").alias("sign")).collect():
        steps[r.metric].append((r.step, r.n, r.sign))
    likely, signs = [], {}
    for name, found in steps.items():
        at, n, sign = np.array(found, float).T
        signs[name] = sign.sum()
        medians = []
        for factor in FACTORS:
            off = np.abs(factor * np.exp(np.clip(at * STEP, -700, 700)) - 1)
            order = np.argsort(off)
            medians.append(off[order][np.searchsorted(np.cumsum(n[order]), n.sum() / 2)])
        # A step is half a STEP off at most, so a median is off by little more than that share of itself plus 1.
        near = np.array(medians)
        slack = (1 + near) * STEP
        likely += [(name, FACTORS[i]) for i in np.flatnonzero(near - slack <= (near + slack).min())]
    tried = misses.sparkSession.createDataFrame(likely, "metric string, factor double")
    off = F.percentile_approx(F.abs(F.col("factor") * F.exp("miss") - 1), 0.5, 1000)
    exact = misses.join(F.broadcast(tried), "metric").groupBy("metric", "factor").agg(off.alias("off"))
    best = exact.groupBy("metric").agg(F.min(F.struct("off", "factor")).alias("best")).collect()
    return {r.metric: (r.best.factor, signs[r.metric]) for r in best}


def estimate_blanks(long: DataFrame) -> DataFrame:
    """(stock_id, year, metric, estimate, held_out) for each zero and each
    held-out cell of the long facts.

    Zeros and held-out cells are no evidence. A stock without known figures
    counts as an average one, a metric without any as an average metric;
    without known figures at all, estimates are 0."""
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    cells = long.filter(finite).withColumn("held_out", held_out() & (F.col("value") != 0))
    evidence = cells.filter((F.col("value") != 0) & ~F.col("held_out"))
    known = materialize(evidence.select("stock_id", "metric", F.log(F.abs("value")).alias("log"), F.signum("value").alias("sign")), "known-figures")
    sizes, metrics = fit_sizes(known)
    sizes = materialize(sizes, "stock-sizes")
    if not metrics:
        return cells.filter("value = 0").select("stock_id", "year", "metric", F.lit(0.0).alias("estimate"), "held_out")

    def log_of(metric: Column) -> Column:
        fitted = _per_metric(metrics, "level")[metric] + _per_metric(metrics, "slope")[metric] * F.coalesce("size", F.lit(0.0))
        return F.greatest(F.lit(-300.0), F.least(F.lit(300.0), fitted))

    misses = known.join(sizes, "stock_id").select("metric", "sign", (log_of(F.col("metric")) - F.col("log")).alias("miss"))
    for name, (factor, sign) in best_factors(misses).items():
        metrics[name] = metrics[name]._replace(factor=math.copysign(factor, sign))
    average = Metric(*(sum(column) / len(metrics) for column in zip(*metrics.values())))
    metrics[""] = average
    asked = cells.filter((F.col("value") == 0) | F.col("held_out")).join(sizes, "stock_id", "left")
    name = F.when(F.col("metric").isin(list(metrics)), F.col("metric")).otherwise("")
    estimate = F.exp(log_of(name)) * _per_metric(metrics, "factor")[name]
    return asked.select("stock_id", "year", "metric", estimate.alias("estimate"), "held_out")
