"""Reports over the facts store, the stock master and the crawl log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import parse_as_of
from ..sources.store import materialize
from ..sources.tables import METRIC_COLUMNS

# Buckets a hot group is split into before a per-group top-k, so one huge
# sector or industry never sorts whole in one task.
TOP_K_SALT = 64


def salted_top_k(df: DataFrame, group: list[str], order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group under a total ``order``, in two rounds:
    the top k of each (group, salt) bucket, then the top k of those. Exact,
    because the overall top k of a group is among its buckets' top k."""
    salted = df.withColumn("_salt", F.abs(F.xxhash64(*df.columns)) % TOP_K_SALT)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).filter(F.col("_r") <= k)
    return (
        first.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
        .filter(F.col(rank_name) <= k)
        .drop("_salt", "_r")
    )


def metric_yoy_growth(long: DataFrame) -> DataFrame:
    """Change of each metric against the same stock's previous calendar year.

    A ``lag`` over (stock_id, metric) ordered by year needs one shuffle, and
    each window group holds one stock's years of one metric, so no group can
    grow with the data. A gap year gives no row.
    """
    w = Window.partitionBy("stock_id", "metric").orderBy("year")
    j = long.select(
        "stock_id", "metric", "year", "value",
        F.lag("year").over(w).alias("_prev_year"),
        F.lag("value").over(w).alias("prev_value"),
    ).filter(F.col("_prev_year") == F.col("year") - 1)
    return j.select(
        "stock_id", "metric", "year", "value", "prev_value",
        F.when(F.col("prev_value") != 0, (F.col("value") - F.col("prev_value")) / F.abs("prev_value")).alias("growth"),
    )


def sales_cagr(wide: DataFrame, span: int = 5) -> DataFrame:
    """Compound growth of sales over ``span`` years, ending at the latest
    year with positive sales, when sales were positive ``span`` years before."""
    pos = wide.filter(F.col("sales") > 0).select("stock_id", "year", "sales").dropDuplicates(["stock_id", "year"])
    end = pos.groupBy("stock_id").agg(F.max(F.struct("year", "sales")).alias("e")).select(
        "stock_id", F.col("e.year").alias("end_year"), F.col("e.sales").alias("sales_end")
    )
    start = pos.select("stock_id", (F.col("year") + span).alias("end_year"), F.col("sales").alias("sales_start"))
    j = end.join(start, ["stock_id", "end_year"])
    return j.select(
        "stock_id", "end_year", "sales_start", "sales_end",
        (F.pow(F.col("sales_end") / F.col("sales_start"), 1.0 / span) - 1).alias("cagr"),
    )


def sector_year_totals(wide: DataFrame, stocks: DataFrame) -> DataFrame:
    j = wide.join(stocks.select("stock_id", "sector"), "stock_id")
    return j.groupBy("sector", "year").agg(
        F.count("sales").alias("n_stocks"),
        F.sum("sales").alias("total_sales"),
        F.sum("net_profit").alias("total_net_profit"),
        F.avg("opm").alias("avg_opm"),
    )


def top_sales_by_sector(wide: DataFrame, stocks: DataFrame, year: int, k: int) -> DataFrame:
    cand = (
        wide.filter((F.col("year") == year) & F.col("sales").isNotNull())
        .select("stock_id", "sales")
        .join(
            stocks.filter(F.col("sector").isNotNull() & (F.col("sector") != "")).select("stock_id", "sector", "symbol"),
            "stock_id",
        )
    )
    top = salted_top_k(cand, ["sector"], [F.desc("sales"), F.asc("stock_id")], k)
    return top.select("sector", "rank", "stock_id", "symbol", "sales")


def roce_rank_in_industry(wide: DataFrame, stocks: DataFrame, year: int) -> DataFrame:
    """Percent rank of roce within the industry: (r - 1) / (n - 1), where r is
    1 + the number of peers with a strictly lower roce (0.0 when n = 1).

    Candidates get a global row number over (industry, roce, stock_id) by
    range partitioning; the peers below a value are its first row number
    minus the industry's first, so equal values share a rank and no
    industry is sorted in one task.
    """
    from .merge import global_row_number

    cand = wide.filter((F.col("year") == year) & F.col("roce").isNotNull()).select("stock_id", "roce").join(
        stocks.filter(F.col("industry").isNotNull() & (F.col("industry") != "")).select("stock_id", "industry"),
        "stock_id",
    )
    ranked = global_row_number(cand, ["industry", "roce", "stock_id"], "_rn")
    per_industry = ranked.groupBy("industry").agg(F.min("_rn").alias("_r0"), F.count(F.lit(1)).alias("n"))
    per_value = ranked.groupBy("industry", "roce").agg(F.min("_rn").alias("_rv"))
    j = ranked.join(per_industry, "industry").join(per_value, ["industry", "roce"])
    return j.select(
        "stock_id", "industry", "roce", F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") == 1, F.lit(0.0)).otherwise((F.col("_rv") - F.col("_r0")) / (F.col("n") - 1)).alias("pct_rank"),
    )


def exact_median(df: DataFrame, group: list[str], value: str, name: str = "median") -> DataFrame:
    """The exact median of ``value`` per group (the mean of the two middle
    values for an even count), without holding a group in one task.

    Equal values are counted first, map-side, so a value that fills a group
    becomes one row. A running sum of the counts over (group, value), taken
    range by range, then tells which values hold the middle places.
    """
    from .merge import global_running_sum

    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    placed = global_running_sum(counts, [*group, value], "_c", "_upto")
    spans = placed.groupBy(*group).agg(F.min(F.col("_upto") - F.col("_c")).alias("_before"), F.sum("_c").alias("_n"))
    last = F.col("_upto") - F.col("_before")
    lo, hi = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    return (
        placed.join(spans, group)
        .filter((last >= lo) & (last - F.col("_c") < hi))
        .groupBy(*group)
        .agg(F.avg(value).alias(name))
    )


def fact_outliers(long: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Values whose robust z-score against the (metric, year) median exceeds
    ``threshold``; the scale is 1.4826 times the median absolute deviation.
    Both medians are exact and computed without gathering a group."""
    keys = ["metric", "year"]
    med = exact_median(long, keys, "value", "median")
    dev = long.join(med, keys).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mad = exact_median(dev, keys, "_dev", "_mad")
    j = dev.join(mad.filter(F.col("_mad") > 0), keys)
    z = F.col("_dev") / (F.lit(1.4826) * F.col("_mad"))
    return j.select("stock_id", "year", "metric", "value", "median", z.alias("robust_z")).filter(
        F.col("robust_z") > threshold
    )


def metric_coverage(long: DataFrame, metrics: list[str] = METRIC_COLUMNS) -> DataFrame:
    """Per metric: reported cells, zero cells, reporting stocks, zero share."""
    per_stock = long.groupBy("metric", "stock_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("value") == 0.0, 1)).alias("_z")
    )
    per_metric = per_stock.groupBy("metric").agg(
        F.sum("_n").alias("n_values"), F.sum("_z").alias("n_zero"), F.count(F.lit(1)).alias("n_stocks")
    )
    names = long.sparkSession.createDataFrame([(m,) for m in metrics], "metric STRING")
    out = names.join(per_metric, "metric", "left")
    return out.select(
        "metric",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_values", "n_zero", "n_stocks"]],
    ).withColumn(
        "zero_share", F.when(F.col("n_values") > 0, F.col("n_zero") / F.col("n_values"))
    )


def approx_metric_quantiles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per (metric, year).

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy) and returns actual values of the group."""
    q = long.groupBy("metric", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("metric", "year", "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))


def sales_forecast(wide: DataFrame, as_of, half_life_years: float = 3.0) -> DataFrame:
    """Next year's sales per stock from a trend over its whole history.

    The trend is a weighted least-squares line in which a year counts half as
    much as one ``half_life_years`` later. Rows of the year of ``as_of`` or
    later hold trailing twelve months, not a finished fiscal year, and are
    left out. Sales can't fall below zero, so neither can the forecast; one
    year of history repeats itself. The fit is made of sums that are combined
    map-side, so no stock's history is collected."""
    this_year = parse_as_of(as_of).year
    age = F.lit(this_year) - F.col("year")
    s = wide.filter(F.col("sales").isNotNull() & (F.col("year") < this_year)).select(
        "stock_id", "year", "sales", (-age).cast("double").alias("_x"), F.pow(F.lit(0.5), age / half_life_years).alias("_w")
    )
    fit = s.groupBy("stock_id").agg(
        F.max("year").alias("last_year"),
        F.max_by("sales", "year").alias("last_sales"),
        F.count(F.lit(1)).alias("n_years"),
        F.sum("_w").alias("_n"),
        (F.sum(F.col("_w") * F.col("_x")) / F.sum("_w")).alias("_mx"),
        (F.sum(F.col("_w") * F.col("sales")) / F.sum("_w")).alias("_my"),
        F.sum(F.col("_w") * F.col("_x") * F.col("_x")).alias("_xx"),
        F.sum(F.col("_w") * F.col("_x") * F.col("sales")).alias("_xy"),
    )
    spread = F.col("_xx") - F.col("_n") * F.col("_mx") * F.col("_mx")
    slope = F.when(F.col("n_years") > 1, (F.col("_xy") - F.col("_n") * F.col("_mx") * F.col("_my")) / spread).otherwise(F.lit(0.0))
    target = F.col("last_year") + 1
    forecast = F.col("_my") + slope * (target - this_year - F.col("_mx"))
    return fit.select(
        "stock_id", "last_year", "last_sales", "n_years",
        target.cast("int").alias("forecast_year"),
        slope.alias("trend_per_year"),
        F.greatest(forecast, F.lit(0.0)).alias("sales_forecast"),
    )


# -------------------------------------------------------------- crawl log

def distinct_responses(responses: DataFrame) -> DataFrame:
    """The crawl log with verbatim repeats dropped. Rows are compared on their
    small columns plus a SHA-256 of the body, so the shuffle carries a digest
    instead of the HTML."""
    keyed = responses.select(
        "stock_id", "basis", "url", "status", "fetched_at", "landed_at",
        F.sha2("html", 256).alias("_digest"),
        F.length("html").alias("_chars"),
        F.col("html").isNull().alias("_null"),
    )
    return keyed.dropDuplicates()


def crawl_status_daily(responses: DataFrame) -> DataFrame:
    d = distinct_responses(responses)
    return d.groupBy(F.to_date("fetched_at").alias("day"), "basis", "status").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct("stock_id").alias("n_stocks"),
        F.count(F.when(F.col("_null") | (F.col("_chars") == 0), 1)).alias("n_empty"),
    )


def refetch_hotspots(responses: DataFrame, min_responses: int = 3) -> DataFrame:
    d = distinct_responses(responses)
    per = d.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("status") == 200, 1)).alias("n_200"),
        F.count(F.when(F.col("status") == 429, 1)).alias("n_429"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    # The log's size is the sum of the per-stock counts, so the log is read once.
    per = materialize(per, "refetches")
    total = per.agg(F.sum("n_responses")).first()[0] or 0
    return per.filter(F.col("n_responses") >= min_responses).withColumn(
        "share", F.col("n_responses") / F.lit(float(total))
    )


def heavy_hitters(responses: DataFrame, top: int = 20, min_share: float = 0.015) -> DataFrame:
    """Stocks with the largest share of crawl rows (repeats included).

    Counting is one pass with map-side partial counts, so a dominant stock
    costs one counter per task; the estimate is exact (never above the true
    count). Stocks under ``min_share`` of all rows are left out."""
    counts = responses.groupBy("stock_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = responses.count()
    heavy = counts.filter(F.col("est_count") >= F.lit(min_share * total))
    return heavy.orderBy(F.desc("est_count"), "stock_id").limit(top)


def page_change_detection(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    fetched = current.filter((F.col("basis") == "consolidated") & F.col("usable")).select(
        "stock_id", F.col("html").alias("_new")
    )
    j = snapshots.select("stock_id", F.col("html").alias("_old")).join(fetched, "stock_id")
    return j.select(
        "stock_id",
        F.length("_old").alias("saved_chars"),
        F.length("_new").alias("fetched_chars"),
        (~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
    )


def load_summary(stocks: DataFrame, snapshots: DataFrame, wide: DataFrame) -> DataFrame:
    """Per sector: stocks, saved pages, page characters, fact years."""
    pages = snapshots.select("stock_id", F.length("html").alias("_chars"), F.lit(1).alias("_page"))
    years = wide.select("stock_id", "year").distinct().groupBy("stock_id").agg(F.count(F.lit(1)).alias("_years"))
    j = stocks.select("stock_id", "sector").join(pages, "stock_id", "left").join(years, "stock_id", "left")
    return j.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.count("_page").alias("n_pages"),
        F.coalesce(F.sum("_chars"), F.lit(0)).cast("bigint").alias("html_chars"),
        F.coalesce(F.sum("_years"), F.lit(0)).cast("bigint").alias("n_fact_years"),
        F.coalesce(F.max("_years"), F.lit(0)).cast("bigint").alias("max_years_per_stock"),
    )


def review_sample(stale: DataFrame, k: int, seed: int) -> DataFrame:
    """A reproducible uniform sample of ``k`` stocks per sector: each stock
    gets a seeded hash as its random key and the k smallest keys per sector
    are taken (a salted two-round top-k, so a huge sector is split)."""
    keyed = stale.select("sector", "stock_id", "symbol").withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("stock_id"))
    )
    picked = salted_top_k(keyed, ["sector"], [F.asc("_key"), F.asc("stock_id")], k, "_rank")
    return picked.select("sector", "stock_id", "symbol")
