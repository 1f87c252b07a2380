"""What rate-limited fetches have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["stock_id", "basis", "weekday", "hour", "index_id", "sector", "industry"]


def response_features(responses: DataFrame, stocks: DataFrame) -> DataFrame:
    """Seven features of each response, and whether it was rate-limited."""
    known = stocks.select("stock_id", "index_id", "sector", "industry")
    return responses.join(known, "stock_id", "left").select(
        "stock_id", "basis", (F.weekday("fetched_at") + 1).alias("weekday"), F.hour("fetched_at").alias("hour"),
        "index_id", "sector", "industry", (F.col("status") == 429).alias("limited"),
    )


def rate_limit_patterns(features: DataFrame, min_cover: int = 10, min_lift: int = 2) -> DataFrame:
    """The shortest combinations of feature values that cover a ``min_cover``-th
    of all rate-limited responses and draw ``min_lift`` times their usual share.

    A value that covers too few of them by itself can't be part of such a
    pattern. Each feature has ``min_cover`` other values at most. Responses
    are first counted by these alone, which leaves few rows however long the
    log is, and only those are counted for all combinations."""
    n, limited = features.agg(F.count(F.lit(1)), F.count_if("limited")).first()
    least = max(1, limited)
    as_text = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value")) for name in FEATURES])
    values = features.filter("limited").select(F.inline(as_text)).filter("value IS NOT NULL").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    frequent: dict[str, list[str]] = {name: [] for name in FEATURES}
    for row in values.filter(F.col("n") * min_cover >= least).collect():
        frequent[row.feature].append(row.value)
    masked = [F.when(F.col(name).cast("string").isin(frequent[name]), F.col(name)).alias(name) for name in FEATURES]
    counts = features.select(*masked, "limited").groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("limited").alias("_limited")
    )
    fixed = [F.grouping(name) == 0 for name in FEATURES]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fixed)), F.lit(0))
    covered = counts.cube(*FEATURES).agg(F.sum("_n").alias("n_responses"), F.sum("_limited").alias("n_429"), mask.alias("_mask"))
    # A null among the fixed values stands for other values and is no pattern.
    for i, name in enumerate(FEATURES):
        covered = covered.filter(((F.col("_mask").bitwiseAND(F.lit(1 << i))) == 0) | F.col(name).isNotNull())
    usual = F.lit(limited).cast("decimal(38,0)") * F.col("n_responses") * min_lift
    telling = covered.filter((F.col("_mask") > 0) & (F.col("n_429") * min_cover >= least) & (F.col("n_429").cast("decimal(38,0)") * n >= usual))
    key = F.array(*[F.col(name).cast("string") for name in FEATURES])
    telling = telling.withColumn("_key", F.to_json(key))
    part = lambda m: F.transform(key, lambda value, i: F.when(F.getbit(m, i) == 1, value))
    smaller = F.filter(F.sequence(F.lit(1), F.lit((1 << len(FEATURES)) - 1)), lambda m: (m.bitwiseAND(F.col("_mask")) == m) & (m < F.col("_mask")))
    parts = telling.select(F.col("_key").alias("_whole"), F.explode(F.transform(smaller, lambda m: F.to_json(part(m)))).alias("_key"))
    longer = parts.join(telling.select("_key"), "_key", "left_semi").select(F.col("_whole").alias("_key")).distinct()
    return telling.join(longer, "_key", "left_anti").select(
        *FEATURES, "n_responses", "n_429", (F.col("n_429") / F.col("n_responses")).alias("share_429")
    )
