"""Finds listings of one company on other exchanges by its name alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_space
from ..sources.store import materialize

GRAM = 3


def plain_name(name) -> Column:
    """A name trimmed and lower-cased, with single blanks."""
    return F.lower(F.regexp_replace(trim_space(name), r"(?U)\s+", " "))


def name_parts(name: Column) -> Column:
    """Distinct substrings of GRAM characters, or the whole of a shorter name."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - GRAM + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(name, at, F.lit(GRAM))))


def match_by_name(stocks: DataFrame, least: float = 0.6) -> DataFrame:
    """(stock_id, match_id, similarity, n_best) for stocks without an ISIN whose
    name is like that of a stock of another index.

    Similarity is the weight of the parts that two names share over that of all
    their parts; rare parts weigh more. Names meet on their rarest parts only:
    what follows in the order of rarity weighs less than ``least`` of the name,
    so two names that share nothing before it can't be alike. Stocks of one
    name are compared once."""
    named = stocks.filter(trim_space("name") != "").select(
        "stock_id", "index_id", plain_name("name").alias("name"), (F.coalesce(trim_space("isin_number"), F.lit("")) == "").alias("open")
    )
    named = materialize(named, "names")
    total = named.count()
    names = named.groupBy("name").agg(F.count(F.lit(1)).alias("held"), F.max("open").alias("open"))
    parts = names.select("name", "held", "open", F.explode(name_parts(F.col("name"))).alias("part"))
    weights = parts.groupBy("part").agg(F.log1p(F.lit(total) / F.sum("held")).alias("weight"))
    rarest = F.sort_array(F.collect_list(F.struct("weight", "part")), asc=False)
    weighed = parts.join(weights, "part").groupBy("name", "open").agg(rarest.alias("parts"))
    weight_of = lambda found: F.aggregate(found, F.lit(0.0), lambda total, p: total + p["weight"])
    weighed = materialize(weighed.withColumn("weight", weight_of(F.col("parts"))), "weighed-names")
    # A part leads if it and those after it weigh enough for a match.
    step = F.aggregate(
        "parts", F.struct(F.col("weight").alias("left"), F.array().cast("array<string>").alias("leading")),
        lambda s, p: F.struct(
            (s["left"] - p["weight"]).alias("left"),
            F.when(s["left"] >= F.col("weight") * (least - 1e-5), F.concat(s["leading"], F.array(p["part"]))).otherwise(s["leading"]).alias("leading"),
        ),
    )
    keyed = weighed.select("name", "open", F.explode(step["leading"]).alias("part"))
    asked = keyed.filter("open").select(F.col("name").alias("a"), "part")
    met = asked.join(keyed.select(F.col("name").alias("b"), "part"), "part").select("a", "b").distinct()
    sides = [weighed.select(F.col("name").alias(x), F.col("parts").alias(f"parts_{x}"), F.col("weight").alias(f"weight_{x}")) for x in "ab"]
    shared = weight_of(F.array_intersect("parts_a", "parts_b"))
    alike = F.round(shared / (F.col("weight_a") + F.col("weight_b") - shared), 6)
    pairs = met.join(sides[0], "a").join(sides[1], "b").select("a", "b", alike.alias("similarity")).filter(F.col("similarity") >= least)

    listed = named.groupBy(F.col("name").alias("b"), F.col("index_id").alias("_other")).agg(F.min("stock_id").alias("id"), F.count(F.lit(1)).alias("n"))
    asking = named.filter("open").select(F.col("name").alias("a"), "index_id").distinct()
    level = pairs.join(asking, "a").join(listed, "b").filter("_other <> index_id").groupBy("a", "index_id", "similarity").agg(
        F.min("id").alias("match_id"), F.sum("n").alias("n_best")
    )
    best = level.groupBy("a", "index_id").agg(F.max(F.struct("similarity", "match_id", "n_best")).alias("m"))
    found = named.filter("open").join(best.withColumnRenamed("a", "name"), ["name", "index_id"])
    return found.select("stock_id", "m.match_id", "m.similarity", "m.n_best")
