"""Finds the companies whose business descriptions are most like each company's own."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_space
from ..sources.store import materialize
from .analytics import salted_top_k

# Tasks receive the comparison by value, so executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Blocks are as many as the root of the descriptions over this number, so that
#: both the copies of a description and the size of a block grow with the root.
BLOCK_FACTOR = 2000
#: Words that a larger share of a block uses are multiplied as a matrix, the others one by one.
COMMON = 0.05
#: Descriptions compared with a whole block at once.
ROWS_AT_ONCE = 64


def described_companies(stocks: DataFrame) -> DataFrame:
    """(stock_id, group_id, words) of each company whose description has a word.

    Listings with one ISIN are one company, that of the lowest stock_id.
    ``group_id`` is the lowest company whose description has the same words
    equally often; the others can share its results."""
    words = F.array_sort(F.transform(F.regexp_extract_all("about", F.lit(WORD), F.lit(0)), F.lower))
    rows = stocks.select("stock_id", "isin_number", words.alias("words")).filter(F.size("words") > 0)
    rows = materialize(rows.withColumn("_text", F.sha2(F.array_join("words", " "), 256)), "descriptions")
    coded = F.coalesce(trim_space("isin_number"), F.lit("")) != ""
    firsts = rows.filter(coded).groupBy("isin_number").agg(F.min("stock_id").alias("stock_id")).select("stock_id")
    companies = rows.join(firsts.unionByName(rows.filter(~coded).select("stock_id")), "stock_id", "left_semi")
    groups = companies.groupBy("_text").agg(F.min("stock_id").alias("group_id"))
    return materialize(companies.join(groups, "_text").select("stock_id", "group_id", "words"), "companies")


def word_weights(companies: DataFrame) -> DataFrame:
    """(id, words, weights) of one description per group, its weights scaled to length 1.

    A word weighs its occurrences times ln(companies / companies that use it).
    Words that all companies use weigh nothing and are left out."""
    total = companies.count()
    held = companies.groupBy("group_id").agg(F.count(F.lit(1)).alias("held"))
    texts = companies.filter("stock_id = group_id").join(held, "group_id")
    counts = texts.select(F.col("group_id").alias("id"), "held", F.explode("words").alias("word"))
    counts = materialize(counts.groupBy("id", "held", "word").agg(F.count(F.lit(1)).alias("times")), "word-counts")
    used = counts.groupBy("word").agg(F.sum("held").alias("used")).filter(F.col("used") < total)
    weight = F.col("times") * F.log(F.lit(total) / F.col("used"))
    own = counts.join(used, "word").select("id", "word", weight.alias("weight")).groupBy("id").agg(
        F.collect_list(F.struct("word", "weight")).alias("own"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    scaled = F.transform("own.weight", lambda w: w / F.col("length"))
    return materialize(own.select("id", F.col("own.word").alias("words"), scaled.alias("weights")), "word-weights")


def block_peers(rows: pa.Table, k: int) -> pa.Table:
    """(id, peer, similarity): for each description with ``asks``, the ``k`` most
    like it of those without, the lower id first among equals."""
    rows = rows.sort_by("id")
    ids, asks = rows["id"].to_numpy(), rows["asks"].to_numpy()
    words = rows["words"].combine_chunks()
    code = words.flatten().dictionary_encode().indices.to_numpy()
    weight = rows["weights"].combine_chunks().flatten().to_numpy()
    of = np.repeat(np.arange(len(ids)), pc.list_value_length(words).to_numpy())
    place = np.where(asks, np.cumsum(asks), np.cumsum(~asks))[of] - 1
    asking, peers = ids[asks], ids[~asks]
    found = [pa.table({"id": ids[:0], "peer": ids[:0], "similarity": np.zeros(0)})]
    if not len(asking) or not len(peers):
        return found[0]

    n_words = code.max() + 1
    used = np.bincount(code[~asks[of]], minlength=n_words)
    common = used > COMMON * len(peers)
    column = np.cumsum(common) - 1
    matrix = np.zeros((common.sum(), len(peers)))
    inside = ~asks[of] & common[code]
    matrix[column[code[inside]], place[inside]] = weight[inside]
    rare = np.flatnonzero(~asks[of] & ~common[code])
    rare = rare[np.argsort(code[rare], kind="stable")]
    used[common] = 0
    begin = np.cumsum(used) - used
    rare_place, rare_weight = place[rare], weight[rare]

    code, weight, place = code[asks[of]], weight[asks[of]], place[asks[of]]
    for start in range(0, len(asking), ROWS_AT_ONCE):
        some = asking[start:start + ROWS_AT_ONCE]
        own = slice(*np.searchsorted(place, [start, start + len(some)]))
        c, w, row = code[own], weight[own], place[own] - start
        left = np.zeros((len(some), len(matrix)))
        left[row[common[c]], column[c[common[c]]]] = w[common[c]]
        alike = left @ matrix
        times = used[c]
        met = np.repeat(begin[c] - np.cumsum(times) + times, times) + np.arange(times.sum())
        np.add.at(alike.reshape(-1), np.repeat(row * len(peers), times) + rare_place[met], np.repeat(w, times) * rare_weight[met])
        itself = np.minimum(np.searchsorted(peers, some), len(peers) - 1)
        alike[peers[itself] == some, itself[peers[itself] == some]] = 0
        least = np.partition(alike, -k, axis=1)[:, -k] if len(peers) > k else np.zeros(len(some))
        # Equals are told after rounding, so all that may round to the least one stay in.
        row, at = np.nonzero(alike >= np.maximum(least - 1.1e-6, 4e-7)[:, None])
        similarity = np.round(alike[row, at], 6)
        order = np.lexsort((-similarity, row))
        row, at, similarity = row[order], at[order], similarity[order]
        best = (np.arange(len(row)) - np.searchsorted(row, row) < k) & (similarity > 0)
        found.append(pa.table({"id": some[row[best]], "peer": peers[at[best]], "similarity": similarity[best]}))
    return pa.concat_tables(found)


def nearest_descriptions(weights: DataFrame, k: int) -> DataFrame:
    """(id, peer, similarity) of the ``k`` other descriptions most like each one.

    Every two descriptions are compared, block by block: a task holds two
    blocks and returns ``k`` peers per description at most, so no list of pairs
    is ever stored. The similarity is rounded to six decimals."""
    blocks = math.ceil(math.sqrt(weights.count() / BLOCK_FACTOR)) or 1
    dealt = weights.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    ).withColumn("asks", F.explode(F.array(F.lit(True), F.lit(False))))
    pair = F.when(F.col("asks"), F.col("block") * blocks + F.col("other")).otherwise(F.col("other") * blocks + F.col("block"))
    dealt = dealt.select(pair.alias("pair"), "asks", "id", "words", "weights").repartition(blocks * blocks, "pair")

    def peers(rows: pa.Table) -> pa.Table:
        return block_peers(rows, k)

    near = dealt.groupBy("pair").applyInArrow(peers, "id long, peer long, similarity double")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "peer")
    return near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k).drop("place")


def comparable_companies(stocks: DataFrame, k: int = 10) -> DataFrame:
    """(stock_id, rank, peer_id, similarity): up to ``k`` companies whose
    descriptions are most like each company's own, the lower id first among equals.

    Similarity is the cosine of the descriptions' word weights, where words
    that few companies use weigh more. Companies with the same words are
    compared once, so a text copied many times adds no pairs. A description
    without a word, or with only words that all companies use, has no peers."""
    companies = described_companies(stocks)
    weights = word_weights(companies)
    itself = weights.select("id").distinct().select("id", F.col("id").alias("peer"), F.lit(1.0).alias("similarity"))
    near = nearest_descriptions(weights, k).unionByName(itself)
    # One more than asked for, since a company isn't its own peer.
    lowest = salted_top_k(companies.select("stock_id", "group_id"), ["group_id"], [F.asc("stock_id")], k + 1)
    lowest = lowest.select(F.col("group_id").alias("peer"), F.col("stock_id").alias("peer_id"))
    best = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("unlike"), "peer_id")))
    best = near.join(lowest, "peer").groupBy(F.col("id").alias("group_id")).agg(F.slice(best, 1, k + 1).alias("best"))
    others = F.slice(F.filter("best", lambda p: p["peer_id"] != F.col("stock_id")), 1, k)
    listed = companies.join(best, "group_id").select("stock_id", F.posexplode(others).alias("at", "p"))
    return listed.select("stock_id", (F.col("at") + 1).alias("rank"), F.col("p.peer_id").alias("peer_id"), (-F.col("p.unlike")).alias("similarity"))
