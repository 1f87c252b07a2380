"""Sessionization of fetch attempts that stays split when one stock is huge.

Rows are range-partitioned on (stock_id, fetched_at), so a stock with a large
share of the rows spreads over several partitions instead of one window
task. Each partition marks where a new session starts and numbers its
sessions locally (vectorized, per Arrow batch of a sorted partition). A
table with one row per partition carries the last row of each partition
across the boundary and turns local numbers into global ones. Sessions are
then an ordinary group-by with map-side partial aggregation.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLAGGED = "stock_id BIGINT, fetched_at TIMESTAMP_NTZ, status INT, _micros BIGINT, _pid INT, _local BIGINT"


def _flag_partition(batches, gap_micros: int):
    """Number the sessions of one sorted partition batch by batch, counting
    its first row as a start; the previous row and the running count are
    carried from one batch to the next."""
    pid = TaskContext.get().partitionId()
    prev_stock, prev_micros, count = None, None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        stock = pdf["stock_id"].to_numpy()
        micros = pdf["_micros"].to_numpy()
        prev_s = np.concatenate([[stock[0] if prev_stock is None else prev_stock], stock[:-1]])
        prev_m = np.concatenate([[micros[0] if prev_micros is None else prev_micros], micros[:-1]])
        start = ~((prev_s == stock) & (micros - prev_m <= gap_micros))
        if prev_stock is None:
            start[0] = True
        local = count + np.cumsum(start)
        count, prev_stock, prev_micros = int(local[-1]), stock[-1], micros[-1]
        out = pdf[["stock_id", "fetched_at", "status", "_micros"]].copy()
        out["_pid"] = pid
        out["_local"] = local.astype("int64")
        yield out


def sessions_of(events: DataFrame, gap_seconds: int, partitions: int | None = None) -> DataFrame:
    """Sessions of (stock_id, fetched_at, status) rows: a new session starts
    when a fetch comes more than ``gap_seconds`` after the stock's previous
    one. Returns stock_id, session_start, session_end (last fetch + gap),
    n_attempts, n_429, n_200."""
    spark = events.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap_micros = gap_seconds * 1_000_000
    ordered = (
        events.select("stock_id", "fetched_at", "status")
        .withColumn("_micros", F.unix_micros(F.col("fetched_at").cast("timestamp")))
        .repartitionByRange(n, "stock_id", "_micros")
        .sortWithinPartitions("stock_id", "_micros")
    )
    flagged = materialize(ordered.mapInPandas(lambda it: _flag_partition(it, gap_micros), _FLAGGED), "sessions")

    # One row per non-empty partition: does its first row continue the
    # previous partition's last session, and how many sessions came before.
    bounds = (
        flagged.groupBy("_pid")
        .agg(F.min(F.struct("stock_id", "_micros")).alias("f"), F.max(F.struct("stock_id", "_micros")).alias("l"),
             F.max("_local").alias("local_n"))
        .select("_pid", F.col("f.stock_id").alias("fs"), F.col("f._micros").alias("fm"),
                F.col("l.stock_id").alias("ls"), F.col("l._micros").alias("lm"), "local_n")
        .orderBy("_pid")
        .collect()
    )
    rows, before, prev = [], 0, None
    for b in bounds:
        continues = prev is not None and prev.ls == b.fs and b.fm - prev.lm <= gap_micros
        rows.append((b._pid, before - (1 if continues else 0)))
        before += b.local_n - (1 if continues else 0)
        prev = b
    offsets = spark.createDataFrame(rows, "_pid INT, _offset BIGINT")
    numbered = flagged.join(F.broadcast(offsets), "_pid").withColumn("_session", F.col("_offset") + F.col("_local"))
    return numbered.groupBy("_session").agg(
        F.first("stock_id").alias("stock_id"),
        F.min("fetched_at").alias("session_start"),
        (F.max("fetched_at") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("status") == 429, 1)).alias("n_429"),
        F.count(F.when(F.col("status") == 200, 1)).alias("n_200"),
    ).drop("_session")
