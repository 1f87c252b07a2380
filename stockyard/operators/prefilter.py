"""Drops rows that a later join or aggregation has no use for, where they are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: so many for each key, but 32 MB at most in all.
BITS_PER_KEY = 64
MOST_BITS = 1 << 28


def likely_members(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` occur in ``keys``, and a few others.

    Each key sets one bit of a bit map, which is sent to every task, so wide
    rows are dropped before any of them moves. Rows pass by chance with a
    probability of about 1 in 64 up to four million keys, and more often with
    more keys; none that occurs in ``keys`` is lost. Callers must bear the
    others. ``keys`` is read twice and should be a written table.
    """
    wanted = BITS_PER_KEY * keys.count()
    bits = 1 << 15
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    spot = F.pmod(F.xxhash64(*columns), F.lit(bits)) + 1
    maps = keys.select(F.bitmap_bucket_number(spot).alias("_bucket"), F.bitmap_bit_position(spot).alias("_bit"))
    maps = maps.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    bit = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("_map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_bucket", F.bitmap_bucket_number(spot))
        .join(F.broadcast(maps), "_bucket")
        .filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
        .select(*rows.columns)
    )
