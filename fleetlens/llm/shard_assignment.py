"""Assigning rows to shards by jump consistent hashing.

A row's shard depends on its key and on the number of shards alone, with no
ring or lookup table. When a shard is appended, the rows that move (one part
in the new number of shards) all move into the new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key, by the published
    jump consistent hash."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    jumping = np.arange(len(keys))
    while len(jumping):
        state[jumping] = state[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        scale = float(1 << 31) / ((state[jumping] >> np.uint64(33)).astype(np.float64) + 1)
        target = ((shard[jumping] + 1) * scale).astype(np.int64)
        stays = target < shards
        jumping = jumping[stays]
        shard[jumping] = target[stays]
    return shard


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard of a key column of any type that Spark can hash. A null key
    counts as a key of its own."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.arrow_udf("int")
    def shards_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(jump_hash(batch.to_numpy(zero_copy_only=False), shards).astype(np.int32))

    return shards_of(F.xxhash64(key))


def number_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Numbers the rows of every shard from 0 without gaps, in the column
    ``slot``.

    A shard is numbered in blocks, by a hash of the ``order`` columns, so that
    no task holds a whole shard. There are as many blocks per shard as shuffle
    partitions, and one small row per block says where its numbers start.
    """
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), *order), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(shard, "_block")
        .agg(F.count("*").alias("_rows"))
        .select(shard, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(shard, "_block").orderBy(*order)
    return (
        rows.withColumn("_nth", F.row_number().over(within) - 1)
        .join(starts, [shard, "_block"])
        .withColumn(slot, (F.col("_start") + F.col("_nth")).cast("long"))
        .drop("_block", "_nth", "_start")
    )
