"""Shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.positions import positions_in_group
from ledgerline.llm.storage import stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each 64-bit key.

    Every key jumps through the shard counts at which it would have moved; the last
    jump within ``shards`` is its place. With one shard more, a key stays or moves to the new one.
    """
    state = keys.astype(np.uint64)
    place = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        place[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = np.minimum((place[moving] + 1) * step, 2.0**62).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return place


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a stable key of any type; null is a key like any other."""
    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, key: str, shards: int, name: str = "assignment") -> DataFrame:
    """``docs`` with ``shard``, ``slot`` (0, 1, 2 ... within the shard) and ``grown_shard``, the shard if there were one more.

    Only the key and the number of shards decide, so repeated keys share a shard.
    ``docs`` is written once to the shared folder; pass the columns to keep.
    """
    placed = stored(docs.withColumn("shard", shard_of(F.col(key), shards))
                    .withColumn("grown_shard", shard_of(F.col(key), shards + 1)), name)
    return positions_in_group(placed, ["shard"], key, "slot")
