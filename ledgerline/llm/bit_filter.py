"""Bloom filters built and read by DataFrame functions alone.

Spark aggregates a filter 64 bits at a time, so its size follows the number of bits
asked for and never the number of rows. A ``BitFilter`` is a literal: small enough for a
query plan, and read without a join. A ``BitTable`` is a table of at most bits / 64 rows,
which its size bound allows to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def bit_words(positions: DataFrame, bits: int) -> np.ndarray:
    """``bits`` bits as 64-bit words, with those named by the one bigint column of ``positions`` set."""
    at = F.col(positions.columns[0])
    words = (positions.select(F.shiftright(at, 6).alias("word"), F.expr(f"shiftleft(1L, CAST({positions.columns[0]} & 63 AS INT))").alias("bit"))
             .where("word IS NOT NULL").groupBy("word").agg(F.bit_or("bit").alias("set")).collect())
    out = np.zeros(-(-bits // 64), np.int64)
    for row in words:
        out[row["word"]] = row["set"]
    return out


@dataclass(frozen=True)
class BitFilter:
    """Holds every key it was built from, and others with a chance that falls with its size."""

    data: bytes
    bits: int
    hashes: int
    seed: int

    @classmethod
    def build(cls, keys: DataFrame, bits: int, hashes: int = 1, seed: int = 0) -> BitFilter:
        """A filter over the rows of ``keys``, all columns together."""
        empty = cls(b"", bits, hashes, seed)
        places = F.explode(F.array(*[empty._place(keys.columns, k) for k in range(hashes)]))
        return cls(bit_words(keys.select(places.alias("at")), bits).tobytes(), bits, hashes, seed)

    def _place(self, columns: list, k: int | Column) -> Column:
        return F.pmod(F.xxhash64(*columns, F.lit(self.seed), F.lit(k)), F.lit(self.bits).cast("bigint"))

    def holds(self, *columns: str | Column) -> Column:
        """Whether the key may be in the filter; false is certain."""
        def is_set(k: int | Column) -> Column:
            place = self._place(list(columns), k)
            byte = F.substr(F.lit(self.data), (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
            return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(F.lit(7)).cast("int")) == 1

        return is_set(0) if self.hashes == 1 else F.forall(F.sequence(F.lit(0), F.lit(self.hashes - 1)), is_set)


class BitTable:
    """One hashed bit per key: finds every key it was built from, and few others until it fills up."""

    def __init__(self, keys: DataFrame, bits: int = 1 << 22):
        self.bits = bits
        at = self._place(keys.columns)
        placed = keys.select(F.shiftright(at, 6).alias("_word"), self._bit(at).alias("_bit"))
        self.words = stored(placed.groupBy("_word").agg(F.bit_or("_bit").alias("_set")), "bits")

    def _place(self, columns: list[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self.bits).cast("bigint"))

    @staticmethod
    def _bit(at: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(F.lit(63)).cast("int"))

    def mark(self, rows: DataFrame, name: str, *columns: str) -> DataFrame:
        """``rows`` with a boolean column: whether the key may be among those given."""
        at = self._place(list(columns))
        found = rows.withColumn("_word", F.shiftright(at, 6)).join(F.broadcast(self.words), "_word", "left")
        return found.withColumn(name, F.coalesce(F.col("_set").bitwiseAND(self._bit(at)) != 0, F.lit(False))).drop("_word", "_set")
