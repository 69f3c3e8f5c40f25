"""Gapless positions within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions_in_group(rows: DataFrame, group: Sequence[str], key: str, name: str, seed: int = 0) -> DataFrame:
    """``rows`` with a bigint column ``name``: 0, 1, 2 ... within each group, in a seeded random order of ``key``.

    The order is that of a hash. Its leading bits cut each group into buckets that
    are numbered on their own; only the buckets' sizes are summed per group. A group
    may so hold any share of the rows. ``rows`` is read twice and must not change;
    group columns must not be null.
    """
    order = F.xxhash64(F.lit(seed), key)
    dealt = rows.withColumn("_order", order).withColumn("_bucket", F.shiftright("_order", 54))
    sizes = dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_bucket").orderBy("_order", key)
    return (dealt.withColumn("_row", F.row_number().over(within)).join(starts, [*group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_row") - 1).drop("_order", "_bucket", "_row", "_start"))
