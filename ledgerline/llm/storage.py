"""Intermediate tables in the cluster's shared folder, and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows to one row per group, however many rows one group holds.

    An aggregate leaves its result partitioned by ``key``. Joining on a second,
    derived key as well makes Spark exchange both sides anew for this join, and
    adaptive execution can then split a partition that one hot key fills.
    """
    left = rows.withColumn("_spread", F.xxhash64(key))
    right = groups.withColumn("_spread", F.xxhash64(key))
    return left.join(right, [key, "_spread"], how).drop("_spread")
