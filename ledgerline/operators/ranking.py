"""Exact global row positions without a single-partition window.

``with_positions`` gives every row its 0-based position in a total order. The
rows are range-partitioned and sorted by Spark, the sorted data is
checkpointed (so both passes below see the same partitions even if an
executor is lost), each partition's row count is gathered (one number per
partition, not per row), and a row's position is the rows in earlier
partitions plus its index inside its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def with_positions(df: DataFrame, order: Sequence[str], descending: bool = False,
                   name: str = "position") -> DataFrame:
    """``df`` with a bigint column ``name``: each row's position in ``order``.

    ``order`` must be a total order (unique keys), so positions are unique.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    sorted_rows = (df.orderBy(*cols)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id())
                   .checkpoint())
    counts = {r["_part"]: r["n"] for r in
              sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(counts)
    starts = dict(zip(parts, [0] + list(accumulate(counts[p] for p in parts))[:-1]))
    # One row per partition: its size is bounded by the partition count, not the data.
    start_rows = spark.createDataFrame([(int(p), int(starts[p])) for p in parts], "_part int, _start bigint")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (sorted_rows.join(F.broadcast(start_rows), "_part")
            .withColumn(name, F.col("_start") + local)
            .drop("_part", "_mono", "_start"))
