"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.bit_filter import BitTable
from ledgerline.llm.storage import join_groups


def _repeated(rows: DataFrame, *key: str) -> BitTable:
    """A table of fixed size over the keys that several rows share."""
    return BitTable(rows.groupBy(*key).count().where("count > 1").select(*key))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (),
                 head: int = 64) -> DataFrame:
    """Every row's ``carry`` columns with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are identical; null counts as empty. Of equal texts
    the row with the largest id stays (of rows that repeat an id and its text, one;
    a null id stays only if its whole group has none). The first passes compare
    lengths and the hash of the first ``head`` characters. Only texts that share
    both with another are hashed whole and shuffled; all others pass straight through.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = {"_id": F.col(id_col), "_size": F.octet_length(text)}
    rows = docs.select(*dict.fromkeys([*carry, id_col, text_col])).withColumns(own)
    rows = _repeated(rows, "_size").mark(rows, "_same_size", "_size")
    rows = rows.withColumn("_start", F.when(F.col("_same_size"), F.xxhash64(F.substring(text, 1, head))))
    rows = _repeated(rows.where("_same_size"), "_size", "_start").mark(rows, "_same_start", "_size", "_start")
    likely = F.col("_same_size") & F.col("_same_start")
    alone = rows.where(~likely).select(*carry, F.col("_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
                                       F.lit(True).alias("kept"))
    hashed = rows.where(likely).withColumn("_hash", F.sha2(text, 256))
    groups = hashed.groupBy("_hash").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    same_row = Window.partitionBy("_hash", "_id").orderBy(F.lit(0))
    copies = join_groups(hashed.select(*carry, "_id", "_hash").withColumn("_nth", F.row_number().over(same_row)), groups, "_hash")
    kept = F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_nth") == 1)
    return alone.unionByName(copies.select(*carry, "keep_id", "group_size", kept.alias("kept")))
