"""Bounded batches after a cursor: by id, by change time, by page, by offset.

Incremental loads read the rows after a saved position, at most ``n`` at a
time. The batch edge is found on the narrow key columns alone (a top-``n`` of
keys); the batch itself is then a range filter over the table, which Parquet
min/max statistics can skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.time import lit, ts_lit
from ledgerline.operators.ranking import with_positions
from ledgerline.plans import api

# Batches that one pass of a load takes together; their edges travel in the query plan.
PASS_BATCHES = 4096


def after_key(cols: list[str], values: list) -> F.Column:
    """Rows strictly after ``values`` in the lexicographic order of ``cols``."""
    cond = None
    for c, v in reversed(list(zip(cols, values))):
        col, val = F.col(c), lit(v)
        cond = col > val if cond is None else (col > val) | ((col == val) & cond)
    return cond


def through_key(cols: list[str], values: list) -> F.Column:
    """Rows at or before ``values`` in the lexicographic order of ``cols``."""
    return ~after_key(cols, values)


def batch_edge(df: DataFrame, cols: list[str], n: int | None) -> list | None:
    """The greatest key among the first ``n`` distinct keys of ``df``; None when empty.

    Without ``n`` the edge is the greatest key overall.
    """
    keys = df.select(*cols).distinct()
    if n is None:
        row = keys.orderBy(*[F.col(c).desc() for c in cols]).limit(1).collect()
    else:
        first = keys.orderBy(*cols).limit(n)
        row = first.orderBy(*[F.col(c).desc() for c in cols]).limit(1).collect()
    return list(row[0]) if row else None


def next_batches(pending: DataFrame, keys: list[str], n: int | None, most: int) -> tuple[list[Row], F.Column]:
    """The next batches in key order, ``n`` distinct keys each and at most ``most``, found in one pass.

    Returns the number of keys (``n``) and the least and greatest key (``lo``, ``hi``)
    of each batch, and a column that tells which batch, from 0, a row up to the last
    ``hi`` belongs to. Without ``n`` one batch takes all. Rows without a first key are in none.
    """
    distinct = pending.select(*keys).where(F.col(keys[0]).isNotNull()).distinct()
    if n is None:
        placed = distinct.withColumn("_batch", F.lit(0))
    else:
        placed = with_positions(distinct, keys).where(F.col("position") < most * n).withColumn("_batch", F.floor(F.col("position") / n))
    key = F.struct(*keys)
    found = placed.groupBy("_batch").agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")).orderBy("_batch").collect()
    # A binary search: as long as the edge a step ahead lies below the row's key, its batch is beyond it.
    edges = F.array(*[F.struct(*[lit(v).alias(k) for k, v in zip(keys, b["hi"])]) for b in found[:-1]])
    steps = [1 << b for b in reversed(range(len(found).bit_length()))]
    batch = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) < key, at + step).otherwise(at))
    return found, batch if len(found) > 1 else F.lit(0)


def next_batch_by_id(outbox: DataFrame, cursor: int, n: int) -> DataFrame:
    """The ``n`` distinct rows with the smallest ids above ``cursor``, repeats once."""
    pending = outbox.where(F.col("id") > F.lit(cursor))
    edge = batch_edge(pending, ["id"], n)
    if edge is None:
        return pending.limit(0)
    return pending.where(F.col("id") <= F.lit(edge[0])).distinct()


def next_batch_by_ts(docs: DataFrame, cursor_ts, cursor_key: str | None, n: int) -> DataFrame:
    """First ``n`` distinct document rows after ``(cursor_ts, cursor_key)``.

    Rows are ordered by ``update_ts``, ``object_id`` and then ``object_value``;
    rows sharing a time and id but differing in value each count.
    """
    if cursor_key is None:
        after = F.col("update_ts") > ts_lit(cursor_ts)
    else:
        after = after_key(["update_ts", "object_id"], [cursor_ts, cursor_key])
    return (docs.select("object_id", "update_ts", "object_value").where(after).distinct()
            .orderBy("update_ts", "object_id", "object_value").limit(n))


def pages_after(pages: DataFrame, cursor_date, cursor_request: str | None) -> DataFrame:
    """Pages strictly after ``(cursor_date, cursor_request)`` in fetch order."""
    date = ts_lit(cursor_date)
    if cursor_request is None:
        return pages.where(F.col("request_date") > date)
    return pages.where((F.col("request_date") > date)
                       | ((F.col("request_date") == date) & (F.col("request_id") > F.lit(cursor_request))))


def limit_shredded_pages(pages: DataFrame, cursor_date, cursor_request: str | None, n: int) -> DataFrame:
    """Records of the next ``n`` whole array pages after the cursor; no page is split."""
    arrays = api.array_pages(pages_after(pages, cursor_date, cursor_request))
    edge = batch_edge(arrays, ["request_date", "request_id"], n)
    if edge is None:
        chosen = arrays.limit(0)
    else:
        chosen = arrays.where(through_key(["request_date", "request_id"], edge))
    r = F.col("record")
    return (api.page_elements(chosen)
            .select("request_id", F.col("position").cast("int").alias("position"),
                    J.text(r, "$.delivery_id").alias("delivery_id"),
                    J.text(r, "$.order_id").alias("order_id"),
                    J.text(r, "$.courier_id").alias("courier_id")))


def page_by_offset(records: DataFrame, offset: int, limit: int, direction: str = "asc") -> DataFrame:
    """One sorted slice of delivery records, as the deliveries API serves it.

    ``records`` are the current delivery records (one per delivery id). Each
    row carries its 0-based position in the full ordering.
    """
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    ranked = with_positions(
        records.select("delivery_id", "order_id", "courier_id",
                       F.col("delivery_ts_text").alias("delivery_ts"), F.col("rate_text").alias("rate")),
        ["delivery_id"], descending=direction == "desc")
    return (ranked.where(F.col("position").between(offset, offset + limit - 1))
            .select("position", "delivery_id", "order_id", "courier_id", "delivery_ts", "rate"))
