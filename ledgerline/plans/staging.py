"""Incremental staging loads with saved cursors.

Three cursor kinds, one per source system:

* loyalty tables by source id (``last_loaded_id``, initially -1);
* documents by change time, as the pair ``(update_ts, object_id)`` at full
  precision, so rows sharing a second at a batch edge are neither lost nor
  read twice (initially 2022-01-01 00:00:00);
* API pages by records received (``last_loaded_offset``, initially 0), with
  the fetch position ``(request_date, request_id)`` of the last landed page
  kept under ``<workflow>.position``.

A load cuts all pending rows into batches in one pass and appends them together,
each row under its batch's number, so its cost follows the rows and not the
number of batches. Batches are appended before the cursor is saved, so a stop
between the two replays them; readers get one row per key, so a replay changes
nothing. ``compact_staging`` merges the batches now and then. Only cursor values
and per-batch counts come back to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.time import ts_lit
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.store import Cursor, KeyedTable, TableStore
from ledgerline.plans import api, documents
from ledgerline.sources.batches import PASS_BATCHES, after_key, next_batches, through_key

DEFAULT_BATCH = 10000
DEFAULT_ID = -1
DEFAULT_TS = dt.datetime(2022, 1, 1)
DEFAULT_OFFSET = 0

# Schema of each staged table.
STAGED_SCHEMAS = {
    "loyalty_ranks": "id int, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    "loyalty_users": "id bigint, order_user_id string",
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "order_docs": "object_id string, update_ts timestamp_ntz, object_value string",
    "restaurant_docs": "object_id string, update_ts timestamp_ntz, object_value string",
    "user_docs": "object_id string, update_ts timestamp_ntz, object_value string",
    "delivery_pages": "request_id string, request_date timestamp_ntz, response string, record_count int",
    "courier_pages": "request_id string, request_date timestamp_ntz, response string, record_count int",
}


def _staged_table(name: str) -> KeyedTable:
    if name.endswith("_pages"):
        return KeyedTable(name, ("response",), ("request_date", "request_id"), STAGED_SCHEMAS[name])
    if name.endswith("_docs"):
        return KeyedTable(name, ("object_id",), ("update_ts", "original_value"), f"{STAGED_SCHEMAS[name]}, original_value string")
    return KeyedTable(name, ("id",), ("batch",), STAGED_SCHEMAS[name])


STAGED = {name: _staged_table(name) for name in STAGED_SCHEMAS}
# Rows that could not be staged, by the table they were meant for.
REJECT_SCHEMAS = {name: "source string, request_id string, request_date timestamp_ntz, reason string" if name.endswith("_pages")
                  else STAGED_SCHEMAS[name] for name in STAGED_SCHEMAS}
# The column whose calendar month deals a table's history to batches.
MONTH_OF = {"bonus_outbox": "event_ts", "order_docs": "update_ts", "user_docs": "update_ts", "restaurant_docs": "update_ts",
            "delivery_pages": "request_date", "courier_pages": "request_date"}


def read_staged(store: TableStore, name: str) -> DataFrame:
    """A staged table as readers get it: one row per key."""
    columns = [c.split(" ")[0] for c in STAGED_SCHEMAS[name].split(", ")]
    return STAGED[name].read(store).select(*columns)


def read_rejects(store: TableStore, name: str) -> DataFrame:
    """The distinct rows that could not be staged."""
    return store.read(f"{name}_rejects", REJECT_SCHEMAS[name]).distinct()


def _next_batch(store: TableStore, workflow: str) -> int:
    saved = store.cursor(f"{workflow}.batch")
    return saved.last_loaded_id + 1 if saved else 1


@dataclass(frozen=True)
class BatchReport:
    batch_no: int
    row_count: int
    min_key: object
    max_key: object


def _land(store: TableStore, name: str, rows: DataFrame, batch: Column) -> None:
    """Append raw rows in their staged form, one row per key and batch; rows that cannot be staged are left out."""
    if name.endswith("_pages"):
        rows = api.accepted_pages(rows)
    elif name.endswith("_docs"):
        # The canonical text is made of the winning versions alone, after the shuffle.
        versions = documents.valid_versions(rows).withColumn("batch", batch.cast("bigint"))
        latest = latest_per_key(versions, ["object_id", "batch"], ["update_ts", "object_value"]).withColumnRenamed("object_value", "original_value")
        rows, batch = latest.withColumn("object_value", J.canonical(J.parse("original_value"))), F.col("batch")
    STAGED[name].land(store, rows, batch)


def _pass_size(done: list[BatchReport], max_batches: int | None) -> int:
    return PASS_BATCHES if max_batches is None else min(PASS_BATCHES, max_batches - len(done))


def load_by_id(store: TableStore, workflow: str, source: DataFrame, table: str,
               batch_size: int | None = DEFAULT_BATCH, max_batches: int | None = None) -> list[BatchReport]:
    """Load ``source`` into staging ``table`` by ascending id until a batch is empty."""
    columns = STAGED[table].columns
    reports: list[BatchReport] = []
    while most := _pass_size(reports, max_batches):
        saved = store.cursor(workflow)
        cursor = saved.last_loaded_id if saved and saved.last_loaded_id is not None else DEFAULT_ID
        pending = source.select(*columns).where(F.col("id") > F.lit(cursor))
        found, place = next_batches(pending, ["id"], batch_size, most)
        if not found:
            break
        last, number = found[-1]["hi"]["id"], _next_batch(store, workflow)
        _land(store, table, pending.where(F.col("id") <= F.lit(last)), place + number)
        store.save_cursors({workflow: Cursor(last_loaded_id=int(last)),
                            f"{workflow}.batch": Cursor(last_loaded_id=number + len(found) - 1)})
        reports += [BatchReport(len(reports) + k, b["n"], b["lo"]["id"], b["hi"]["id"]) for k, b in enumerate(found, 1)]
    return reports


def _position(store: TableStore, workflow: str) -> Cursor | None:
    return store.cursor(f"{workflow}.position")


def _rows_after(df: DataFrame, keys: list[str], position: Cursor | None) -> DataFrame:
    if position is None:
        return df
    return df.where(after_key(keys, [position.last_loaded_ts, position.last_loaded_key]))


def load_documents(store: TableStore, workflow: str, docs: DataFrame, table: str,
                   batch_size: int | None = DEFAULT_BATCH, max_batches: int | None = None) -> list[BatchReport]:
    """Land document versions by ``(update_ts, object_id)`` until caught up.

    A batch never ends inside a group of rows sharing ``(update_ts,
    object_id)``. Unparsable versions go to ``<table>_rejects``. The saved
    cursor is the greatest ``(update_ts, object_id)`` of a usable version;
    the read position, which also passes unusable rows, is kept apart.
    """
    reports: list[BatchReport] = []
    keys = ["update_ts", "object_id"]
    while most := _pass_size(reports, max_batches):
        pending = _rows_after(docs.select(*documents.DOCUMENT_COLUMNS), keys, _position(store, workflow))
        found, place = next_batches(pending, keys, batch_size, most)
        if not found:
            break
        edge, number = list(found[-1]["hi"]), _next_batch(store, workflow)
        rows = pending.where(through_key(keys, edge))
        _land(store, table, rows, place + number)
        store.append(f"{table}_rejects", documents.rejected_versions(rows))
        landed = STAGED[table].landed(store).where((F.col("batch") >= number) & through_key(keys, edge))
        best = landed.agg(F.max(F.struct(*keys))).first()[0]
        cursor = store.cursor(workflow) or Cursor(last_loaded_ts=DEFAULT_TS)
        if best is not None and (cursor.last_loaded_key is None
                                 or (best[0], best[1]) > (cursor.last_loaded_ts, cursor.last_loaded_key)):
            cursor = Cursor(last_loaded_ts=best[0], last_loaded_key=best[1])
        versions = rows.select(*keys, F.sha2("object_value", 256).alias("digest")).distinct()
        counts = {r["batch"]: r["count"] for r in versions.groupBy(place.alias("batch")).count().collect()}
        store.save_cursors({workflow: cursor, f"{workflow}.batch": Cursor(last_loaded_id=number + len(found) - 1),
                            f"{workflow}.position": Cursor(last_loaded_ts=edge[0], last_loaded_key=edge[1])})
        reports += [BatchReport(len(reports) + k + 1, counts.get(k, 0), None, tuple(b["hi"])) for k, b in enumerate(found)]
    return reports


def load_pages(store: TableStore, workflow: str, pages: DataFrame, table: str,
               batch_size: int | None = DEFAULT_BATCH, max_batches: int | None = None) -> list[BatchReport]:
    """Land API responses in fetch order, deduplicated by body, until caught up.

    ``batch_size`` bounds the number of pages per batch. The offset cursor
    advances by the records of every non-empty array page received, repeats
    included, since that is how far the API was read. Responses that are not
    arrays go to ``<table>_rejects``.
    """
    reports: list[BatchReport] = []
    keys = ["request_date", "request_id"]
    while most := _pass_size(reports, max_batches):
        pending = _rows_after(pages.select(*api.PAGE_COLUMNS), keys, _position(store, workflow))
        found, place = next_batches(pending, keys, batch_size, most)
        if not found:
            break
        edge, number = list(found[-1]["hi"]), _next_batch(store, workflow)
        rows = pending.where(through_key(keys, edge))
        _land(store, table, rows, place + number)
        store.append(f"{table}_rejects", api.rejected_responses(rows, workflow))
        received = {r["batch"]: r for r in api.array_pages(rows).groupBy(place.alias("batch")).agg(
            F.sum(F.array_size(J.array_of(J.parse("response"), "$"))).alias("n"), F.count(F.lit(1)).alias("pages")).collect()}
        saved = store.cursor(workflow)
        before = saved.last_loaded_offset if saved and saved.last_loaded_offset is not None else DEFAULT_OFFSET
        store.save_cursors({workflow: Cursor(last_loaded_offset=int(before + sum(r["n"] for r in received.values()))),
                            f"{workflow}.batch": Cursor(last_loaded_id=number + len(found) - 1),
                            f"{workflow}.position": Cursor(last_loaded_ts=edge[0], last_loaded_key=edge[1])})
        reports += [BatchReport(len(reports) + k + 1, received[k]["pages"] if k in received else 0, None, tuple(b["hi"]))
                    for k, b in enumerate(found)]
    return reports


ID_WORKFLOWS = ("loyalty_ranks", "loyalty_users", "bonus_outbox")
TS_WORKFLOWS = ("order_docs", "restaurant_docs", "user_docs")
OFFSET_WORKFLOWS = ("delivery_pages", "courier_pages")


def land_history(store: TableStore, name: str, rows: DataFrame) -> None:
    """Land a table's history as one batch per calendar month, all in one pass over ``rows``.

    Months are numbered in order of time. A document or a body seen in several
    months is landed once in each.
    """
    _land(store, name, rows, F.year(MONTH_OF[name]) * 12 + F.month(MONTH_OF[name]))


def compact_staging(store: TableStore, names: Sequence[str], labels: dict[str, str] | None = None) -> DataFrame:
    """Compact staged tables; per table its batches, the rows they landed and the rows that are left."""
    reports = []
    for name in names:
        table = STAGED[name]
        # Whole bodies are told apart by a digest, so that counting does not shuffle them.
        keys = [F.unhex(F.sha2(k, 256)).alias(k) if k == "response" else k for k in table.keys]
        landed = table.landed(store).select("batch", *keys).groupBy("batch", *table.keys).agg(F.lit(1).alias("one")).agg(
            F.countDistinct("batch").alias("batches"), F.count("one").alias("landed_rows")).first()
        table.compact(store)
        kept = store.read(name).count()
        reports.append(((labels or {}).get(name, name), landed["batches"], landed["landed_rows"], kept))
    return store.spark.createDataFrame(reports, "table_name string, batches bigint, landed_rows bigint, kept_rows bigint")


def cursor_report(store: TableStore, workflows: list[str]) -> DataFrame:
    """Saved cursor of each workflow, with the kind's default where never saved.

    Only the column of the workflow's own cursor kind is filled.
    """
    spark = store.spark
    known = spark.createDataFrame([(w,) for w in workflows], "workflow_key string")
    saved = store.cursors()
    w = F.col("workflow_key")
    is_id, is_ts, is_offset = w.isin(*ID_WORKFLOWS), w.isin(*TS_WORKFLOWS), w.isin(*OFFSET_WORKFLOWS)
    return (known.join(saved, "workflow_key", "left")
            .select("workflow_key",
                    F.when(is_id, F.coalesce("last_loaded_id", F.lit(DEFAULT_ID).cast("bigint")))
                    .alias("last_loaded_id"),
                    F.when(is_ts, F.coalesce("last_loaded_ts", ts_lit(DEFAULT_TS)))
                    .alias("last_loaded_ts"),
                    F.when(is_ts, F.col("last_loaded_key")).alias("last_loaded_key"),
                    F.when(is_offset, F.coalesce("last_loaded_offset", F.lit(DEFAULT_OFFSET).cast("bigint")))
                    .alias("last_loaded_offset")))
