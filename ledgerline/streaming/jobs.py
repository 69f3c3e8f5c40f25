"""Structured Streaming jobs: raw tables read as file streams, merged per micro-batch.

Every job reads Parquet files as they land in a folder, applies each
micro-batch with ``foreachBatch`` as an idempotent merge into versioned
tables, and records progress in a streaming checkpoint. A micro-batch that is
replayed after a failure, or a restart from the checkpoint, merges the same
rows again and changes nothing. No watermark is set and no stream state is
kept: rows are never dropped for being late, and what a merge needs (latest
versions, pending lines) lives in tables.

Jobs run with ``trigger(availableNow=True)``: they consume what has landed,
in as many micro-batches as the file limit per trigger allows, and stop.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.store import KeyedTable, TableStore
from ledgerline.plans import api, dimensions, documents
from ledgerline.plans.incremental import SalesLoader
from ledgerline.plans.staging import STAGED, read_staged
from ledgerline.sources.tables import RAW_SCHEMAS, RawTables


# Bytes of landed files that one micro-batch of a job takes from each input.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1,
                 file_pattern: str | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of the Parquet files landing in ``folder``.

    ``file_pattern`` selects the table when several share the folder (for example
    ``'bonus_outbox*.parquet'``). What it matches may be files or folders of files.
    With ``bytes_per_trigger`` micro-batches are cut by size, so that their number
    follows the data and not the number of files it landed in.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option(*limit)
    return reader.parquet(f"{folder}/{file_pattern}" if file_pattern else folder)


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_outbox_events(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Stage the loyalty event log from a stream, one row per event id."""
    def land(batch: DataFrame, epoch: int) -> None:
        STAGED["bonus_outbox"].land(store, batch, epoch)

    _run(stream, checkpoint, land)
    return read_staged(store, "bonus_outbox")


def stream_document_changes(stream: DataFrame, store: TableStore, checkpoint: str,
                            table: str = "order_docs") -> DataFrame:
    """Apply streamed document versions to staging, latest version per document.

    A version arriving after a newer one never replaces it: staged rows and
    incoming versions compete under the same ordering. Unparsable versions
    are kept in ``<table>_rejects``.
    """
    def land(batch: DataFrame, epoch: int) -> None:
        STAGED[table].land(store, documents.landed_documents(batch), epoch)
        store.append(f"{table}_rejects", documents.rejected_versions(batch))

    _run(stream, checkpoint, land)
    return read_staged(store, table)


_FETCHED = "request_date timestamp_ntz, request_id string, position int"
_FETCH_ORDER = ("request_date", "request_id", "position")
DELIVERY_RECORDS = KeyedTable(
    "delivery_records", ("delivery_id",), _FETCH_ORDER,
    f"delivery_id string, {_FETCHED}, order_id string, courier_id string, address string, delivery_ts timestamp_ntz, rate int, "
    "sum decimal(14,2), tip_sum decimal(14,2), delivery_ts_text string, rate_text string, delivery_ts_missing boolean, "
    "rate_missing boolean, sum_missing boolean, tip_sum_missing boolean, address_missing boolean, order_id_missing boolean, "
    "courier_id_missing boolean, delivery_ts_raw string, rate_raw string, sum_raw string, tip_sum_raw string")
COURIER_RECORDS = KeyedTable("courier_records", ("courier_id",), _FETCH_ORDER,
                             f"courier_id string, {_FETCHED}, courier_name string, name_missing boolean")
REJECTS = "source string, request_id string, request_date timestamp_ntz, reason string"


def stream_delivery_pages(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Maintain the delivery dimension from streamed deliveries API responses.

    A micro-batch only appends its records and rejects, so it costs what it holds.
    The dimension is brought up to date once everything that has landed is consumed.
    Rejected responses go to ``delivery_rejects``; current records that fail
    typing or ranges are kept in ``delivery_quarantine``.
    """
    def land(batch: DataFrame, epoch: int) -> None:
        DELIVERY_RECORDS.land(store, api.delivery_records(batch), epoch)
        store.append("landed_delivery_rejects", api.rejected_responses(batch, "deliveries"))

    _run(stream, checkpoint, land)
    records = store.write("current_deliveries", DELIVERY_RECORDS.read(store))
    store.write("delivery_quarantine", dimensions.quarantined_deliveries(records))
    store.write("delivery_rejects", store.read("landed_delivery_rejects", REJECTS).distinct())
    return store.write("dim_deliveries", dimensions.dim_deliveries(records))


def stream_courier_pages(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Maintain the courier dimension from streamed couriers API responses, as ``stream_delivery_pages`` does; the latest name counts."""
    def land(batch: DataFrame, epoch: int) -> None:
        COURIER_RECORDS.land(store, api.courier_records(batch), epoch)
        store.append("landed_courier_rejects", api.rejected_responses(batch, "couriers"))

    _run(stream, checkpoint, land)
    store.write("courier_rejects", store.read("landed_courier_rejects", REJECTS).distinct())
    return store.write("dim_couriers", dimensions.dim_couriers(COURIER_RECORDS.read(store)))


# The six tables feeding the sales fact, normalised to one stream schema.
SALES_INPUTS = ("bonus_outbox", "order_docs", "user_docs", "restaurant_docs", "delivery_pages", "courier_pages")

_COMMON = {
    "bonus_outbox": ("id", "event_ts", "event_type", "event_value"),
    "order_docs": (None, "update_ts", "object_id", "object_value"),
    "user_docs": (None, "update_ts", "object_id", "object_value"),
    "restaurant_docs": (None, "update_ts", "object_id", "object_value"),
    "delivery_pages": (None, "request_date", "request_id", "response"),
    "courier_pages": (None, "request_date", "request_id", "response"),
}


def _normalised(df: DataFrame, table: str) -> DataFrame:
    ident, ts, key, body = _COMMON[table]
    return df.select(F.lit(table).alias("source_table"),
                     (F.col(ident) if ident else F.lit(None).cast("bigint")).alias("id"),
                     F.col(ts).alias("ts"), F.col(key).alias("key"), F.col(body).alias("body"))


def _split(batch: DataFrame, spark: SparkSession) -> RawTables:
    """Turn one micro-batch of the combined stream back into raw tables."""
    parts = {}
    for table in SALES_INPUTS:
        ident, ts, key, body = _COMMON[table]
        named = {"id": ident, "ts": ts, "key": key, "body": body}
        wanted = [c.split(" ")[0] for c in RAW_SCHEMAS[table].split(", ")]
        by_name = {v: k for k, v in named.items() if v}
        parts[table] = (batch.where(F.col("source_table") == table)
                        .select(*[F.col(by_name[c]).alias(c) for c in wanted]))
    return replace(RawTables.empty(spark), **parts)


def sales_stream(spark: SparkSession, streams: dict[str, DataFrame]) -> DataFrame:
    """One stream carrying rows of all six inputs, tagged with their table."""
    out = None
    for table in SALES_INPUTS:
        part = _normalised(streams[table], table)
        out = part if out is None else out.unionByName(part)
    return out


def stream_sales_fact(stream: DataFrame, loader: SalesLoader, checkpoint: str,
                      events_per_batch: int | None = None) -> DataFrame:
    """Maintain the sales fact from the combined input stream.

    Each micro-batch lands its rows and then applies queued events; lines
    whose parents have not arrived wait in the loader's pending table.
    """
    spark = loader.spark

    def merge(batch: DataFrame, epoch: int) -> None:
        loader.land(_split(batch, spark))
        loader.advance(events_per_batch)

    _run(stream, checkpoint, merge)
    return loader.fact()

