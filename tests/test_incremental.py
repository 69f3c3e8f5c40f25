"""Incremental and streamed loads equal a full rebuild, and replays change nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import worked_example as X
from builders import doc, page
from ledgerline.operators.store import TableStore
from ledgerline.sources.tables import ARRIVAL_COLUMN, RAW_SCHEMAS, RawTables
from ledgerline.streaming import jobs as streams


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    folder = X.build(spark, str(tmp_path_factory.mktemp("example")))
    return RawTables.read(spark, folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _slice(raw: RawTables, start, end) -> RawTables:
    cut = {}
    for name, col in ARRIVAL_COLUMN.items():
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col(col) >= F.lit(start))
        if end is not None:
            cond = cond & (F.col(col) < F.lit(end))
        cut[name] = raw.table(name).where(cond)
    return replace(raw, **cut)


def _land_files(spark, raw: RawTables, root: str, parts: int) -> str:
    """Write each table as ``parts`` files in arrival order under ``root/<table>``."""
    for name, col in ARRIVAL_COLUMN.items():
        df = raw.table(name)
        rows = df.orderBy(col).collect()
        step = max(1, -(-len(rows) // parts))
        for i in range(0, max(len(rows), 1), step):
            spark.createDataFrame(rows[i:i + step], RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
                f"{root}/{name}")
    return root


def test_stream_keeps_newest_document_version(spark, tmp_path):
    schema = RAW_SCHEMAS["order_docs"]
    newer = doc("o1", "2024-01-02 00:00:00", {"_id": "o1", "final_status": "CLOSED"})
    older = doc("o1", "2024-01-01 00:00:00", {"_id": "o1", "final_status": "OPEN"})
    broken = doc("o2", "2024-01-03 00:00:00", '{"_id": ')  # made-up truncated body
    for rows in ([newer], [older, broken]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    store = TableStore(spark, str(tmp_path / "state"))
    out = streams.stream_document_changes(streams.table_stream(spark, str(tmp_path / "in"), "order_docs"),
                                          store, str(tmp_path / "ck"))
    rows = out.collect()
    assert len(rows) == 1 and '"CLOSED"' in rows[0].object_value
    assert [r.object_id for r in store.read("order_docs_rejects").collect()] == ["o2"]


def test_delivery_stream_appends_and_keeps_the_latest_record(spark, tmp_path):
    # Made-up responses: d1 is fetched again with another rate, one body is an error, one record has no valid rate.
    record = {"order_id": "o1", "courier_id": "c1", "address": "A", "delivery_ts": "2024-01-01 10:00:00", "sum": 5, "tip_sum": 1}
    pages = [page("q3", "2024-01-03", [{**record, "delivery_id": "d1", "rate": 5}]), page("q1", "2024-01-01", [{**record, "delivery_id": "d1", "rate": 3}]),
             page("q2", "2024-01-02", [{**record, "delivery_id": "d2", "rate": "x"}]), page("q4", "2024-01-04", {"error": 503})]
    for one in pages:
        spark.createDataFrame([one], RAW_SCHEMAS["delivery_pages"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    store = TableStore(spark, str(tmp_path / "state"))
    for _ in range(2):
        found = streams.stream_delivery_pages(streams.table_stream(spark, str(tmp_path / "in"), "delivery_pages"), store, str(tmp_path / "ck"))
        assert [(r.delivery_id, r.rate) for r in found.collect()] == [("d1", 5)]
    assert [r.request_id for r in store.read("delivery_rejects").collect()] == ["q4"]
    # Four micro-batches went into one version of the record table.
    assert store.version("delivery_records") == 1


def test_small_files_share_a_micro_batch(spark, tmp_path):
    # Made-up versions, each landed as a file of its own.
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        spark.createDataFrame([doc("o1", day, {"_id": "o1", "day": day})], RAW_SCHEMAS["order_docs"]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in"))
    stream = streams.table_stream(spark, str(tmp_path / "in"), "order_docs", bytes_per_trigger=streams.BATCH_BYTES)
    out = streams.stream_document_changes(stream, TableStore(spark, str(tmp_path / "state")), str(tmp_path / "ck"))
    assert [r.update_ts for r in out.collect()] == [dt.datetime(2024, 1, 3)]
    assert len([f for f in (tmp_path / "ck" / "commits").iterdir() if f.name.isdigit()]) == 1
