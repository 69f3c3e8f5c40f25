"""Loads keep every row: folder tables, capped pages, long quoted numbers, missing statuses and older settlement days."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.store import Cursor, TableStore
from ledgerline.plans import marts, refresh, reports
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.api_pages import fetch_pages
from ledgerline.streaming import jobs as streams


def test_streams_read_files_and_folders_of_files(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/bonus_outbox.parquet").limit(20)
    rows.repartition(2).write.parquet(str(tmp_path / "many/bonus_outbox.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    stream = streams.table_stream(spark, str(tmp_path / "many"), "bonus_outbox", file_pattern="bonus_outbox*.parquet")
    staged = streams.stream_outbox_events(stream, store, str(tmp_path / "checkpoint"))
    assert staged.count() == rows.select("id").distinct().count()


def _api(total: int, cap: int):
    """A made-up service of numbered records that never returns more than ``cap`` at once."""
    def fetch(offset: int, limit: int) -> tuple[int, dict, str]:
        headers = {"X-Request-Id": f"r{offset}", "Date": f"Mon, 01 Jan 2024 00:{offset // 60:02}:{offset % 60:02} GMT"}
        return 200, headers, json.dumps([{"n": k} for k in range(offset, min(total, offset + min(limit, cap)))])
    return fetch


def _landed(pages) -> list:
    return sorted((r["offset"], r["request_id"], r["request_date"], [x["n"] for x in json.loads(r["response"])]) for r in pages.collect())


@pytest.mark.parametrize("total, cap", [(23, 10), (40, 5), (0, 5)])
def test_fetch_gets_every_record_also_of_capped_pages(spark, tmp_path, total, cap):
    landed, offset = fetch_pages(spark, _api(total, cap), TableStore(spark, str(tmp_path)), "records", limit=10, wave=3)
    rows = _landed(landed)
    assert offset == total and [n for r in rows for n in r[3]] == list(range(total))
    assert all(r[1] == f"r{r[0]}" and r[2] == dt.datetime(2024, 1, 1) + dt.timedelta(seconds=r[0]) for r in rows)


def test_resumed_fetch_equals_an_unbroken_one(spark, tmp_path):
    whole, _ = fetch_pages(spark, _api(33, 5), TableStore(spark, str(tmp_path / "whole")), "records", wave=2)
    store = TableStore(spark, str(tmp_path / "broken"))
    fetch_pages(spark, _api(33, 5), store, "records", wave=2, max_waves=2)
    # Stopped after the responses were written and before the offset was.
    store.save_cursor("records", Cursor(last_loaded_offset=5))
    resumed, offset = fetch_pages(spark, _api(33, 5), store, "records", wave=2)
    assert offset == 33 and _landed(resumed) == _landed(whole)


def test_waves_grow_and_leave_landed_pages_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    landed, offset = fetch_pages(spark, _api(300, 5), store, "records", wave=2)
    assert offset == 300 and [n for r in _landed(landed) for n in r[3]] == list(range(300))
    # Waves of 1, 2, 4, 8, 16 and 32 pages reach the end; each only adds files to the one version of the table.
    assert store.version("records_wave") == 6 and store.version("records") == 1


def test_failed_page_stops_the_fetch_but_keeps_the_pages_before(spark, tmp_path):
    good, store = _api(40, 5), TableStore(spark, str(tmp_path))
    def failing(offset: int, limit: int):
        return good(offset, limit) if offset < 10 else (503, {}, "")
    with pytest.raises(RuntimeError, match="offset 10"):
        fetch_pages(spark, failing, store, "records", wave=4)
    assert store.cursor("records").last_loaded_offset == 10


def test_long_quoted_integers_convert_when_they_fit(spark):
    rows = spark.createDataFrame([('{"n": "2147483647"}',), ('{"n": "2147483648"}',), ('{"n": "0000000007"}',)], "body string")
    got = [r[0] for r in rows.select(J.integer(J.parse("body"), "$.n")).collect()]
    assert got == [2147483647, None, 7]


def test_paid_order_without_status_is_reported(spark):
    fact = spark.createDataFrame([("a", "c", 5.0), ("b", "c", 7.0)], "order_key string, courier_id string, total_sum double")
    orders = spark.createDataFrame([("a", None), ("b", "CLOSED")], "order_key string, order_status string")
    fact = fact.withColumn("total_sum", F.col("total_sum").cast("decimal(14,2)"))
    assert [r["order_key"] for r in reports.cancelled_orders_paid(fact, orders).collect()] == ["a"]


def test_settlement_refresh_keeps_days_outside_its_window(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    wh = Warehouse.read(spark, sf_small)
    key = ["restaurant_key", "settlement_date"]
    before = {tuple(r) for r in refresh.publish_settlement_report(store, wh, "2025-03-15").select(*key).collect()}
    refresh.refresh_settlement_report(store, wh, "2025-04-01")
    first, _ = marts.settlement_window("2025-04-01")
    stored = store.read("settlement_report")
    assert before <= {tuple(r) for r in stored.select(*key).collect()}
    assert before and stored.where(F.col("settlement_date") < first).count() > 0


@pytest.mark.parametrize("mart", ["ledger", "settlement"])
def test_refresh_works_out_its_inputs_once(spark, tmp_path, monkeypatch, mart):
    # Made-up orders.
    day = "TIMESTAMP_NTZ '2025-03-03 10:00:00'"
    rows = spark.range(5).selectExpr(
        "CAST(id AS STRING) AS order_key", "'c1' AS courier_id", "'Ann' AS courier_name", "2025 AS settlement_year", "3 AS settlement_month",
        "CAST(100 + id AS DECIMAL(14,2)) AS total", "1L AS lines", "5 AS rate", "CAST(0 AS DECIMAL(14,2)) AS tip_sum", "'r1' AS restaurant_key",
        "'Cafe' AS restaurant_name", f"{day} AS order_ts", f"CAST({day} AS DATE) AS settlement_date", "CAST(0 AS DECIMAL(14,2)) AS bonus_payment",
        "CAST(0 AS DECIMAL(14,2)) AS bonus_grant")
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    wh = SimpleNamespace(dim_couriers=spark.sql("SELECT 1L AS id, 'c1' AS courier_id, 'Ann' AS courier_name"),
                         dim_restaurants=spark.sql("SELECT 1L AS id, 'r1' AS restaurant_id, 'Cafe' AS restaurant_name"))
    monkeypatch.setattr(refresh, f"{mart}_inputs", lambda *_: rows.mapInArrow(seen, rows.schema))
    publish, renew, more = {"ledger": (refresh.publish_courier_ledger, refresh.refresh_courier_ledger, ()),
                            "settlement": (refresh.publish_settlement_report, refresh.refresh_settlement_report, ("2025-03-31",))}[mart]
    store = TableStore(spark, str(tmp_path))
    publish(store, wh, *more)
    before = read.value
    assert renew(store, wh, *more).count() == 1
    assert read.value - before == 5
