"""Bounded batches keep edge ties whole, and positions are exact without one partition."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import doc, page, write_tables
from ledgerline import jobs
from ledgerline.operators.ranking import with_positions
from ledgerline.operators.store import TableStore
from ledgerline.plans import documents, staging
from ledgerline.sources import batches
from ledgerline.sources.tables import RAW_SCHEMAS, RawTables


def test_positions_match_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    ranked = with_positions(df, ["k"])
    assert ranked.where(F.col("position") != F.col("k")).count() == 0
    desc = with_positions(df, ["k"], descending=True)
    assert desc.where(F.col("position") != 4999 - F.col("k")).count() == 0


def test_ts_batches_never_split_a_tie(spark, tmp_path):
    # Made-up versions: o1 has two different versions in the same second, at the batch edge.
    rows = [doc("o0", "2024-01-01 02:00:00", {"_id": "o0"}),
            doc("o1", "2024-01-01 03:00:00", {"_id": "o1", "v": 1}),
            doc("o1", "2024-01-01 03:00:00", {"_id": "o1", "v": 2}),
            doc("o2", "2024-01-01 03:00:00", {"_id": "o2"}),
            doc("o9", "2024-01-01 04:00:00", {"_id": "o9"})]
    folder = write_tables(spark, str(tmp_path / "in"), order_docs=rows)
    raw = RawTables.read(spark, folder)
    store = TableStore(spark, str(tmp_path / "store"))
    reports = staging.load_documents(store, "order_docs", raw.order_docs, "order_docs", batch_size=2)
    assert [r.row_count for r in reports] == [3, 2]
    staged = {r.object_id: r.object_value for r in staging.read_staged(store, "order_docs").collect()}
    assert set(staged) == {"o0", "o1", "o2", "o9"} and '"v":2' in staged["o1"]
    cursor = store.cursor("order_docs")
    assert (cursor.last_loaded_ts, cursor.last_loaded_key) == (dt.datetime(2024, 1, 1, 4), "o9")


def test_next_batch_by_ts_is_strictly_after_the_cursor(spark, tmp_path):
    rows = [doc("a", "2024-01-01 03:00:00", {"v": 1}), doc("b", "2024-01-01 03:00:00", {"v": 2}),
            doc("b", "2024-01-01 03:00:00", {"v": 3}), doc("c", "2024-01-01 04:00:00", {"v": 4})]
    folder = write_tables(spark, str(tmp_path), order_docs=rows)
    got = batches.next_batch_by_ts(RawTables.read(spark, folder).order_docs, dt.datetime(2024, 1, 1, 3), "a", 2)
    assert [(r.object_id, r.object_value) for r in got.collect()] == [("b", '{"v": 2}'), ("b", '{"v": 3}')]


def test_id_loads_in_batches_equal_one_load(spark, tmp_path):
    events = spark.range(1, 26).select(F.col("id"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("event_ts"),
                                       F.lit("user_rank").alias("event_type"), F.lit("{}").alias("event_value"))
    store = TableStore(spark, str(tmp_path))
    reports = staging.load_by_id(store, "bonus_outbox", events.unionByName(events), "bonus_outbox", batch_size=10)
    assert [(r.row_count, r.min_key, r.max_key) for r in reports] == [(10, 1, 10), (10, 11, 20), (5, 21, 25)]
    assert staging.read_staged(store, "bonus_outbox").count() == 25
    again = staging.load_by_id(store, "bonus_outbox", events, "bonus_outbox", batch_size=10)
    assert again == [] and store.cursor("bonus_outbox").last_loaded_id == 25


def test_many_batches_land_in_one_pass_each_under_its_number(spark, tmp_path):
    # Made-up events with gaps between their ids.
    events = spark.range(0, 3000, 3).select(F.col("id"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("event_ts"),
                                            F.lit("user_rank").alias("event_type"), F.lit("{}").alias("event_value"))
    store = TableStore(spark, str(tmp_path))
    first = staging.load_by_id(store, "bonus_outbox", events, "bonus_outbox", batch_size=7, max_batches=2)
    rest = staging.load_by_id(store, "bonus_outbox", events, "bonus_outbox", batch_size=7)
    ids = [range(k * 21, min(k * 21 + 21, 3000), 3) for k in range(143)]
    assert [(r.row_count, r.min_key, r.max_key) for r in first + rest] == [(len(b), b[0], b[-1]) for b in ids]
    landed = store.read("bonus_outbox").select("batch", "id").collect()
    assert sorted(landed) == [(k, i) for k, b in enumerate(ids, 1) for i in b]
    # Two loads save the cursor twice, however many batches they hold.
    assert len(list((tmp_path / "_cursors").glob("v=*.json"))) == 2


def test_page_offsets_count_records_received(spark, tmp_path):
    recs = [{"delivery_id": f"d{i}", "order_id": f"o{i}"} for i in range(5)]
    pages = [page("q1", "2024-01-01 00:00:00", recs[:3]), page("q2", "2024-01-02 00:00:00", recs[:3]),
             page("q3", "2024-01-03 00:00:00", recs[3:]), page("q4", "2024-01-04 00:00:00", []),
             page("q5", "2024-01-05 00:00:00", {"error": 503})]
    folder = write_tables(spark, str(tmp_path / "in"), delivery_pages=pages)
    store = TableStore(spark, str(tmp_path / "store"))
    staging.load_pages(store, "delivery_pages", RawTables.read(spark, folder).delivery_pages, "delivery_pages",
                       batch_size=2)
    assert store.cursor("delivery_pages").last_loaded_offset == 8
    staged = {(r.request_id, r.record_count) for r in staging.read_staged(store, "delivery_pages").collect()}
    assert staged == {("q2", 3), ("q3", 2)}
    assert [r.request_id for r in staging.read_rejects(store, "delivery_pages").collect()] == ["q5"]


def test_page_by_offset_slices_in_both_directions(spark, tmp_path):
    recs = [{"delivery_id": f"d{i:02d}", "order_id": "o", "rate": i % 5} for i in range(30)]
    folder = write_tables(spark, str(tmp_path), delivery_pages=[page("q1", "2024-01-01 00:00:00", recs)])
    asc = jobs.page_by_offset(spark, folder, offset=5, limit=3)
    assert [(r.position, r.delivery_id, r.rate) for r in asc.orderBy("position").collect()] == [
        (5, "d05", "0"), (6, "d06", "1"), (7, "d07", "2")]
    desc = jobs.page_by_offset(spark, folder, offset=0, limit=2, direction="desc")
    assert [r.delivery_id for r in desc.orderBy("position").collect()] == ["d29", "d28"]


def _files(folder) -> set:
    return {p for p in folder.rglob("*.parquet")}


def test_landing_leaves_old_files_and_replays_change_nothing(spark, tmp_path):
    # Made-up versions: o1 changes twice, once out of order.
    table, store = staging.STAGED["order_docs"], TableStore(spark, str(tmp_path))
    batches = [[doc("o1", "2024-01-02", {"v": 2}), doc("o2", "2024-01-02", {"v": 1})], [doc("o1", "2024-01-01", {"v": 1})], [doc("o1", "2024-01-03", {"v": 3})]]
    frames = [documents.landed_documents(spark.createDataFrame(b, RAW_SCHEMAS["order_docs"])) for b in batches]
    for number, rows in enumerate([*frames, frames[0]]):
        before = _files(tmp_path)
        table.land(store, rows, number % 3)
        assert before < _files(tmp_path)
    seen = table.read(store)
    want = {("o1", '{"v":3}'), ("o2", '{"v":1}')}
    assert {(r.object_id, r.object_value) for r in seen.collect()} == want
    assert {(r.object_id, r.object_value) for r in table.compact(store).collect()} == want
    assert seen.count() == 2 and store.read("order_docs").count() == 2  # the old rows can still be read


def test_compaction_report_and_rows_equal_one_load(spark, sf_small):
    report = {r.table_name: r for r in jobs.compact_staging(spark, sf_small).collect()}
    for name in ("stage_outbox_events", "stage_user_documents", "stage_courier_pages"):
        assert report[name].kept_rows == getattr(jobs, name)(spark, sf_small).count()
        assert report[name].landed_rows >= report[name].kept_rows and report[name].batches > 1
    pages = spark.read.parquet(f"{sf_small}/courier_pages.parquet").collect()
    bodies = [(r.request_date.strftime("%Y-%m"), json.dumps(b, sort_keys=True)) for r in pages if isinstance(b := _body(r.response), list) and b]
    assert (report["stage_courier_pages"].batches, report["stage_courier_pages"].landed_rows) == (len({m for m, _ in bodies}), len(set(bodies)))


def _body(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None
