"""Stored tables: reruns write nothing, small changes touch few files, updates equal a rebuild, rejects stop a load."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from builders import doc
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.store import BucketedTable, TableStore
from ledgerline.plans import contracts, rebuild
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import RawTables

AS_OF = "2025-06-30"


def _files(folder, name: str) -> set:
    return set((folder / name).rglob("bucket=*/*.parquet"))


def test_bucketed_table_rewrites_only_touched_buckets(spark, tmp_path):
    table, store = BucketedTable("t", "k", "k string, v int"), TableStore(spark, str(tmp_path), buckets=8)
    rows = spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").cast("int").alias("v"))
    assert table.fill(store, rows).count() == 100
    before = _files(tmp_path, "t")
    table.replace(store, rows.where("v IN (3, 4)").select("k"), rows.where("v = 3").withColumn("v", F.lit(-3)))
    assert len({f.parent.name for f in _files(tmp_path, "t") - before}) <= 2
    got = {r.k: r.v for r in table.read(store).collect()}
    assert len(got) == 99 and got["3"] == -3 and "4" not in got
    table.replace(store, rows.select("k"), rows.where("false"))  # every bucket is left empty
    assert table.read(store).count() == 0 and table.read(store, upto=1).count() == 100


def test_rejects_stop_a_load_unless_quarantine_is_chosen(spark, sf_small, tmp_path):
    raw, store = RawTables.read(spark, sf_small), TableStore(spark, str(tmp_path))
    cut_off = spark.createDataFrame([doc("u", "2025-01-01", '{"_id": ')], raw.user_docs.schema)  # made-up truncated body
    raw = replace(raw, user_docs=raw.user_docs.unionByName(cut_off))
    with pytest.raises(contracts.RejectedRows):
        rebuild.rebuild(raw, store, AS_OF)
    assert ("user_docs", "u", "_json") in {tuple(r)[:3] for r in store.read("quarantine").collect()} and not store.exists("fact_product_sales")


def test_rebuild_counts_the_rows_of_every_table(spark, sf_small):
    counts = {r.table_name: r.row_count for r in jobs.warehouse_rebuild(spark, sf_small, AS_OF).collect()}
    wh = Warehouse.read(spark, sf_small)
    for name in ("dim_users", "dim_orders", "fact_product_sales", "courier_ledger"):
        assert counts[name] == getattr(wh, name).count() > 0
    assert counts["stage_user_documents"] == wh.latest_users.count()
