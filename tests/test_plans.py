"""Physical plans: filters reach the scan, no Python in the hot path, no Cartesian products."""

from __future__ import annotations

from builders import write_tables
from ledgerline.operators.store import TableStore
from ledgerline.plans import reports
from ledgerline.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_in_the_jvm(spark, sf_small):
    wh = Warehouse.read(spark, sf_small)
    for table in (wh.fact_product_sales, wh.courier_ledger, wh.courier_ledger_per_order,
                  wh.settlement_report("2025-03-31"), wh.restaurant_monthly_settlement):
        plan = _plan(table)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_event_type_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(Warehouse.read(spark, sf_small).fact_product_sales)
    scan = next(line for line in plan.splitlines() if "bonus_outbox.parquet" in line)
    assert "EqualTo(event_type,bonus_transaction)" in scan.split("PushedFilters: ")[1]


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(Warehouse.read(spark, sf_small).dim_couriers)
    assert "ReadSchema: struct<request_id:string,request_date:timestamp_ntz,response:string>" in plan


def test_latest_version_uses_partial_aggregation(spark, sf_small):
    plan = _plan(Warehouse.read(spark, sf_small).dim_users)
    assert "partial_max" in plan
    assert "Window" not in plan


def test_tables_that_grow_with_the_orders_are_not_broadcast(spark, tmp_path):
    wh = Warehouse.read(spark, write_tables(spark, str(tmp_path)))
    scorecard = reports.courier_delivery_scorecard(wh.order_delivery_bridge, wh.dim_deliveries, wh.dim_couriers, wh.dim_orders)
    for table in (wh.courier_ledger, scorecard):
        joins = [line for line in _plan(table).splitlines() if "BroadcastHashJoin" in line]
        assert not [line for line in joins if any(key in line for key in ("order_id", "order_key", "order_ts", "delivery_id", "product_id"))]


def test_kept_records_are_not_parsed_again(spark, tmp_path):
    wh = Warehouse.read(spark, write_tables(spark, str(tmp_path / "in")))
    wh.keep(TableStore(spark, str(tmp_path / "kept")), "order_fields", "payment_elements")
    for table in (wh.dim_orders, wh.winning_lines):
        plan = _plan(table)
        assert "order_docs.parquet" not in plan and "bonus_outbox.parquet" not in plan
