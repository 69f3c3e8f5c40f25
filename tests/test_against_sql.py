"""Each job equals its SQL restatement run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import marts
from ledgerline.plans import staging_sql as S
from ledgerline.plans import warehouse_sql as W
from oracle import compare

CURSOR = jobs.DEFAULT_TS_CURSOR

CASES = {
    "dim_users": (jobs.dim_users, W.DIM_USERS_SQL),
    "dim_restaurants": (jobs.dim_restaurants, W.DIM_RESTAURANTS_SQL),
    "dim_timestamps": (jobs.dim_timestamps, W.DIM_TIMESTAMPS_SQL),
    "dim_products": (jobs.dim_products, W.DIM_PRODUCTS_SQL),
    "dim_orders": (jobs.dim_orders, W.DIM_ORDERS_SQL),
    "dim_deliveries": (jobs.dim_deliveries, W.DIM_DELIVERIES_SQL),
    "dim_couriers": (jobs.dim_couriers, W.DIM_COURIERS_SQL),
    "order_delivery_bridge": (jobs.order_delivery_bridge, W.ORDER_DELIVERY_BRIDGE_SQL),
    "fact_product_sales": (jobs.fact_product_sales, W.FACT_PRODUCT_SALES_SQL),
    "courier_ledger": (jobs.courier_ledger, W.COURIER_LEDGER_SQL),
    "courier_ledger_per_order": (jobs.courier_ledger_per_order, W.COURIER_LEDGER_PER_ORDER_SQL),
    "settlement_report": (jobs.settlement_report, W.settlement_report_sql(jobs.DEFAULT_AS_OF)),
    "restaurant_monthly_settlement": (jobs.restaurant_monthly_settlement, W.RESTAURANT_MONTHLY_SETTLEMENT_SQL),
    "courier_payout_statement": (jobs.courier_payout_statement,
                                 W.courier_payout_statement_sql(*marts.previous_month(jobs.DEFAULT_AS_OF))),
    "courier_tier_distribution": (jobs.courier_tier_distribution, W.COURIER_TIER_DISTRIBUTION_SQL),
    "courier_delivery_scorecard": (jobs.courier_delivery_scorecard, W.COURIER_DELIVERY_SCORECARD_SQL),
    "cross_midnight_deliveries": (jobs.cross_midnight_deliveries, W.CROSS_MIDNIGHT_DELIVERIES_SQL),
    "product_sales_by_month": (jobs.product_sales_by_month, W.PRODUCT_SALES_BY_MONTH_SQL),
    "top_products_per_restaurant": (jobs.top_products_per_restaurant, W.top_products_per_restaurant_sql()),
    "reconcile_marts": (jobs.reconcile_marts, W.RECONCILE_MARTS_SQL),
    "shared_product_ids": (jobs.shared_product_ids, W.SHARED_PRODUCT_IDS_SQL),
    "orders_with_multiple_deliveries": (jobs.orders_with_multiple_deliveries, W.ORDERS_WITH_MULTIPLE_DELIVERIES_SQL),
    "orders_without_delivery": (jobs.orders_without_delivery, W.ORDERS_WITHOUT_DELIVERY_SQL),
    "cancelled_orders_paid": (jobs.cancelled_orders_paid, W.CANCELLED_ORDERS_PAID_SQL),
    "top_settlement_rows": (jobs.top_settlement_rows, W.top_settlement_rows_sql(jobs.DEFAULT_AS_OF)),
    "document_version_history": (jobs.document_version_history, W.DOCUMENT_VERSION_HISTORY_SQL),
    "stage_loyalty_ranks": (jobs.stage_loyalty_ranks, S.STAGE_LOYALTY_RANKS_SQL),
    "stage_loyalty_users": (jobs.stage_loyalty_users, S.STAGE_LOYALTY_USERS_SQL),
    "stage_outbox_events": (jobs.stage_outbox_events, S.STAGE_OUTBOX_EVENTS_SQL),
    "cursor_state": (jobs.cursor_state, S.CURSOR_STATE_SQL),
    "catch_up_batches": (jobs.catch_up_batches, S.catch_up_batches_sql()),
    "next_batch_by_id": (jobs.next_batch_by_id, S.next_batch_by_id_sql(-1, 1000)),
    "next_batch_by_ts": (jobs.next_batch_by_ts, S.next_batch_by_ts_sql(*CURSOR, 1000)),
    "limit_shredded_pages": (jobs.limit_shredded_pages, S.limit_shredded_pages_sql(*CURSOR, 100)),
    "page_by_offset": (jobs.page_by_offset, S.page_by_offset_sql(100, 50)),
    "rejected_api_responses": (jobs.rejected_api_responses, S.REJECTED_API_RESPONSES_SQL),
    "stream_outbox_events": (jobs.stream_outbox_events, S.STAGE_OUTBOX_EVENTS_SQL),
    "stream_delivery_pages": (jobs.stream_delivery_pages, W.DIM_DELIVERIES_SQL),
    "stream_courier_pages": (jobs.stream_courier_pages, W.DIM_COURIERS_SQL),
    "late_arriving_sales": (jobs.late_arriving_sales, W.late_arriving_sales_sql(jobs.DEFAULT_CUTOFF)),
    "paid_price_audit": (jobs.paid_price_audit, W.PAID_PRICE_AUDIT_SQL),
    "courier_payout_corrections": (jobs.courier_payout_corrections, W.courier_payout_corrections_sql(jobs.DEFAULT_PAYOUT_DAY)),
    "loyalty_balance_reconciliation": (jobs.loyalty_balance_reconciliation, W.LOYALTY_BALANCE_RECONCILIATION_SQL),
    "surrogate_keys": (jobs.surrogate_keys, W.SURROGATE_KEYS_SQL),
}

# The odd tables carry nulls, repeated rows and repeated keys.
ODD_CASES = ("dim_users", "dim_products", "dim_orders", "dim_deliveries", "fact_product_sales", "courier_ledger",
             "courier_ledger_per_order", "settlement_report", "document_version_history", "cursor_state",
             "late_arriving_sales", "orders_without_delivery", "paid_price_audit", "courier_payout_corrections",
             "loyalty_balance_reconciliation")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_small, name):
    job, sql = CASES[name]
    got, want, only_spark, only_sql = compare(job(spark, sf_small), sf_small, sql)
    assert (only_spark, only_sql) == ([], []), name
    assert got == want


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_rows(spark, data_root, name):
    folder = str(data_root / "odd")
    job, sql = CASES[name]
    got, want, only_spark, only_sql = compare(job(spark, folder), folder, sql)
    assert (only_spark, only_sql) == ([], []), name


def test_staged_documents_equal_latest_versions_as_json(spark, sf_small):
    import json

    got = {r.object_id: (r.update_ts, json.loads(r.object_value))
           for r in jobs.stage_order_documents(spark, sf_small).collect()}
    _, rows = __import__("oracle").duckdb_rows(sf_small, """
        SELECT object_id, update_ts, object_value FROM (
          SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) rn
          FROM order_docs WHERE json_valid(object_value) AND json_type(object_value) = 'OBJECT') WHERE rn = 1""")
    want = {o: (t, json.loads(v)) for o, t, v in rows}
    assert got == want


def test_staged_pages_one_row_per_body(spark, sf_small):
    import json

    got = jobs.stage_delivery_pages(spark, sf_small).collect()
    bodies = [json.dumps(json.loads(r.response), sort_keys=True) for r in got]
    assert len(bodies) == len(set(bodies))
    assert all(r.record_count == len(json.loads(r.response)) > 0 for r in got)
