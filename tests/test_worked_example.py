"""The marts on a hand-checked example, where the two ledger readings differ."""

from __future__ import annotations

from decimal import Decimal

import pytest

import worked_example as X
from ledgerline import jobs


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return X.build(spark, str(tmp_path_factory.mktemp("example")))


def _ledger_rows(df):
    return {(r.courier_key, r.settlement_year, r.settlement_month):
            (r.orders_count, str(r.orders_total_sum), r.rate_avg, str(r.order_processing_fee),
             str(r.courier_order_sum), str(r.courier_tips_sum), str(r.courier_reward_sum))
            for r in df.collect()}


def test_dimension_sizes(spark, example_dir):
    assert jobs.dim_timestamps(spark, example_dir).count() == 5
    orders = {r.order_key for r in jobs.dim_orders(spark, example_dir).collect()}
    assert orders == {"o1", "o2", "o3", "o4", "o5", "o6"}
    assert jobs.fact_product_sales(spark, example_dir).count() == 6


def test_ledger_as_coded(spark, example_dir):
    assert _ledger_rows(jobs.courier_ledger(spark, example_dir)) == X.LEDGER


def test_ledger_as_written(spark, example_dir):
    assert _ledger_rows(jobs.courier_ledger_per_order(spark, example_dir)) == X.LEDGER_PER_ORDER


def test_settlement_window(spark, example_dir):
    rows = {(r.restaurant_key, str(r.settlement_date)):
            (r.orders_count, str(r.orders_total_sum), str(r.orders_bonus_payment_sum),
             str(r.orders_bonus_granted_sum), str(r.order_processing_fee), str(r.restaurant_reward_sum))
            for r in jobs.settlement_report(spark, example_dir, as_of="2023-08-15").collect()}
    assert rows == X.SETTLEMENT
    later = {(r.restaurant_key, str(r.settlement_date))
             for r in jobs.settlement_report(spark, example_dir, as_of="2023-08-16").collect()}
    assert later == set(X.SETTLEMENT) - {("r1", "2023-07-15")}


def test_cross_midnight_credit_goes_to_order_month(spark, example_dir):
    rows = jobs.cross_midnight_deliveries(spark, example_dir).collect()
    assert [(r.order_key, r.month_changed) for r in rows] == [("o1", True)]


def test_unfinished_orders_counted(spark, example_dir):
    rows = {r.order_key: (r.order_status, r.order_total)
            for r in jobs.cancelled_orders_paid(spark, example_dir).collect()}
    assert rows == {"o4": ("CANCELLED", Decimal("400.01"))}


def test_paid_order_without_delivery(spark, example_dir):
    rows = jobs.orders_without_delivery(spark, example_dir).collect()
    assert [(r.order_key, r.paid_total) for r in rows] == [("o5", Decimal("300.00"))]
