"""Each data contract rule catches a violation planted for it.

All records below are made up for the tests; some are deliberately broken.
"""

from __future__ import annotations

import pytest

from builders import doc, event, page, ts, write_tables
from ledgerline import jobs


@pytest.fixture(scope="module")
def dirty_dir(spark, tmp_path_factory):
    users = [doc("u1", "2024-01-01 00:00:00", {"_id": "u1", "name": "Ann", "login": "ann"}),
             doc("u2", "2024-01-01 00:00:00", {"_id": "u2", "name": "Bob"})]
    menu1 = [{"_id": "p1", "name": "Soup", "price": 10.5}, {"_id": "p2", "name": "Tea", "price": "5"},
             {"_id": "p3", "name": "Pie", "price": -1}, {"_id": "p4", "name": "Bun"},
             {"_id": "p9", "name": "Shared", "price": 2}]
    menu2 = [{"_id": "p9", "name": "Shared", "price": 3}]
    restaurants = [doc("r1", "2024-01-01 00:00:00", {"_id": "r1", "name": "One", "update_ts": "2024-01-01 00:00:00",
                                                     "menu": menu1}),
                   doc("r2", "2024-01-01 00:00:00", {"_id": "r2", "name": "Two", "update_ts": "2024-01-01 00:00:00",
                                                     "menu": menu2})]
    orders = [
        doc("o1", "2024-02-01 10:00:00", {"_id": "o1", "date": "2024-02-01 10:00:00", "final_status": "CLOSED",
                                          "restaurant": {"id": "r1"}, "user": {"id": "u1"}}),
        doc("x2", "2021-02-01 10:00:00", {"_id": "o2", "date": "2021-02-01 10:00:00", "final_status": "CLOSED",
                                          "restaurant": {"id": "r1"}, "user": {"id": "u1"}}),
        doc("x3", "2024-02-01 11:00:00", {"_id": "o3", "date": "2024-02-01 11:00:00", "final_status": "CLOSED",
                                          "restaurant": {"id": "rX"}, "user": None}),
        doc("o4", "2024-02-01 12:00:00", '{"_id": "o4", "date": '),
    ]
    lines = [{"product_id": "p1", "quantity": "2", "price": 10.5, "product_cost": 21.0, "bonus_payment": 0,
              "bonus_grant": 1},
             {"product_id": "p9", "quantity": 4.5, "price": 2, "product_cost": 9, "bonus_payment": -1},
             {"product_id": "pX", "quantity": 1, "price": 1, "product_cost": 1, "bonus_payment": 0,
              "bonus_grant": None}]
    events = [event(1, "2024-02-01 10:05:00", {"order_id": "o1", "product_payments": lines}),
              event(2, "2024-02-01 10:06:00", {"order_id": "oX", "product_payments": lines[:1]}),
              event(3, "2024-02-01 10:07:00", '{"order_id": "o1", "product_'),
              event(4, "2024-02-01 10:08:00", {"user": "u1"}, event_type="user_rank")]
    records = [
        {"order_id": "o1", "delivery_id": "d1", "courier_id": "c1", "delivery_ts": "2024-02-01 10:40:00.5",
         "address": "A", "rate": "5", "sum": 21.0, "tip_sum": 1.0},
        {"order_id": "o1", "delivery_id": "d2", "courier_id": "cX", "delivery_ts": "2024-02-01 10:41:00",
         "address": "A", "rate": 0, "sum": 21.0, "tip_sum": -2.0},
        {"order_id": "oX", "delivery_id": "d3", "courier_id": "c1", "delivery_ts": "2024-02-01 10:42:00",
         "address": "A", "rate": None, "sum": 1.0, "tip_sum": 0.0},
    ]
    changed = dict(records[0], address="B")
    pages = [page("q1", "2024-03-01 00:00:00", records), page("q2", "2024-03-02 00:00:00", [changed]),
             page("q3", "2024-03-03 00:00:00", {"detail": "rate limit exceeded"}),
             page("q4", "2024-03-04 00:00:00", "<html>oops"), page("q5", "2024-03-05 00:00:00", [])]
    couriers = [page("k1", "2024-01-01 00:00:00", [{"_id": "c1", "name": "Cy"}]),
                page("k2", "2024-02-01 00:00:00", [{"_id": "c1", "name": "Cy "}])]
    loyalty = [(1, "u1"), (2, "uX")]
    return write_tables(spark, str(tmp_path_factory.mktemp("dirty")), user_docs=users,
                        restaurant_docs=restaurants, order_docs=orders, bonus_outbox=events,
                        delivery_pages=pages, courier_pages=couriers, loyalty_users=loyalty)


def _set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_not_null(spark, dirty_dir):
    got = _set(jobs.check_not_null(spark, dirty_dir), "entity", "record_key", "field")
    assert ("user", "u2", "login") in got
    assert ("order", "o3", "user.id") in got
    assert ("product", "p4/r1", "price") in got
    assert ("delivery", "d3", "rate") in got
    assert ("sale_line", "1/p9", "bonus_grant") in got
    assert ("sale_line", "1/pX", "bonus_grant") in got
    assert not any(e == "order" and k == "o4" for e, k, _ in got)


def test_ranges(spark, dirty_dir):
    got = _set(jobs.check_ranges(spark, dirty_dir), "entity", "record_key", "rule")
    assert ("delivery", "d2", "rate_1_5") in got and ("delivery", "d2", "tip_sum_ge_0") in got
    assert ("product", "p3/r1", "price_ge_0") in got
    assert ("sale_line", "1/p9", "bonus_payment_ge_0") in got
    assert ("order", "o2", "year_2022_2499") in got
    assert ("delivery", "d1", "rate_1_5") not in got


def test_unique(spark, dirty_dir):
    got = _set(jobs.check_unique(spark, dirty_dir), "key_name", "key_value", "count")
    assert got == {("product_id", "p9", 2), ("delivery_id", "d1", 2), ("courier_id", "c1", 2)}


def test_foreign_keys(spark, dirty_dir):
    got = _set(jobs.check_foreign_keys(spark, dirty_dir), "relation", "child_key", "missing_key")
    assert ("order_restaurant", "o3", "rX") in got
    assert ("event_order", "2", "oX") in got
    assert ("event_product", "1/pX", "pX") in got
    assert ("delivery_courier", "d2", "cX") in got
    assert ("delivery_order", "d3", "oX") in got
    assert ("loyalty_user", "2", "uX") in got
    assert not any(rel == "order_user" and child == "o3" for rel, child, _ in got)


def test_typed_rows(spark, dirty_dir):
    got = _set(jobs.coerce_typed_rows(spark, dirty_dir), "source", "record_key", "field", "raw")
    assert ("order_docs", "o4", "_json", '{"_id": "o4", "date": ') in got
    assert ("bonus_outbox", "3", "_json", '{"order_id": "o1", "product_') in got
    assert ("bonus_outbox", "1/2", "quantity", "4.5") in got
    assert ("restaurant_docs", "r1/p2", "price", '"5"') in got
    assert not any(s == "bonus_outbox" and k == "4" for s, k, _, _ in got)
    assert not any(f == "rate" and raw == '"5"' for _, _, f, raw in got)


def test_defaults_fill_absent_keys_only(spark, dirty_dir):
    got = {r.product_id: (r.bonus_grant, tuple(r.defaulted)) for r in jobs.apply_defaults(spark, dirty_dir).collect()}
    assert got["p9"][1] == ("bonus_grant",) and str(got["p9"][0]) == "0.00"
    assert got["pX"] == (None, ())


def test_rejected_responses(spark, dirty_dir):
    got = _set(jobs.rejected_api_responses(spark, dirty_dir), "source", "request_id", "reason")
    assert got == {("deliveries", "q3", "not_array"), ("deliveries", "q4", "invalid_json")}


def test_summary_counts_every_check(spark, dirty_dir):
    got = {(r.check, r.category): r.violations for r in jobs.data_quality_summary(spark, dirty_dir).collect()}
    assert got[("check_unique", "courier_id")] == 1
    assert {c for c, _ in got} == {"check_not_null", "check_ranges", "check_unique", "check_foreign_keys",
                                   "coerce_typed_rows"}


def test_dirty_rows_stay_out_of_dimensions(spark, dirty_dir):
    assert _set(jobs.dim_users(spark, dirty_dir), "user_id") == {("u1",)}
    assert _set(jobs.dim_deliveries(spark, dirty_dir), "delivery_id") == {("d1",)}
    assert _set(jobs.dim_couriers(spark, dirty_dir), "courier_id", "courier_name") == {("c1", "Cy ")}
    assert _set(jobs.dim_products(spark, dirty_dir), "product_id", "restaurant_key") == {
        ("p1", "r1"), ("p3", "r1"), ("p9", "r1"), ("p9", "r2")}
    assert ts("2024-01-01 00:00:00").year == 2024
