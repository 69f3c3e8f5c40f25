"""Histories, reconciliation and exports on small hand-checked tables. All rows are made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from builders import doc, event, ts

from ledgerline.functions import json as J
from ledgerline.operators.store import TableStore
from ledgerline.plans import exports, history, reports, sales
from ledgerline.sources.tables import RAW_SCHEMAS


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":1} \n', True), ('{"a":1} junk', False), ('{"a":1},{"a":2}', False), ('{"a":1}]', False),
    ('{"a":1},5]', False), ("", False), (None, False), ('{"a":', False)])
def test_only_one_whole_value_is_json(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(J.is_object("t"), J.parse("t").isNotNull()).first()
    assert tuple(row) == (valid, valid)


def test_menu_changes_replay_to_the_latest_menu(spark):
    def menu(*items):
        return {"_id": "r", "menu": [{"_id": p, "price": price} for p, price in items]}

    rows = [doc("r", "2024-01-01", menu(("a", 1.0), ("b", 2.0), ("a", 3.0))), doc("r", "2024-01-02", {"_id": "r"}),
            doc("r", "2024-01-03", menu(("a", 3.5), ("c", "free"))), doc("r", "2024-01-04", menu())]
    out = history.restaurant_menu_changes(spark.createDataFrame(rows + rows[:1], RAW_SCHEMAS["restaurant_docs"]))
    found = sorted((r.version_ts.day, r.product_id, r.change, r.old_price, r.new_price) for r in out.collect())
    assert found == [(1, "a", "added", None, Decimal("3.00")), (1, "b", "added", None, Decimal("2.00")),
                     (3, "a", "repriced", Decimal("3.00"), Decimal("3.50")), (3, "b", "removed", Decimal("2.00"), None),
                     (4, "a", "removed", Decimal("3.50"), None)]


def test_rank_history_counts_payments_between_ranks(spark):
    def pay(n, day, amount):
        return event(n, day, {"user_id": "u", "payment_sum": amount, "granted_sum": 1.0})

    def rank(n, day, rank_id):
        return event(n, day, {"user_id": "u", "rank_id": rank_id}, "user_rank")

    rows = [pay(1, "2024-01-01", 5.0), rank(2, "2024-01-02", 7), pay(3, "2024-01-02", 10.0), pay(4, "2024-01-03", "x"),
            rank(5, "2024-01-04", "8"), rank(6, "2024-01-05", 1.5)]
    outbox = spark.createDataFrame(rows + rows[2:3], RAW_SCHEMAS["bonus_outbox"])
    users = spark.createDataFrame([(1, "u"), (2, "u"), (3, "v")], RAW_SCHEMAS["loyalty_users"])
    ranks = spark.createDataFrame([(7, "gold", Decimal("0.1"), Decimal(0))], RAW_SCHEMAS["loyalty_ranks"])
    found = sorted((r.account_id, r.event_id, r.rank_name, r.valid_to, r.payments, r.payment_sum, r.granted_sum)
                   for r in history.loyalty_rank_history(users, ranks, outbox).collect())
    assert found == [row for a in (1, 2) for row in (
        (a, 2, "gold", ts("2024-01-04"), 2, Decimal("10.00"), Decimal("2.00")), (a, 5, None, None, 0, Decimal(0), Decimal(0)))]


def test_month_over_month_needs_the_month_directly_before(spark):
    rows = [("c", "C", 2023, 12, 5, 4.0, Decimal("10.00")), ("c", "C", 2024, 1, 3, 4.5, Decimal("4.00")),
            ("c", "C", 2024, 3, 9, 5.0, Decimal("8.00"))]
    ledger = spark.createDataFrame(rows, "courier_key string, courier_name string, settlement_year int, "
                                         "settlement_month int, orders_count int, rate_avg double, courier_reward_sum decimal(14,2)")
    found = sorted((r.settlement_year, r.settlement_month, r.deliveries_change, r.rate_change, r.payout_change)
                   for r in history.courier_month_over_month(ledger).collect())
    assert found == [(2023, 12, None, None, None), (2024, 1, -2, 0.5, Decimal("-6.00")), (2024, 3, None, None, None)]


def test_reconciliation_names_the_side_that_is_missing(spark):
    docs = [doc(k, "2024-01-01", {"_id": k, "final_status": "CLOSED", "payment": p, "bonus_grant": 1})
            for k, p in (("same", 5.0), ("other", 6.0), ("unpaid", 7.0))]
    events = [event(n, "2024-01-01", {"order_id": k, "payment_sum": 5.0, "granted_sum": 1.0})
              for n, k in enumerate(("same", "other", "unknown"))]
    out = history.order_payment_reconciliation(spark.createDataFrame(docs, RAW_SCHEMAS["order_docs"]),
                                               spark.createDataFrame(events, RAW_SCHEMAS["bonus_outbox"]))
    assert {r.order_key: (r.issue, r.document_payment, r.event_payment) for r in out.collect()} == {
        "other": ("amounts_differ", Decimal("6.00"), Decimal("5.00")), "unpaid": ("no_payment", Decimal("7.00"), None),
        "unknown": ("no_order", None, Decimal("5.00"))}


def test_exports_land_in_plain_form_in_any_split(spark, tmp_path):
    def body(key, at, **more):
        return json.dumps({"update_ts": {"$date": at}, "_id": {"$oid": key}, **more})

    nested = {"z": [{"at": {"$date": "2024-05-01T01:00:00.9+03:00"}}, {"$oid": "x"}], "note": '{"$oid":"kept"}'}
    texts = [body("a", "2024-05-01T12:00:00.123Z", **nested), body("a", "2024-05-01T12:00:00.123Z", v=2) + " ",
             body("b", "2024-05-01T12:00:00Z") + ",", body("c", "yesterday"), body("d", "2024-05-01T12:00:00Z", x={"$date": 5}),
             body("e", "2024-05-01T12:00:00+03:00", **nested), "{", json.dumps({"_id": "f", "update_ts": "2024-05-01 12:00:00"})]
    rows = [(n, "orders", ts("2024-06-01"), text) for n, text in enumerate(texts)]
    dumps = spark.createDataFrame(rows, exports.EXPORT_SCHEMA)
    store = TableStore(spark, str(tmp_path / "split"))
    for last in (0, 4, 4, 9):
        staged = exports.load_exports(store, dumps.where(f"export_id <= {last}"))
    found = {r.object_id: (r.update_ts, json.loads(r.object_value)) for r in staged.collect()}
    assert found == {
        "a": (ts("2024-05-01 12:00:00.123"), {"_id": "a", "update_ts": "2024-05-01 12:00:00", "v": 2}),
        "e": (ts("2024-05-01 09:00:00"), {"_id": "e", "update_ts": "2024-05-01 09:00:00", "note": '{"$oid":"kept"}',
                                          "z": [{"at": "2024-04-30 22:00:00"}, "x"]})}
    assert sorted(r.export_id for r in store.read("document_exports_rejects").collect()) == [2, 3, 4, 6, 7]


def test_price_audit_uses_the_menu_in_force(spark):
    def menu(day, price, *more):
        return doc("r", day, {"_id": "r", "menu": [{"_id": "p", "price": price}, *more]})

    docs = spark.createDataFrame([menu("2024-01-10", 5.0, {"_id": "q", "price": 1.0}), menu("2024-01-20", 6.0)], RAW_SCHEMAS["restaurant_docs"])
    placed = {"early": "2024-01-09 23:59:59", "tie": "2024-01-20", "old": "2024-01-19 23:59:59", "gone": "2024-01-21"}
    orders = spark.createDataFrame([(k, "r", ts(t)) for k, t in placed.items()], "order_key string, restaurant_key string, order_ts timestamp_ntz")
    lines = [("early", "p", 5), ("tie", "p", 5), ("old", "p", 5), ("gone", "q", 1)]
    fact = spark.createDataFrame([(o, p, r, 2, Decimal(price)) for o, p, price in lines for r in ("r", "other")],
                                 "order_key string, product_id string, product_restaurant_key string, count int, price decimal(14,2)")
    found = {r.order_key: (r.menu_price, r.overcharge) for r in history.paid_price_audit(fact, orders, docs).collect()}
    assert found == {"early": (None, None), "tie": (Decimal("6.00"), Decimal("-2.00")), "gone": (None, None)}


def test_balance_is_expected_across_months_without_a_report(spark):
    def pay(n, day, *items):
        return event(n, day, {"user_id": "u", "product_payments": [{"product_id": p, "bonus_grant": g, "bonus_payment": b} for p, g, b in items]})

    def report(n, day, balance):
        return event(n, day, {"user_id": "u", "balance": balance}, "user_balance")

    rows = [report(1, "2024-01-05", 100.0), pay(2, "2024-01-05", ("a", 5.0, 0.0), ("a", 7.0, 0.0)), pay(3, "2024-02-01", ("a", 1.0, 4.0), ("b", "x", 0.0)),
            report(4, "2024-03-01", 104.0), report(5, "2024-03-02", "none"), pay(6, "2024-03-09", ("a", 2.0, 0.0)), report(7, "2024-04-01", 106.0)]
    outbox = spark.createDataFrame(rows + rows[1:2], RAW_SCHEMAS["bonus_outbox"])
    users = spark.createDataFrame([(9, "u"), (8, "v")], RAW_SCHEMAS["loyalty_users"])
    found = {r.month: (r.bonus_granted, r.bonus_paid, r.reported_balance, r.expected_balance, r.difference)
             for r in history.loyalty_balance_reconciliation(users, outbox).collect()}
    assert found == {m: tuple(None if x is None else Decimal(x) for x in v) for m, v in {
        1: (7, 0, 100, None, None), 2: (1, 4, None, None, None), 3: (2, 0, 104, 104, 0), 4: (0, 0, 106, 106, 0)}.items()}


@pytest.mark.parametrize("field", ["quantity", "price", "product_cost", "bonus_payment", "bonus_grant"])
def test_negative_line_is_dropped_and_hides_older_ones(spark, field):
    good = {"product_id": "p", "quantity": 1, "price": 2.0, "product_cost": 2.0, "bonus_payment": 0.0, "bonus_grant": 0.1}
    rows = [event(n, "2024-01-01", {"order_id": "o", "product_payments": [line]}) for n, line in ((1, good), (2, {**good, field: -1}))]
    lines = sales.winning_lines(sales.payment_elements(sales.bonus_events(spark.createDataFrame(rows, RAW_SCHEMAS["bonus_outbox"]))))
    assert lines.count() == 1 and sales.complete_lines(lines).count() == 0


def test_order_with_only_rejected_lines_counts_as_paid(spark):
    rows = [event(1, "2024-01-01", {"order_id": "o", "product_payments": [{"product_id": "p", "quantity": -1}]})]
    paid = sales.paid_orders(sales.bonus_events(spark.createDataFrame(rows, RAW_SCHEMAS["bonus_outbox"])))
    orders = spark.createDataFrame([("o", "CLOSED", "r", ts("2024-01-01"))], "order_key string, order_status string, restaurant_key string, order_ts timestamp_ntz")
    none = spark.createDataFrame([], "order_id string, product_id string, order_key string, total_sum decimal(14,2)")
    assert [(r.order_key, r.paid_total) for r in reports.orders_without_delivery(orders, paid, none, none, none).collect()] == [("o", Decimal(0))]
