"""A seven-order example with hand-checked marts, on which the two ledgers differ.

Every id, name and amount is made up for the tests.
"""

from __future__ import annotations

from builders import doc, event, page, write_tables

MENUS = {"r1": [("p1", 500.00), ("p2", 300.00), ("p3", 200.00)], "r2": [("p4", 400.01)]}

# order, restaurant, date, status, lines (product, quantity, bonus paid, granted), delivery
ORDERS = [
    ("o1", "r1", "2023-07-31 23:50:00", "CLOSED", [("p1", 2, 100, 45), ("p2", 1, 0, 15), ("p3", 1, 0, 10)],
     ("c1", 5, 100.00, "2023-08-01 00:30:00.000000")),
    ("o2", "r1", "2023-07-15 12:00:00", "CLOSED", [("p1", 1, 0, 25)], ("c1", 3, 0.00, "2023-07-15 12:40:00.000000")),
    ("o3", "r2", "2023-08-01 10:00:00", "CLOSED", [("p4", 10, 0, 200)], ("c2", 5, 10.10, "2023-08-01 10:40:00.000000")),
    ("o4", "r2", "2023-08-02 09:00:00", "CANCELLED", [("p4", 1, 0, 0)], ("c3", 1, 0.00, "2023-08-02 09:40:00.000000")),
    ("o5", "r1", "2023-08-03 09:00:00", "CLOSED", [("p2", 1, 0, 15)], None),
    ("o6", "r1", "2023-07-15 12:00:00", "OPEN", [], None),
    ("o7", "r1", "2023-08-04 09:00:00", "OPEN", [], None),
]


def build(spark, folder: str) -> str:
    prices = {p: price for menu in MENUS.values() for p, price in menu}
    users = [doc("u1", "2023-01-01 00:00:00",
                 {"_id": "u1", "name": "User One", "login": "user1", "update_ts": "2023-01-01 00:00:00"})]
    restaurants = [doc(r, "2023-01-01 00:00:00",
                       {"_id": r, "name": r.upper(), "update_ts": "2023-01-01 00:00:00",
                        "menu": [{"_id": p, "name": p.upper(), "price": price} for p, price in menu]})
                   for r, menu in MENUS.items()]
    orders, events, deliveries = [], [], []
    for n, (o, r, date, status, lines, delivery) in enumerate(ORDERS, start=1):
        orders.append(doc(o, date, {"_id": o, "date": date, "final_status": status, "restaurant": {"id": r},
                                    "user": {"id": "u1"}, "update_ts": date}))
        if lines:
            payments = [{"product_id": p, "quantity": q, "price": prices[p],
                         "product_cost": round(prices[p] * q, 2), "bonus_payment": paid, "bonus_grant": granted}
                        for p, q, paid, granted in lines]
            events.append(event(n, date, {"order_id": o, "product_payments": payments}))
        if delivery:
            courier, rate, tip, delivered = delivery
            deliveries.append({"order_id": o, "delivery_id": "d" + o[1:], "courier_id": courier,
                               "delivery_ts": delivered, "address": "Main St 1", "rate": rate,
                               "sum": 0.0, "tip_sum": tip})
    couriers = [{"_id": c, "name": c.upper()} for c in ("c1", "c2", "c3")]
    return write_tables(
        spark, folder, user_docs=users, restaurant_docs=restaurants, order_docs=orders, bonus_outbox=events,
        delivery_pages=[page("req-d1", "2023-09-01 00:00:00", deliveries)],
        courier_pages=[page("req-c1", "2023-09-01 00:00:00", couriers)])


# Expected marts: courier, month, orders, total, rating, fee, order sum, tips, reward.
LEDGER = {
    ("c1", 2023, 7): (2, "2000.00", 4.5, "500.00", "175.00", "300.00", "460.00"),
    ("c2", 2023, 8): (1, "4000.10", 5.0, "1000.03", "400.01", "10.10", "409.61"),
    ("c3", 2023, 8): (1, "400.01", 1.0, "100.00", "100.00", "0.00", "100.00"),
}
LEDGER_PER_ORDER = {
    ("c1", 2023, 7): (2, "2000.00", 4.0, "500.00", "300.00", "100.00", "395.00"),
    ("c2", 2023, 8): LEDGER[("c2", 2023, 8)],
    ("c3", 2023, 8): LEDGER[("c3", 2023, 8)],
}
# restaurant, date: orders, total, bonus paid, bonus granted, fee, reward (as of 2023-08-15)
SETTLEMENT = {
    ("r1", "2023-07-15"): (1, "500.00", "0.00", "25.00", "125.00", "375.00"),
    ("r1", "2023-07-31"): (1, "1500.00", "100.00", "70.00", "375.00", "1025.00"),
    ("r2", "2023-08-01"): (1, "4000.10", "0.00", "200.00", "1000.03", "3000.08"),
    ("r2", "2023-08-02"): (1, "400.01", "0.00", "0.00", "100.00", "300.01"),
}
