"""Refreshing stored marts after new data arrives.

A stored mart keeps, next to its rows, the order-grain inputs it was computed
from. A refresh computes the current inputs, finds the periods (months of the
ledger, days of the settlement report) where any input row differs, and
recomputes only those periods from the current inputs. The stored rows of
those periods are replaced whole, so a courier or restaurant renamed since
the last publish leaves no row under its old name, and periods that did not
change keep their stored rows. The result equals a full recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.store import TableStore
from ledgerline.plans import marts
from ledgerline.plans.warehouse import Warehouse

LEDGER_PERIOD = ["settlement_year", "settlement_month"]
SETTLEMENT_PERIOD = ["settlement_date"]


def ledger_inputs(wh: Warehouse) -> DataFrame:
    """Per order: courier, its current name, month, total, lines, rate and tip."""
    names = wh.dim_couriers.select("courier_id", "courier_name")
    return (marts.courier_orders(wh.order_totals, wh.dim_deliveries)
            .join(names, "courier_id")
            .select("order_key", "courier_id", "courier_name", "settlement_year", "settlement_month",
                    "total", "lines", "rate", "tip_sum"))


def settlement_inputs(wh: Warehouse, as_of) -> DataFrame:
    """Per order in the as-of window: restaurant, its current name, order time and sums."""
    first, last = marts.settlement_window(as_of)
    names = wh.dim_restaurants.select(F.col("restaurant_id").alias("restaurant_key"), "restaurant_name")
    return (wh.order_totals.where(F.to_date("order_ts").between(first, last))
            .join(names, "restaurant_key")
            .select("order_key", "restaurant_key", "restaurant_name", "order_ts",
                    F.to_date("order_ts").alias("settlement_date"), "total", "bonus_payment", "bonus_grant"))


def _touched(old: DataFrame, new: DataFrame, period: list[str]) -> DataFrame:
    cols = new.columns
    a, b = old.select(*cols), new
    return a.subtract(b).unionByName(b.subtract(a)).select(*period).distinct()


def publish_courier_ledger(store: TableStore, wh: Warehouse) -> DataFrame:
    """Store the ledger and the inputs it was computed from."""
    inputs = store.write("courier_ledger_inputs", ledger_inputs(wh))
    return store.write("courier_ledger",
                       marts.courier_ledger_from_orders(inputs.drop("courier_name"), wh.dim_couriers))


def refresh_courier_ledger(store: TableStore, wh: Warehouse) -> DataFrame:
    """Recompute the months whose inputs changed and replace them whole in the stored ledger."""
    # Read three times below, so worked out once.
    new_inputs = store.write("courier_ledger_inputs_next", ledger_inputs(wh))
    touched = store.write("courier_ledger_touched",
                          _touched(store.read("courier_ledger_inputs"), new_inputs, LEDGER_PERIOD))
    recomputed = marts.courier_ledger_from_orders(
        new_inputs.join(touched, LEDGER_PERIOD, "left_semi").drop("courier_name"), wh.dim_couriers)
    stored = store.read("courier_ledger")
    mart = stored.join(touched, LEDGER_PERIOD, "left_anti").unionByName(recomputed.select(*stored.columns))
    result = store.write("courier_ledger", mart)
    store.write("courier_ledger_inputs", new_inputs)
    return result


def publish_settlement_report(store: TableStore, wh: Warehouse, as_of) -> DataFrame:
    """Store the settlement report for ``as_of`` and its inputs."""
    inputs = store.write("settlement_inputs", settlement_inputs(wh, as_of))
    return store.write("settlement_report", marts.settlement_from_orders(inputs, wh.dim_restaurants))


def refresh_settlement_report(store: TableStore, wh: Warehouse, as_of) -> DataFrame:
    """Recompute the days of the as-of window whose inputs changed; return the window's stored rows. Other days stay."""
    in_window = F.col("settlement_date").between(*marts.settlement_window(as_of))
    # Read three times below, so worked out once.
    new_inputs = store.write("settlement_inputs_next", settlement_inputs(wh, as_of))
    old_inputs = store.read("settlement_inputs")
    touched = store.write("settlement_touched", _touched(old_inputs, new_inputs, SETTLEMENT_PERIOD).where(in_window))
    recomputed = marts.settlement_from_orders(new_inputs.join(touched, SETTLEMENT_PERIOD, "left_semi"),
                                              wh.dim_restaurants)
    stored = store.read("settlement_report")
    mart = stored.join(touched, SETTLEMENT_PERIOD, "left_anti").unionByName(recomputed.select(*stored.columns))
    result = store.write("settlement_report", mart)
    store.write("settlement_inputs", new_inputs)
    return result.where(in_window)
