"""The sales fact and the order-delivery bridge.

A loyalty ``bonus_transaction`` event records what a customer paid for, one
``product_payments`` element per product line. Per (order, product) the
element from the event with the greatest id wins, and within one event the
last element for the product. A winning line enters the fact when its order
and product are in their dimensions and the order has a qualifying delivery.

Orders, deliveries and menu products are joined by merging: as broadcasts, a dozen of them in
one plan would meet in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.latest import latest_per_key

BONUS_EVENT = "bonus_transaction"

LINE_VALUES = ("count", "price", "total_sum", "bonus_payment", "bonus_grant")

FACT_COLUMNS = ("order_key", "product_id", "product_restaurant_key", "count", "price",
                "total_sum", "bonus_payment", "bonus_grant", "delivery_id", "courier_id")


def bonus_events(outbox: DataFrame) -> DataFrame:
    """Payment events (body not yet checked)."""
    return (outbox.where(F.col("event_type") == BONUS_EVENT)
            .select(F.col("id").alias("event_id"), "event_ts", "event_value"))


def rejected_events(outbox: DataFrame) -> DataFrame:
    """Payment events whose body does not parse."""
    return bonus_events(outbox).where(~J.is_object("event_value"))


def paid_orders(events: DataFrame) -> DataFrame:
    """``order_key`` of every payment event whose body parses, whatever its lines hold."""
    return J.parsed(events, "event_value").select(J.text(F.col("_v"), "$.order_id").alias("order_key")).where("order_key IS NOT NULL")


def payment_elements(events: DataFrame) -> DataFrame:
    """One row per product payment element of events whose body parses, typed, with checks.

    Each body is parsed once. ``<field>_missing`` flags absent or null values
    and ``<field>_raw`` keeps the JSON text of values that do not convert.
    """
    # No filter on the parsed body: a body that does not parse has no array
    # to explode, and a filter here would be pushed below the spread of the scan.
    v = F.col("_v")
    exploded = events.withColumn("_v", J.parse("event_value")).select(
        "event_id", J.text(v, "$.order_id").alias("order_id"),
        J.absent_or_null(v, "$.order_id").alias("order_id_missing"),
        F.posexplode(J.array_of(v, "$.product_payments")).alias("position", "element"))
    e = F.col("element")
    return exploded.select(
        "event_id", "order_id", "order_id_missing", "position",
        J.text(e, "$.product_id").alias("product_id"),
        J.absent_or_null(e, "$.product_id").alias("product_id_missing"),
        *J.checked(e, "$.quantity", J.integer(e, "$.quantity"), "count"),
        *J.checked(e, "$.price", J.money(e, "$.price"), "price"),
        *J.checked(e, "$.product_cost", J.money(e, "$.product_cost"), "total_sum"),
        *J.checked(e, "$.bonus_payment", J.money(e, "$.bonus_payment"), "bonus_payment"),
        *J.checked(e, "$.bonus_grant", J.money(e, "$.bonus_grant"), "bonus_grant"),
        J.absent(e, "$.bonus_payment").alias("bonus_payment_absent"),
        J.absent(e, "$.bonus_grant").alias("bonus_grant_absent"))


def winning_lines(elements: DataFrame) -> DataFrame:
    """Per (order, product) the element of the latest event; last in the event wins.

    Exact repeated events collapse here. Values are kept as they are, so a
    winner with a missing value still hides older elements.
    """
    keyed = elements.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return latest_per_key(keyed, ["order_id", "product_id"], ["event_id", "position"],
                          list(LINE_VALUES) + ["bonus_payment_absent", "bonus_grant_absent"])


def complete_lines(lines: DataFrame) -> DataFrame:
    """Winning lines whose values are all present, convertible and not negative."""
    cond = F.lit(True)
    for c in LINE_VALUES:
        cond = cond & (F.col(c) >= 0)
    return lines.where(cond)


def qualifying_deliveries(records: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Current delivery records whose delivery and courier are in their dimensions."""
    return (records.select("delivery_id", "order_id", "courier_id")
            .where(F.col("order_id").isNotNull())
            .join(deliveries.select("delivery_id", "delivery_ts").hint("merge"), "delivery_id")
            .join(couriers.select("courier_id"), "courier_id", "left_semi"))


def order_delivery_bridge(records: DataFrame, orders: DataFrame, deliveries: DataFrame,
                          couriers: DataFrame) -> DataFrame:
    """One chosen delivery and courier per order: latest delivery time, then greatest id."""
    candidates = (qualifying_deliveries(records, deliveries, couriers)
                  .join(orders.select(F.col("order_key").alias("order_id")).hint("merge"), "order_id", "left_semi"))
    chosen = latest_per_key(candidates, ["order_id"], ["delivery_ts", "delivery_id"], ["courier_id"])
    return chosen.select(F.col("order_id").alias("order_key"), "delivery_id", "courier_id")


def resolved_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Complete lines whose order and product are known, one row per menu holding the product."""
    return (complete_lines(lines)
            .join(orders.select(F.col("order_key").alias("order_id")).hint("merge"), "order_id", "left_semi")
            .join(products.select("product_id", F.col("restaurant_key").alias("product_restaurant_key")).hint("merge"), "product_id")
            .withColumnRenamed("order_id", "order_key"))


def fact_product_sales(lines: DataFrame, orders: DataFrame, products: DataFrame,
                       bridge: DataFrame) -> DataFrame:
    """One row per paid product line of an order that has a delivery."""
    return (resolved_lines(lines, orders, products)
            .join(bridge.hint("merge"), "order_key")
            .select(*FACT_COLUMNS))


def backfill_links(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Fill delivery and courier links by order; unmatched rows keep their values."""
    b = bridge.select("order_key", F.col("delivery_id").alias("_d"), F.col("courier_id").alias("_c"))
    return (fact.join(b, "order_key", "left")
            .withColumn("delivery_id", F.coalesce("_d", "delivery_id"))
            .withColumn("courier_id", F.coalesce("_c", "courier_id"))
            .select(*FACT_COLUMNS))


def unresolved_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                     qualifying: DataFrame, couriers: DataFrame, records: DataFrame) -> DataFrame:
    """Payment elements that cannot enter the fact yet, and which parents are missing.

    ``missing`` lists, in order, 'order', 'product', 'delivery' and 'courier'
    for parents not resolved. 'delivery' covers an order without a qualifying
    delivery record; 'courier' an order whose current delivery records all
    name couriers not yet known.
    """
    has_order = orders.select(F.col("order_key").alias("order_id"), F.lit(True).alias("_o"))
    has_product = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    has_delivery = qualifying.select("order_id").distinct().withColumn("_d", F.lit(True))
    courier_known = (records.select("order_id", "courier_id").where(F.col("order_id").isNotNull())
                     .join(couriers.select("courier_id", F.lit(True).alias("_k")),
                           "courier_id", "left")
                     .groupBy("order_id")
                     .agg(F.max(F.coalesce("_k", F.lit(False))).alias("_c")))
    joined = (lines.join(has_order, "order_id", "left")
              .join(has_product, "product_id", "left")
              .join(has_delivery, "order_id", "left")
              .join(courier_known, "order_id", "left"))
    missing = F.array_compact(F.array(
        F.when(F.col("_o").isNull(), F.lit("order")),
        F.when(F.col("_p").isNull(), F.lit("product")),
        F.when(F.col("_d").isNull(), F.lit("delivery")),
        F.when(~F.coalesce("_c", F.lit(True)), F.lit("courier"))))
    return (joined.select("event_id", F.col("order_id").alias("order_key"), "product_id",
                          missing.alias("missing"))
            .where(F.size("missing") > 0))


def backfill_stored_fact(store, name: str, bridge: DataFrame) -> DataFrame:
    """Fill the links of a stored fact from the bridge and store the result as its next version."""
    return store.write(name, backfill_links(store.read(name), bridge))
