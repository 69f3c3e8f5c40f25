"""Operational reports over the warehouse: couriers, products, orders and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import to_money


def courier_delivery_scorecard(bridge: DataFrame, deliveries: DataFrame, couriers: DataFrame,
                               orders: DataFrame) -> DataFrame:
    """Per courier and month of the order: deliveries, rating, low ratings, tips, next-day deliveries."""
    # Merged, not broadcast: both grow with the orders.
    d = deliveries.select("delivery_id", "rate", "tip_sum", "delivery_ts").hint("merge")
    o = orders.select("order_key", "order_ts").hint("merge")
    rows = bridge.join(o, "order_key").join(d, "delivery_id")
    monthly = (rows.groupBy("courier_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.avg("rate").alias("rate_avg"),
                    F.count_if(F.col("rate").isin(1, 2)).alias("low_rated"),
                    F.sum("tip_sum").alias("tips_sum"),
                    F.count_if(F.to_date("delivery_ts") > F.to_date("order_ts")).alias("next_day")))
    c = couriers.select("courier_id", "courier_name")
    return (monthly.join(c, "courier_id")
            .select(F.col("courier_id").alias("courier_key"), "courier_name",
                    F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    "deliveries", F.col("rate_avg").cast("double").alias("rate_avg"),
                    "low_rated", to_money(F.col("tips_sum")).alias("tips_sum"), "next_day"))


def cross_midnight_deliveries(bridge: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bridged orders delivered on a later calendar day than ordered."""
    # Merged, not broadcast: both grow with the orders.
    rows = (bridge.join(orders.select("order_key", "order_ts").hint("merge"), "order_key")
            .join(deliveries.select("delivery_id", "delivery_ts").hint("merge"), "delivery_id")
            .where(F.to_date("delivery_ts") > F.to_date("order_ts")))
    changed = ((F.year("delivery_ts") != F.year("order_ts"))
               | (F.month("delivery_ts") != F.month("order_ts")))
    return rows.select("order_key", "courier_id", "order_ts", "delivery_ts", changed.alias("month_changed"))


def product_sales_by_month(fact: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per menu product and month of the order."""
    o = orders.select("order_key", "order_ts")
    p = products.select("product_id", F.col("restaurant_key").alias("product_restaurant_key"), "product_name")
    # Order grain first: an order's lines of one product collapse before the monthly group.
    per_order = (fact.join(o, "order_key")
                 .groupBy("order_key", "product_id", "product_restaurant_key",
                          F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
                 .agg(F.sum("count").alias("quantity"), F.sum("total_sum").alias("total_sum"),
                      F.sum("bonus_payment").alias("bonus_payment"), F.sum("bonus_grant").alias("bonus_grant")))
    monthly = (per_order.groupBy("product_id", "product_restaurant_key", "year", "month")
               .agg(F.sum("quantity").alias("quantity"), F.sum("total_sum").alias("total_sum"),
                    F.sum("bonus_payment").alias("bonus_payment"), F.sum("bonus_grant").alias("bonus_grant"),
                    F.count(F.lit(1)).alias("orders")))
    return (monthly.join(p, ["product_id", "product_restaurant_key"])
            .select("product_id", "product_restaurant_key",
                    F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    "product_name", F.col("quantity").cast("bigint").alias("quantity"),
                    to_money(F.col("total_sum")).alias("total_sum"),
                    to_money(F.col("bonus_payment")).alias("bonus_payment"),
                    to_money(F.col("bonus_grant")).alias("bonus_grant"),
                    F.col("orders").cast("bigint").alias("orders")))


def top_products_per_restaurant(fact: DataFrame, k: int = 5) -> DataFrame:
    """Each restaurant's ``k`` best-selling products by revenue over all history.

    Revenue is summed per (restaurant, product) first, so the ranking window
    sees one row per product, not one per sale.
    """
    per_product = (fact.groupBy(F.col("product_restaurant_key").alias("restaurant_key"), "product_id")
                   .agg(F.sum("total_sum").alias("revenue"), F.sum("count").alias("quantity")))
    order = Window.partitionBy("restaurant_key").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("restaurant_key", F.col("rank").cast("int").alias("rank"), "product_id",
                         to_money(F.col("revenue")).alias("revenue"),
                         F.col("quantity").cast("bigint").alias("quantity"))


def reconcile_marts(fact: DataFrame, orders: DataFrame, ledger: DataFrame,
                    monthly_settlement: DataFrame) -> DataFrame:
    """Per month of the order: fact total against both marts' totals."""
    month_cols = [F.col("settlement_year").cast("int").alias("settlement_year"),
                  F.col("settlement_month").cast("int").alias("settlement_month")]
    fact_m = (fact.join(orders.select("order_key", "order_ts"), "order_key")
              .groupBy(F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month"))
              .agg(F.sum("total_sum").alias("fact_total"))
              .select(*month_cols, "fact_total"))
    ledger_m = (ledger.groupBy("settlement_year", "settlement_month")
                .agg(F.sum("orders_total_sum").alias("ledger_total")).select(*month_cols, "ledger_total"))
    settle_m = (monthly_settlement.groupBy("settlement_year", "settlement_month")
                .agg(F.sum("orders_total_sum").alias("settlement_total"))
                .select(*month_cols, "settlement_total"))
    keys = ["settlement_year", "settlement_month"]
    joined = fact_m.join(ledger_m, keys, "full").join(settle_m, keys, "full")
    zero = F.lit(0).cast("decimal(14,2)")
    f, lg, st = (F.coalesce(F.col(c), zero) for c in ("fact_total", "ledger_total", "settlement_total"))
    return joined.select(*keys, to_money(f).alias("fact_total"), to_money(lg).alias("ledger_total"),
                         to_money(st).alias("settlement_total"), to_money(lg - f).alias("ledger_diff"),
                         to_money(st - f).alias("settlement_diff"))


def shared_product_ids(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Product ids on two or more menus, with the fact rows and orders they touch."""
    # The dimension holds one row per (product, restaurant), so rows count restaurants.
    shared = (products.groupBy("product_id").agg(F.count(F.lit(1)).alias("restaurants"))
              .where(F.col("restaurants") >= 2))
    usage = (fact.join(shared.select("product_id"), "product_id", "left_semi")
             .groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("order_key").alias("orders")))
    zero = F.lit(0).cast("bigint")
    return (shared.join(usage, "product_id", "left")
            .select("product_id", F.col("restaurants").cast("bigint").alias("restaurants"),
                    F.coalesce("fact_rows", zero).alias("fact_rows"),
                    F.coalesce("orders", zero).alias("orders")))


def orders_with_multiple_deliveries(records: DataFrame, bridge: DataFrame) -> DataFrame:
    """Orders with two or more distinct delivery ids, and the one the warehouse credits.

    ``records`` holds one current record per delivery id, so rows count ids.
    """
    many = (records.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("deliveries") >= 2))
    b = bridge.select(F.col("order_key").alias("order_id"), F.col("delivery_id").alias("chosen_delivery_id"),
                      F.col("courier_id").alias("chosen_courier_id"))
    return (many.join(b, "order_id", "left")
            .select("order_id", F.col("deliveries").cast("bigint").alias("deliveries"),
                    "chosen_delivery_id", "chosen_courier_id"))


def orders_without_delivery(orders: DataFrame, paid_orders: DataFrame, complete_lines: DataFrame,
                            products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Orders of the order dimension that a payment event names and that have no bridge row, with what was paid.

    ``paid_total`` adds the cost of the lines the fact would keep: winning,
    complete, and naming a known product (each line once, however many menus
    hold its product). It is 0 when no line of the order can be kept.
    """
    kept = complete_lines.join(products.select("product_id"), "product_id", "left_semi")
    paid = (kept.groupBy(F.col("order_id").alias("order_key"))
            .agg(F.sum("total_sum").alias("paid_total")))
    return (orders.join(paid_orders.select("order_key"), "order_key", "left_semi")
            .join(bridge.select("order_key"), "order_key", "left_anti")
            .join(paid, "order_key", "left")
            .select("order_key", "order_status", "restaurant_key", "order_ts",
                    to_money(F.coalesce("paid_total", F.lit(0))).alias("paid_total")))


def cancelled_orders_paid(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact orders whose status is not exactly CLOSED; a missing status counts."""
    open_orders = orders.where(~F.col("order_status").eqNullSafe("CLOSED")).select("order_key", "order_status")
    return (fact.join(open_orders, "order_key")
            .groupBy("order_key", "order_status", "courier_id")
            .agg(F.sum("total_sum").alias("order_total"))
            .select("order_key", "order_status", "courier_id", to_money(F.col("order_total")).alias("order_total")))


def top_settlement_rows(report: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` settlement rows in restaurant, then date order."""
    return report.orderBy("restaurant_key", "settlement_date").limit(n)
