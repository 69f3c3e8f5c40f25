"""The marts: courier ledger (monthly) and restaurant settlement (daily, monthly).

Marts aggregate the sales fact in two steps: first to order grain, grouped by
the order key the fact is already joined on, then to the mart's grain. Money
stays unrounded through both steps and is rounded half-up once when stored.
Orders and deliveries are merged, not broadcast, so they stay off the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import (PAYOUT_TIERS, processing_fee, tier_floor, tier_number,
                                        tier_pay, tier_share, tip_share, to_money)

LEDGER_COLUMNS = ("courier_id", "courier_key", "courier_name", "settlement_year", "settlement_month",
                  "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                  "courier_order_sum", "courier_tips_sum", "courier_reward_sum")

SETTLEMENT_COLUMNS = ("restaurant_id", "restaurant_key", "restaurant_name", "settlement_date",
                      "orders_count", "orders_total_sum", "orders_bonus_payment_sum",
                      "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum")

MONTHLY_SETTLEMENT_COLUMNS = ("restaurant_key", "restaurant_name", "settlement_year", "settlement_month",
                              "orders_count", "orders_total_sum", "orders_bonus_payment_sum",
                              "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum")


def order_totals(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per fact order: its restaurant, time, courier, delivery and sums."""
    o = orders.select("order_key", "restaurant_key", "order_ts").hint("merge")
    return (fact.join(o, "order_key")
            .groupBy("order_key", "restaurant_key", "order_ts", "delivery_id", "courier_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("total_sum").alias("total"),
                 F.sum("bonus_payment").alias("bonus_payment"),
                 F.sum("bonus_grant").alias("bonus_grant")))


def _courier_orders(totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    d = deliveries.select("delivery_id", "rate", "tip_sum").hint("merge")
    return (totals.join(d, "delivery_id")
            .withColumn("settlement_year", F.year("order_ts"))
            .withColumn("settlement_month", F.month("order_ts")))


def _with_courier(monthly: DataFrame, couriers: DataFrame) -> DataFrame:
    c = couriers.select(F.col("id").alias("courier_sk"), "courier_id", "courier_name")
    return monthly.join(c, "courier_id")


def courier_ledger(totals: DataFrame, deliveries: DataFrame, couriers: DataFrame,
                   keep_tier: bool = False) -> DataFrame:
    """Monthly courier payout as the project computes it.

    The mean rating weighs each delivery by its number of fact lines, the
    tip is counted once per line, and the tier's floor applies once to the
    month's total. ``keep_tier`` adds the payout tier the row was paid at.
    """
    return courier_ledger_from_orders(_courier_orders(totals, deliveries), couriers, keep_tier)


def courier_ledger_from_orders(per_order: DataFrame, couriers: DataFrame, keep_tier: bool = False) -> DataFrame:
    """The ledger from order-grain rows (courier, month, total, lines, rate, tip)."""
    monthly = (per_order.groupBy("courier_id", "settlement_year", "settlement_month")
               .agg(F.count(F.lit(1)).alias("orders_count"),
                    F.sum("total").alias("total"),
                    F.sum(F.col("rate").cast("bigint") * F.col("lines")).alias("rate_sum"),
                    F.sum("lines").alias("rate_count"),
                    F.sum(F.col("tip_sum") * F.col("lines")).alias("tips")))
    tier = tier_number(F.col("rate_sum"), F.col("rate_count"))
    order_sum = F.greatest(tier_share(tier) * F.col("total"), tier_floor(tier))
    return (_with_courier(monthly, couriers)
            .select(F.col("courier_sk").alias("courier_id"), F.col("courier_id").alias("courier_key"),
                    "courier_name",
                    F.col("settlement_year").cast("int").alias("settlement_year"),
                    F.col("settlement_month").cast("int").alias("settlement_month"),
                    F.col("orders_count").cast("int").alias("orders_count"),
                    to_money(F.col("total")).alias("orders_total_sum"),
                    (F.col("rate_sum") / F.col("rate_count")).cast("double").alias("rate_avg"),
                    to_money(processing_fee(F.col("total"))).alias("order_processing_fee"),
                    to_money(order_sum).alias("courier_order_sum"),
                    to_money(F.col("tips")).alias("courier_tips_sum"),
                    to_money(order_sum + tip_share(F.col("tips"))).alias("courier_reward_sum"),
                    *([tier.alias("tier")] if keep_tier else [])))


def courier_orders(totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Order-grain ledger input: courier, month, total, lines, rate and tip of each order."""
    return _courier_orders(totals, deliveries)


def courier_ledger_per_order(totals: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Monthly courier payout as the written rules state it.

    The mean rating and the tips count each delivery once, and the tier's
    floor applies to every order. The pay of every order under each of the
    tiers is summed in the same aggregate, and the month's tier then picks
    one sum, so no second pass over the orders is needed.
    """
    per_order = _courier_orders(totals, deliveries)
    pay_by_tier = [F.sum(tier_pay(i, F.col("total"))).alias(f"pay_{i}")
                   for i in range(1, len(PAYOUT_TIERS) + 1)]
    monthly = (per_order.groupBy("courier_id", "settlement_year", "settlement_month")
               .agg(F.count(F.lit(1)).alias("orders_count"),
                    F.sum("total").alias("total"),
                    F.sum(F.col("rate").cast("bigint")).alias("rate_sum"),
                    F.count(F.lit(1)).alias("rate_count"),
                    F.sum("tip_sum").alias("tips"),
                    *pay_by_tier))
    tier = tier_number(F.col("rate_sum"), F.col("rate_count"))
    order_sum = None
    for i in range(1, len(PAYOUT_TIERS) + 1):
        order_sum = (F.when(tier == i, F.col(f"pay_{i}")) if order_sum is None
                     else order_sum.when(tier == i, F.col(f"pay_{i}")))
    return (_with_courier(monthly, couriers)
            .select(F.col("courier_sk").alias("courier_id"), F.col("courier_id").alias("courier_key"),
                    "courier_name",
                    F.col("settlement_year").cast("int").alias("settlement_year"),
                    F.col("settlement_month").cast("int").alias("settlement_month"),
                    F.col("orders_count").cast("int").alias("orders_count"),
                    to_money(F.col("total")).alias("orders_total_sum"),
                    (F.col("rate_sum") / F.col("rate_count")).cast("double").alias("rate_avg"),
                    to_money(processing_fee(F.col("total"))).alias("order_processing_fee"),
                    to_money(order_sum).alias("courier_order_sum"),
                    to_money(F.col("tips")).alias("courier_tips_sum"),
                    to_money(order_sum + tip_share(F.col("tips"))).alias("courier_reward_sum")))


def settlement_window(as_of) -> tuple[Column, Column]:
    """First and last order date of the trailing calendar month ending at ``as_of``.

    One calendar month back is clamped to the month's end: 31 March gives
    the last day of February.
    """
    end = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of.cast("date")
    return F.add_months(end, -1), end


def _settlement_sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("orders_count"), F.sum("total").alias("total"),
            F.sum("bonus_payment").alias("bonus_payment"), F.sum("bonus_grant").alias("bonus_grant")]


def _settlement_measures() -> list[Column]:
    total, paid = F.col("total"), F.col("bonus_payment")
    fee = processing_fee(total)
    return [F.col("orders_count").cast("int").alias("orders_count"),
            to_money(total).alias("orders_total_sum"),
            to_money(paid).alias("orders_bonus_payment_sum"),
            to_money(F.col("bonus_grant")).alias("orders_bonus_granted_sum"),
            to_money(fee).alias("order_processing_fee"),
            to_money(total - paid - fee).alias("restaurant_reward_sum")]


def _with_restaurant(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    r = restaurants.select(F.col("id").alias("restaurant_sk"),
                                              F.col("restaurant_id").alias("restaurant_key"), "restaurant_name")
    return df.join(r, "restaurant_key")


def settlement_report(totals: DataFrame, restaurants: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Daily restaurant settlement for the trailing calendar month up to ``as_of``."""
    first, last = settlement_window(as_of)
    return settlement_from_orders(totals.where(F.to_date("order_ts").between(first, last)), restaurants)


def settlement_from_orders(totals: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Daily settlement rows from order-grain totals, one per restaurant and order date."""
    day = F.to_date("order_ts")
    daily = (totals.groupBy("restaurant_key", day.alias("settlement_date"))
             .agg(*_settlement_sums()))
    return (_with_restaurant(daily, restaurants)
            .select(F.col("restaurant_sk").cast("string").alias("restaurant_id"), "restaurant_key",
                    "restaurant_name", "settlement_date", *_settlement_measures()))


def restaurant_monthly_settlement(totals: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Restaurant settlement over all history by calendar month of the order."""
    monthly = (totals.groupBy("restaurant_key",
                              F.year("order_ts").alias("settlement_year"),
                              F.month("order_ts").alias("settlement_month"))
               .agg(*_settlement_sums()))
    return (_with_restaurant(monthly, restaurants)
            .select("restaurant_key", "restaurant_name",
                    F.col("settlement_year").cast("int").alias("settlement_year"),
                    F.col("settlement_month").cast("int").alias("settlement_month"),
                    *_settlement_measures()))


def previous_month(as_of) -> tuple[int, int]:
    """Year and month of the calendar month before the month of ``as_of``."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return (d.year - 1, 12) if d.month == 1 else (d.year, d.month - 1)


def courier_payout_statement(ledger: DataFrame, as_of) -> DataFrame:
    """Ledger rows of the calendar month before the settlement day ``as_of``."""
    year, month = previous_month(as_of)
    return ledger.where((F.col("settlement_year") == year) & (F.col("settlement_month") == month))


def courier_tier_distribution(ledger_with_tier: DataFrame) -> DataFrame:
    """Couriers per rating tier and month, with what the ledger pays them.

    Takes the ledger built with ``keep_tier=True``, so each row's tier is the
    one it was paid at, decided exactly from the ratings.
    """
    return (ledger_with_tier.groupBy("settlement_year", "settlement_month", "tier")
            .agg(F.count(F.lit(1)).alias("couriers"),
                 F.sum("orders_total_sum").alias("orders_total_sum"),
                 F.sum("courier_order_sum").alias("courier_order_sum"),
                 F.sum("courier_reward_sum").alias("courier_reward_sum"))
            .select("settlement_year", "settlement_month", F.col("tier").cast("int").alias("tier"),
                    "couriers",
                    to_money(F.col("orders_total_sum")).alias("orders_total_sum"),
                    to_money(F.col("courier_order_sum")).alias("courier_order_sum"),
                    to_money(F.col("courier_reward_sum")).alias("courier_reward_sum")))
