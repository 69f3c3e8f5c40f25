"""How menus, loyalty ranks and courier results change over time, and where payments disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans import documents
from ledgerline.plans.marts import previous_month
from ledgerline.plans.sales import BONUS_EVENT

RANK_EVENT = "user_rank"
BALANCE_EVENT = "user_balance"


def menu_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Each restaurant's menu versions, one per moment, with the time of the next."""
    v = J.parse("object_value")
    versions = (documents.valid_versions(restaurant_docs)
                .select(J.text(v, "$._id").alias("restaurant_key"), F.col("update_ts").alias("version_ts"),
                        "object_value", J.array_of(v, "$.menu").isNotNull().alias("has_menu"))
                .where(F.col("has_menu") & F.col("restaurant_key").isNotNull()))
    single = latest_per_key(versions, ["restaurant_key", "version_ts"], ["object_value"], [])
    following = F.lead("version_ts").over(Window.partitionBy("restaurant_key").orderBy("version_ts"))
    return single.withColumn("next_ts", following)


def menu_prices(versions: DataFrame) -> DataFrame:
    """The price of each product on each menu version; of repeated elements the last counts."""
    e = F.col("element")
    elements = (versions
                .select("restaurant_key", "version_ts", "next_ts",
                        F.posexplode(J.array_of(J.parse("object_value"), "$.menu")).alias("position", "element"))
                .select("restaurant_key", "version_ts", "next_ts", "position", J.text(e, "$._id").alias("product_id"),
                        J.money(e, "$.price").alias("price"))
                .where(F.col("product_id").isNotNull()))
    return (latest_per_key(elements, ["restaurant_key", "version_ts", "product_id"], ["position"], ["price", "next_ts"])
            .where(F.col("price").isNotNull()))


def restaurant_menu_changes(restaurant_docs: DataFrame) -> DataFrame:
    """Products added, removed or repriced by each menu version against the one before.

    Each priced product is emitted for its own version and, as the old price, for the
    restaurant's next version; one aggregate then pairs both, without a self-join.
    Replaying all changes gives the latest menu.
    """
    priced = menu_prices(menu_versions(restaurant_docs))
    sides = priced.select("restaurant_key", "product_id", F.explode(F.array(
        F.struct(F.col("version_ts").alias("version_ts"), F.lit(None).cast(J.MONEY).alias("old"), F.col("price").alias("new")),
        F.struct(F.col("next_ts").alias("version_ts"), F.col("price").alias("old"), F.lit(None).cast(J.MONEY).alias("new")),
    )).alias("s")).select("restaurant_key", "product_id", "s.*").where(F.col("version_ts").isNotNull())
    paired = (sides.groupBy("restaurant_key", "version_ts", "product_id")
              .agg(F.max("old").alias("old_price"), F.max("new").alias("new_price")))
    change = (F.when(F.col("old_price").isNull(), "added").when(F.col("new_price").isNull(), "removed")
              .when(F.col("old_price") != F.col("new_price"), "repriced"))
    return (paired.withColumn("change", change).where(F.col("change").isNotNull())
            .select("restaurant_key", "version_ts", "product_id", "change", "old_price", "new_price"))


def loyalty_rank_history(accounts: DataFrame, ranks: DataFrame, outbox: DataFrame) -> DataFrame:
    """Each rank an account was given, how long it held, and the payments made under it."""
    v = F.col("_v")
    events = (outbox.where(F.col("event_type").isin(RANK_EVENT, BONUS_EVENT))
              .withColumn("_v", J.parse("event_value"))
              .select("id", "event_ts", (F.col("event_type") == RANK_EVENT).alias("is_rank"),
                      J.string(v, "$.user_id").alias("user_id"), J.integer(v, "$.rank_id").alias("rank_id"),
                      J.money(v, "$.payment_sum").alias("paid"), J.money(v, "$.granted_sum").alias("granted"))
              .where(F.col("user_id").isNotNull() & (~F.col("is_rank") | F.col("rank_id").isNotNull()))
              .distinct())
    in_time = Window.partitionBy("user_id").orderBy("event_ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    spans = events.withColumn("span", F.sum(F.col("is_rank").cast("int")).over(in_time)).where(F.col("span") > 0)

    def given(column: str) -> Column:
        return F.max(F.when(F.col("is_rank"), F.col(column)))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.when(~F.col("is_rank"), F.col(column))), F.lit(0)).cast(J.MONEY)

    held = (spans.groupBy("user_id", "span")
            .agg(given("id").alias("event_id"), given("rank_id").alias("rank_id"), given("event_ts").alias("valid_from"),
                 F.count_if(~F.col("is_rank")).alias("payments"), total("paid").alias("payment_sum"),
                 total("granted").alias("granted_sum"))
            .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("span"))))
    owners = accounts.select(F.col("id").alias("account_id"), F.col("order_user_id").alias("user_id")).distinct()
    names = ranks.select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name"), "bonus_percent").distinct()
    return (held.join(owners, "user_id").join(names, "rank_id", "left")
            .select("account_id", "event_id", "rank_id", "rank_name", "bonus_percent", "valid_from", "valid_to",
                    "payments", "payment_sum", "granted_sum"))


def courier_month_over_month(ledger: DataFrame) -> DataFrame:
    """Each ledger row with its change against the calendar month before; null without a row for that month."""
    month = F.col("settlement_year") * 12 + F.col("settlement_month")
    by_courier = Window.partitionBy("courier_key").orderBy("_month")
    rows = ledger.withColumn("_month", month)
    follows = F.lag("_month").over(by_courier) == F.col("_month") - 1

    def previous(column: str) -> Column:
        return F.when(follows, F.lag(column).over(by_courier))

    return rows.select(
        "courier_key", "courier_name", "settlement_year", "settlement_month",
        F.col("orders_count").alias("deliveries"),
        (F.col("orders_count") - previous("orders_count")).alias("deliveries_change"),
        "rate_avg", previous("rate_avg").alias("previous_rate_avg"),
        (F.col("rate_avg") - previous("rate_avg")).alias("rate_change"),
        F.col("courier_reward_sum").alias("payout"),
        (F.col("courier_reward_sum") - previous("courier_reward_sum")).cast(J.MONEY).alias("payout_change"))


def order_payment_reconciliation(order_docs: DataFrame, outbox: DataFrame) -> DataFrame:
    """Orders known to only one of the order and loyalty systems, or paid differently in them."""
    v = F.col("_v")
    documented = (documents.latest_versions(order_docs).withColumn("_v", J.parse("object_value"))
                  .select("object_id", "update_ts", J.text(v, "$._id").alias("order_key"),
                          J.text(v, "$.final_status").alias("order_status"),
                          J.money(v, "$.payment").alias("document_payment"),
                          J.money(v, "$.bonus_grant").alias("document_granted"))
                  .where(F.col("order_key").isNotNull()))
    documented = latest_per_key(documented, ["order_key"], ["update_ts", "object_id"]).withColumn("_d", F.lit(True))
    paid = (outbox.where(F.col("event_type") == BONUS_EVENT).withColumn("_v", J.parse("event_value"))
            .select("id", J.text(v, "$.order_id").alias("order_key"), J.money(v, "$.payment_sum").alias("event_payment"),
                    J.money(v, "$.granted_sum").alias("event_granted"))
            .where(F.col("order_key").isNotNull()))
    paid = latest_per_key(paid, ["order_key"], ["id"]).withColumn("_p", F.lit(True))
    same = (F.col("document_payment").eqNullSafe(F.col("event_payment"))
            & F.col("document_granted").eqNullSafe(F.col("event_granted")))
    issue = (F.when(F.col("_p").isNull(), "no_payment").when(F.col("_d").isNull(), "no_order")
             .when(~same, "amounts_differ"))
    return (documented.join(paid, "order_key", "full").withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("order_key", "issue", "order_status", "document_payment", "event_payment", "document_granted",
                    "event_granted"))


def paid_price_audit(fact: DataFrame, orders: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Sales lines charged at another price than the menu in force when the order was placed.

    A restaurant's version times travel as one short list, so that each order finds
    its version within its own row. The lists grow with menu changes, not with
    orders, and prices are then joined on equal keys: there is no range join, and a
    restaurant with a large share of the orders is not gathered in one place.
    """
    versions = menu_versions(restaurant_docs)
    times = versions.groupBy("restaurant_key").agg(F.collect_list("version_ts").alias("_times"))
    in_force = F.array_max(F.filter("_times", lambda t: t <= F.col("order_ts")))
    placed = (orders.select("order_key", "restaurant_key", "order_ts").join(times, "restaurant_key", "left")
              .select("order_key", "restaurant_key", "order_ts", in_force.alias("version_ts")))
    sold = fact.withColumnRenamed("product_restaurant_key", "restaurant_key").join(placed, ["order_key", "restaurant_key"])
    menu = menu_prices(versions).select("restaurant_key", "version_ts", "product_id", F.col("price").alias("menu_price"))
    overcharge = F.col("count") * (F.col("price") - F.col("menu_price"))
    return (sold.join(menu, ["restaurant_key", "version_ts", "product_id"], "left")
            .where(~F.col("price").eqNullSafe(F.col("menu_price")))
            .select("order_key", "product_id", "restaurant_key", "order_ts", "count", F.col("price").alias("paid_price"),
                    "menu_price", overcharge.cast(J.MONEY).alias("overcharge")))


def courier_payout_corrections(paid: DataFrame, due: DataFrame, couriers: DataFrame, as_of) -> DataFrame:
    """What each courier is still owed for the month settled on ``as_of``: the ledger of all rows against the one that was paid."""
    year, month = previous_month(as_of)

    def settled(ledger: DataFrame, name: str) -> DataFrame:
        return (ledger.where((F.col("settlement_year") == year) & (F.col("settlement_month") == month))
                .select("courier_key", F.col("courier_reward_sum").alias(name)))

    names = couriers.select(F.col("courier_id").alias("courier_key"), "courier_name")
    sums = [F.coalesce(c, F.lit(0)).cast(J.MONEY).alias(c) for c in ("paid_sum", "due_sum")]
    return (settled(paid, "paid_sum").join(settled(due, "due_sum"), "courier_key", "full").join(names, "courier_key", "left")
            .select("courier_key", "courier_name", F.lit(year).alias("settlement_year"), F.lit(month).alias("settlement_month"), *sums)
            .withColumn("correction", (F.col("due_sum") - F.col("paid_sum")).cast(J.MONEY)))


def _bonus_flow(outbox: DataFrame) -> DataFrame:
    """Bonuses granted and paid by each payment event; of elements that repeat a product the last counts."""
    v = F.col("_v")
    payments = F.transform(J.array_of(v, "$.product_payments"), lambda e: F.struct(
        J.text(e, "$.product_id").alias("product"), F.coalesce(J.money(e, "$.bonus_grant"), F.lit(0)).alias("granted"),
        F.coalesce(J.money(e, "$.bonus_payment"), F.lit(0)).alias("paid")))
    last = F.filter("_p", lambda e, i: e["product"].isNull() | (F.array_position(F.reverse(F.transform("_p", lambda x: x["product"])), e["product"])
                                                               == F.size("_p") - i))

    def total(name: str) -> Column:
        return F.aggregate("_p", F.lit(0).cast("decimal(20,2)"), lambda a, e: (a + e[name]).cast("decimal(20,2)"))

    return (J.parsed(outbox.where(F.col("event_type") == BONUS_EVENT), "event_value")
            .select("id", "event_ts", J.string(v, "$.user_id").alias("user_id"), F.coalesce(payments, F.array()).alias("_p"))
            .withColumn("_p", last).select("id", "event_ts", "user_id", total("granted").alias("granted"), total("paid").alias("paid"))
            .where("user_id IS NOT NULL").distinct())


def loyalty_balance_reconciliation(accounts: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per account and month, bonuses granted and paid, and the reported balance against the one expected.

    The expected balance restarts at the last report of an earlier month. A month's
    events are summed apart before and after its last report; only these sums, a
    few per account, are put in order, so no account's events have to be in one place.
    """
    v, month = F.col("_v"), F.trunc("event_ts", "month").alias("period")
    flow = _bonus_flow(outbox).select("*", month)
    reports = (J.parsed(outbox.where(F.col("event_type") == BALANCE_EVENT), "event_value")
               .select("id", "event_ts", month, J.string(v, "$.user_id").alias("user_id"), J.money(v, "$.balance").alias("balance"))
               .where("user_id IS NOT NULL AND balance IS NOT NULL"))
    last = latest_per_key(reports, ["user_id", "period"], ["event_ts", "id"]).withColumnsRenamed({"event_ts": "_ts", "id": "_id"})
    net = F.col("granted") - F.col("paid")
    before = F.struct("event_ts", "id") < F.struct("_ts", "_id")
    moved = (flow.join(last.select("user_id", "period", "_ts", "_id"), ["user_id", "period"], "left").groupBy("user_id", "period")
             .agg(F.sum("granted").alias("granted"), F.sum("paid").alias("paid"), F.sum(net).alias("net"),
                  F.sum(F.when(before, net)).alias("early")))
    months = moved.join(last.select("user_id", "period", "balance"), ["user_id", "period"], "full").fillna(0, ["granted", "paid", "net", "early"])
    earlier = Window.partitionBy("user_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    at_report = F.coalesce(F.sum("net").over(earlier), F.lit(0)) + F.col("early")
    known = months.withColumn("_at", at_report)
    previous = F.last(F.when(F.col("balance").isNotNull(), F.col("balance") - F.col("_at")), ignorenulls=True).over(earlier)
    expected = F.when(F.col("balance").isNotNull(), previous + F.col("_at")).cast(J.MONEY)
    owners = accounts.select(F.col("id").alias("account_id"), F.col("order_user_id").alias("user_id")).distinct()
    return (known.withColumn("expected_balance", expected).join(owners, "user_id")
            .select("account_id", F.year("period").alias("year"), F.month("period").alias("month"),
                    F.col("granted").cast(J.MONEY).alias("bonus_granted"), F.col("paid").cast(J.MONEY).alias("bonus_paid"),
                    F.col("balance").alias("reported_balance"), "expected_balance",
                    (F.col("balance") - F.col("expected_balance")).cast(J.MONEY).alias("difference")))
