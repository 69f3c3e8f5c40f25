"""Data contracts: the rules the warehouse's tables must satisfy, as Spark jobs.

Parquet enforces no constraints, so each rule is a job returning the rows
that break it. Each check makes one pass over its candidates and emits one
row per broken rule through ``stack``-style unions of flag columns, never a
per-rule rescan. Candidates are the records the warehouse would load:

* latest user, restaurant and order versions;
* restaurant menu elements as the product dimension picks them;
* current delivery and courier records;
* every product element of every parsable loyalty payment event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.store import TableStore
from ledgerline.plans import api, documents, sales
from ledgerline.plans.warehouse import Warehouse


def _flags(df: DataFrame, entity: str, record_key: Column, flags: dict[str, Column], label: str) -> DataFrame:
    names = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                      for name, cond in flags.items()]))
    return (df.select(F.lit(entity).alias("entity"), record_key.alias("record_key"), names.alias("_names"))
            .where(F.size("_names") > 0)
            .select("entity", "record_key", F.explode("_names").alias(label)))


def _sale_key() -> Column:
    return F.concat_ws("/", F.col("event_id").cast("string"), F.coalesce(F.col("product_id"), F.lit("")))


def _document_key(value: Column) -> Column:
    """A document's own ``_id``, or its object id where it has none."""
    return F.coalesce(J.text(value, "$._id"), F.col("object_id"))


def _order_key() -> Column:
    return F.coalesce("order_key", "object_id")


def _product_key() -> Column:
    return F.concat_ws("/", F.col("product_id"), F.col("restaurant_key"))


def check_not_null(wh: Warehouse) -> DataFrame:
    """Required fields that are missing or JSON null in the records the warehouse would load."""
    m = J.missing
    c = F.col
    users = wh.latest_users.select("object_id", J.parse("object_value").alias("v"))
    restaurants = wh.latest_restaurants.select("object_id", J.parse("object_value").alias("v"))
    v = F.col("v")
    parts = [
        _flags(users, "user", _document_key(v),
               {"_id": m(J.raw(v, "$._id")), "name": m(J.raw(v, "$.name")), "login": m(J.raw(v, "$.login"))},
               "field"),
        _flags(restaurants, "restaurant", _document_key(v),
               {"_id": m(J.raw(v, "$._id")), "name": m(J.raw(v, "$.name")),
                "update_ts": m(J.raw(v, "$.update_ts"))}, "field"),
        _flags(wh.order_fields, "order", _order_key(),
               {"_id": c("order_key").isNull(), "date": c("date_missing"),
                "final_status": c("final_status_missing"), "restaurant.id": c("restaurant_missing"),
                "user.id": c("user_missing")}, "field"),
        _flags(wh.picked_menu_elements, "product", _product_key(),
               {"_id": c("product_id").isNull(), "name": c("name_missing"),
                "price": c("product_price_missing")}, "field"),
        _flags(wh.delivery_records, "delivery", c("delivery_id"),
               {"delivery_id": c("delivery_id").isNull(), "order_id": c("order_id_missing"),
                "courier_id": c("courier_id_missing"), "delivery_ts": c("delivery_ts_missing"),
                "rate": c("rate_missing"), "sum": c("sum_missing"), "tip_sum": c("tip_sum_missing"),
                "address": c("address_missing")}, "field"),
        _flags(wh.courier_records, "courier", c("courier_id"),
               {"_id": c("courier_id").isNull(), "name": c("name_missing")}, "field"),
        _flags(wh.payment_elements, "sale_line", _sale_key(),
               {"product_id": c("product_id_missing"), "quantity": c("count_missing"),
                "price": c("price_missing"), "product_cost": c("total_sum_missing"),
                "bonus_payment": c("bonus_payment_missing"), "bonus_grant": c("bonus_grant_missing"),
                "order_id": c("order_id_missing")}, "field"),
    ]
    return _union(parts).distinct()


def check_ranges(wh: Warehouse) -> DataFrame:
    """Values outside the allowed ranges, checked on non-null values that convert."""
    c = F.col
    year = F.year("order_ts")
    parts = [
        _flags(wh.delivery_records, "delivery", c("delivery_id"),
               {"rate_1_5": ~c("rate").between(1, 5), "sum_ge_0": c("sum") < 0,
                "tip_sum_ge_0": c("tip_sum") < 0}, "rule"),
        _flags(wh.picked_menu_elements, "product", _product_key(),
               {"price_ge_0": c("product_price") < 0}, "rule"),
        _flags(wh.payment_elements, "sale_line", _sale_key(),
               {"count_ge_0": c("count") < 0, "price_ge_0": c("price") < 0,
                "total_sum_ge_0": c("total_sum") < 0, "bonus_payment_ge_0": c("bonus_payment") < 0,
                "bonus_grant_ge_0": c("bonus_grant") < 0}, "rule"),
        _flags(wh.order_fields, "order", _order_key(),
               {"year_2022_2499": ~year.between(2022, 2499)}, "rule"),
    ]
    return _union(parts).distinct()


def check_unique(wh: Warehouse) -> DataFrame:
    """Keys naming several things: shared product ids, conflicting delivery records, renamed couriers."""
    products = (wh.dim_products.groupBy(F.col("product_id").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
                .select(F.lit("product_id").alias("key_name"), "key_value", "count"))
    return _union([products, api.conflicting_deliveries(wh.raw.delivery_pages),
                   api.renamed_couriers(wh.raw.courier_pages)])


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """References to users, restaurants, orders, products and couriers the warehouse does not hold."""
    c = F.col

    def broken(children: DataFrame, relation: str, child_key: Column, ref: Column,
               parents: DataFrame, parent_key: str) -> DataFrame:
        refs = children.select(child_key.alias("child_key"), ref.alias("missing_key")).where(
            c("missing_key").isNotNull())
        return (refs.join(parents.select(c(parent_key).alias("missing_key")), "missing_key", "left_anti")
                .select(F.lit(relation).alias("relation"), "child_key", "missing_key"))

    orders, elements, records = wh.order_fields, wh.payment_elements, wh.delivery_records
    parts = [
        broken(orders, "order_user", _order_key(), c("user_key"), wh.dim_users, "user_id"),
        broken(orders, "order_restaurant", _order_key(), c("restaurant_key"), wh.dim_restaurants,
               "restaurant_id"),
        broken(elements, "event_order", c("event_id").cast("string"), c("order_id"), wh.dim_orders, "order_key"),
        broken(elements, "event_product", _sale_key(), c("product_id"), wh.dim_products, "product_id"),
        broken(records, "delivery_order", c("delivery_id"), c("order_id"), wh.dim_orders, "order_key"),
        broken(records, "delivery_courier", c("delivery_id"), c("courier_id"), wh.dim_couriers, "courier_id"),
        broken(wh.raw.loyalty_users, "loyalty_user", c("id").cast("string"), c("order_user_id"),
               wh.dim_users, "user_id"),
    ]
    return _union(parts).distinct()


def coerce_typed_rows(wh: Warehouse) -> DataFrame:
    """Payloads that do not parse and values that do not fit their declared types.

    A menu price is found by its document and product, a sale line by its event and its
    place in the event, from 1. Times may carry a fraction.
    """
    raw = wh.raw
    c = F.col

    def payloads(df: DataFrame, source: str, key: str, text: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), c(key).cast("string").alias("record_key"),
                         F.lit("_json").alias("field"), c(text).alias("raw"))

    def values(df: DataFrame, source: str, key: Column, fields: dict[str, str]) -> DataFrame:
        """``fields``: reported name -> column holding the JSON text of values that do not convert."""
        rows = [df.select(F.lit(source).alias("source"), key.alias("record_key"), F.lit(name).alias("field"),
                          c(raw_col).alias("raw"))
                .where(c(raw_col).isNotNull())
                for name, raw_col in fields.items()]
        return _union(rows)

    v = F.col("v")
    restaurants = (wh.latest_restaurants.select("object_id", J.parse("object_value").alias("v"))
                   .select("object_id", *J.checked(v, "$.update_ts", J.timestamp(v, "$.update_ts", fraction=True), "ts")))
    menu = wh.picked_menu_elements.join(
        wh.dim_restaurants.select(c("restaurant_id").alias("restaurant_key")), "restaurant_key", "left_semi")
    parts = [
        payloads(documents.rejected_versions(raw.order_docs), "order_docs", "object_id", "object_value"),
        payloads(documents.rejected_versions(raw.restaurant_docs), "restaurant_docs", "object_id", "object_value"),
        payloads(documents.rejected_versions(raw.user_docs), "user_docs", "object_id", "object_value"),
        payloads(sales.rejected_events(raw.bonus_outbox), "bonus_outbox", "event_id", "event_value"),
        values(wh.order_fields, "order_docs", c("object_id"), {"date": "date_raw"}),
        values(restaurants, "restaurant_docs", c("object_id"), {"update_ts": "ts_raw"}),
        values(menu, "restaurant_docs", F.concat_ws("/", "object_id", F.coalesce("product_id", F.lit(""))), {"price": "product_price_raw"}),
        values(wh.delivery_records, "delivery_pages", c("delivery_id"),
               {"delivery_ts": "delivery_ts_raw", "rate": "rate_raw", "sum": "sum_raw", "tip_sum": "tip_sum_raw"}),
        values(wh.payment_elements, "bonus_outbox", F.concat_ws("/", "event_id", c("position") + 1),
               {"quantity": "count_raw", "price": "price_raw", "product_cost": "total_sum_raw",
                "bonus_payment": "bonus_payment_raw", "bonus_grant": "bonus_grant_raw"}),
    ]
    return _union(parts).distinct()


def apply_defaults(winning: DataFrame) -> DataFrame:
    """Loyalty measures of each winning element, absent keys filled with zero.

    An explicit JSON null stays null (the not-null check reports it).
    ``defaulted`` names the keys that were filled.
    """
    zero = F.lit(0).cast("decimal(14,2)")
    absent_paid = F.col("bonus_payment_absent")
    absent_granted = F.col("bonus_grant_absent")
    return winning.select(
        "event_id", "product_id",
        F.when(absent_paid, zero).otherwise(F.col("bonus_payment")).alias("bonus_payment"),
        F.when(absent_granted, zero).otherwise(F.col("bonus_grant")).alias("bonus_grant"),
        F.array_compact(F.array(F.when(absent_paid, F.lit("bonus_payment")),
                                F.when(absent_granted, F.lit("bonus_grant")))).alias("defaulted"))


def data_quality_summary(not_null: DataFrame, ranges: DataFrame, unique: DataFrame, foreign: DataFrame,
                         typed: DataFrame) -> DataFrame:
    """Violation counts by check and category."""
    def count(df: DataFrame, check: str, category: str) -> DataFrame:
        return (df.groupBy(F.col(category).alias("category")).agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(check).alias("check"), "category", "violations"))
    return _union([count(not_null, "check_not_null", "entity"), count(ranges, "check_ranges", "entity"),
                   count(unique, "check_unique", "key_name"), count(foreign, "check_foreign_keys", "relation"),
                   count(typed, "coerce_typed_rows", "source")])


def surrogate_keys(wh: Warehouse) -> DataFrame:
    """Every dimension's natural keys with their surrogate ids."""
    c = F.col
    rows = [
        wh.dim_users.select(F.lit("dim_users").alias("entity"), c("user_id").alias("natural_key"), "id"),
        wh.dim_restaurants.select(F.lit("dim_restaurants").alias("entity"), c("restaurant_id").alias("natural_key"),
                                  "id"),
        wh.dim_timestamps.select(F.lit("dim_timestamps").alias("entity"),
                                 F.col("ts").cast("string").alias("natural_key"), "id"),
        wh.dim_products.select(F.lit("dim_products").alias("entity"),
                               F.concat_ws("/", "product_id", "restaurant_key").alias("natural_key"), "id"),
        wh.dim_orders.select(F.lit("dim_orders").alias("entity"), c("order_key").alias("natural_key"), "id"),
        wh.dim_deliveries.select(F.lit("dim_deliveries").alias("entity"), c("delivery_id").alias("natural_key"),
                                 "id"),
        wh.dim_couriers.select(F.lit("dim_couriers").alias("entity"), c("courier_id").alias("natural_key"), "id"),
    ]
    return _union(rows)


def surrogate_collisions(keys: DataFrame) -> DataFrame:
    """Natural keys whose id is shared with another key of the same entity."""
    shared = (keys.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("keys_with_id"))
              .where(F.col("keys_with_id") > 1))
    return keys.join(shared, ["entity", "id"]).select("entity", "natural_key", "id", "keys_with_id")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RejectedRows(RuntimeError):
    """Raised when a load must stop because values or payloads do not fit their types."""


def quarantine(store: TableStore, rejects: DataFrame, allowed: bool) -> DataFrame:
    """Store rejected values apart from the loaded data; unless that is ``allowed``, any reject stops the load.

    The rejects are counted while they are written, so nothing is computed twice.
    """
    seen = Observation("rejects")
    stored = store.write("quarantine", rejects.observe(seen, F.count(F.lit(1)).alias("n")))
    if seen.get["n"] and not allowed:
        raise RejectedRows(f"{seen.get['n']} rejected values; see the quarantine table")
    return stored
