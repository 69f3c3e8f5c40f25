"""The warehouse's dimensions, built from latest documents and API records.

Every dimension carries a surrogate ``id`` that is a pure function of its
natural key (see ``ledgerline.functions.keys``). Type-1 semantics: one row per
natural key holding the current attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.keys import surrogate_id
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.merge import merge_dimension
from ledgerline.plans import documents
from ledgerline.plans.documents import valid_versions

# Upper bound of an open validity interval.
OPEN_END = "2099-12-31 00:00:00"

# Order statuses that close an order.
FINAL_STATUSES = ("CLOSED", "CANCELLED")


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def user_fields(latest_users: DataFrame) -> DataFrame:
    v = J.parse("object_value")
    return latest_users.select(
        "object_id", "update_ts", "object_value",
        J.text(v, "$._id").alias("user_id"),
        J.text(v, "$.name").alias("user_name"),
        J.text(v, "$.login").alias("user_login"))


def dim_users(latest_users: DataFrame) -> DataFrame:
    """One row per user: payload ``_id``, name and login exactly as given.

    Documents are keyed by ``object_id`` but users by the payload ``_id``. When
    the latest versions of two documents name the same ``_id``, the one with
    the greater ``(update_ts, object_id)`` describes the user.
    """
    return users_of(user_fields(latest_users))


def users_of(fields: DataFrame) -> DataFrame:
    """The user dimension from the typed fields of latest documents."""
    ok = (fields
          .where(F.col("user_id").isNotNull() & F.col("user_name").isNotNull()
                 & F.col("user_login").isNotNull()))
    one = latest_per_key(ok, ["user_id"], ["update_ts", "object_id"], ["user_name", "user_login"])
    return one.select(surrogate_id("user_id").alias("id"), "user_id", "user_name", "user_login")


def merge_users(users: DataFrame, staged: DataFrame, versions: DataFrame) -> DataFrame:
    """``users`` after new document ``versions`` join the ``staged`` latest ones; known users keep their ids.

    A document may come to describe another user, so every user that a changed
    document described before or describes now is worked out anew.
    """
    staged = staged.select(*documents.DOCUMENT_COLUMNS)
    incoming = documents.latest_versions(versions)
    latest = latest_per_key(staged.unionByName(incoming), ["object_id"], ["update_ts", "object_value"])
    before = staged.join(incoming.select("object_id"), "object_id", "left_semi")
    touched = user_fields(before.unionByName(incoming)).where("user_id IS NOT NULL").select("user_id").distinct()
    described = user_fields(latest).join(touched, "user_id", "left_semi").select(*documents.DOCUMENT_COLUMNS)
    return merge_dimension(users, dim_users(described), ["user_id"], touched)


def rejected_users(latest_users: DataFrame) -> DataFrame:
    """Latest user versions lacking ``_id``, name or login."""
    return (user_fields(latest_users)
            .where(F.col("user_id").isNull() | F.col("user_name").isNull() | F.col("user_login").isNull())
            .select("object_id", "update_ts", "object_value"))


def restaurant_fields(latest_restaurants: DataFrame) -> DataFrame:
    v = J.parse("object_value")
    return latest_restaurants.select(
        "object_id", "update_ts", "object_value",
        J.text(v, "$._id").alias("restaurant_id"),
        J.text(v, "$.name").alias("restaurant_name"),
        J.timestamp(v, "$.update_ts", fraction=True).alias("active_from"))


def dim_restaurants(latest_restaurants: DataFrame) -> DataFrame:
    """One row per restaurant; valid from the document's own change time.

    As for users, two documents naming one ``_id`` resolve to the greater
    ``(update_ts, object_id)``.
    """
    return restaurants_of(restaurant_fields(latest_restaurants))


def restaurants_of(fields: DataFrame) -> DataFrame:
    """The restaurant dimension from the typed fields of latest documents."""
    ok = (fields
          .where(F.col("restaurant_id").isNotNull() & F.col("restaurant_name").isNotNull()
                 & F.col("active_from").isNotNull()))
    one = latest_per_key(ok, ["restaurant_id"], ["update_ts", "object_id"],
                         ["restaurant_name", "active_from"])
    return one.select(surrogate_id("restaurant_id").alias("id"), "restaurant_id", "restaurant_name",
                      "active_from", open_end().alias("active_to"))


ORDER_FIELDS = ("order_key", "order_status", "user_key", "restaurant_key", "order_ts", "date_missing",
                "date_raw", "final_status_missing", "user_missing", "restaurant_missing")


def order_versions(order_docs: DataFrame) -> DataFrame:
    """Typed fields of every order document version, with ``usable`` for those that parse. Each text is parsed once."""
    v = F.col("_v")
    versions = order_docs.select(*documents.DOCUMENT_COLUMNS).withColumn("_v", J.parse("object_value")).select(
        "object_id", "update_ts", "object_value",
        (F.col("_v").isNotNull() & J.starts_as("object_value", "{")).alias("usable"),
        J.text(v, "$._id").alias("order_key"),
        J.text(v, "$.final_status").alias("order_status"),
        J.text(v, "$.user.id").alias("user_key"),
        J.text(v, "$.restaurant.id").alias("restaurant_key"),
        *J.checked(v, "$.date", J.timestamp(v, "$.date", fraction=True), "order_ts"),
        J.absent_or_null(v, "$.final_status").alias("final_status_missing"),
        J.absent_or_null(v, "$.user.id").alias("user_missing"),
        J.absent_or_null(v, "$.restaurant.id").alias("restaurant_missing"))
    return versions.withColumnRenamed("order_ts_missing", "date_missing").withColumnRenamed(
        "order_ts_raw", "date_raw")


def order_fields(order_docs: DataFrame) -> DataFrame:
    """Fields of each order document's latest usable version, chosen as in ``documents.latest_versions``."""
    # Usable versions win over unusable ones inside the aggregate, so no
    # filter precedes the parse; groups whose winner is unusable are dropped.
    latest = latest_per_key(order_versions(order_docs), ["object_id"], ["usable", "update_ts", "object_value"], list(ORDER_FIELDS))
    return latest.where(F.col("usable")).drop("usable", "object_value")


def dim_timestamps(orders: DataFrame) -> DataFrame:
    """One row per distinct order time of closed or cancelled orders."""
    ts = (orders.where(F.col("order_status").isin(*FINAL_STATUSES) & F.col("order_ts").isNotNull())
          .select(F.col("order_ts").alias("ts")).distinct())
    return ts.select(
        surrogate_id(F.col("ts").cast("string")).alias("id"), "ts",
        F.year("ts").cast("smallint").alias("year"),
        F.month("ts").cast("smallint").alias("month"),
        F.dayofmonth("ts").cast("smallint").alias("day"),
        F.date_format("ts", "HH:mm:ss").alias("time"),
        F.to_date("ts").alias("date"))


def dim_orders(orders: DataFrame, users: DataFrame, restaurants: DataFrame,
               timestamps: DataFrame) -> DataFrame:
    """Orders whose user, restaurant and order time are all in their dimensions.

    No status filter: an unfinished order that shares its second with a
    finished one is present.
    """
    # Two documents naming one order _id resolve to the greater (update_ts, object_id).
    one = latest_per_key(orders.where(F.col("order_key").isNotNull()), ["order_key"],
                         ["update_ts", "object_id"], ["order_status", "user_key", "restaurant_key", "order_ts"])
    # Users and order times grow with the orders: merge joins keep them off the driver.
    known = (one
             .join(users.select(F.col("user_id").alias("user_key")).hint("merge"), "user_key", "left_semi")
             .join(restaurants.select(F.col("restaurant_id").alias("restaurant_key")),
                   "restaurant_key", "left_semi")
             .join(timestamps.select(F.col("ts").alias("order_ts")).hint("merge"), "order_ts", "left_semi"))
    return known.select(surrogate_id("order_key").alias("id"), "order_key", "order_status",
                        "user_key", "restaurant_key", "order_ts")


def menu_elements(restaurant_docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Every menu element of every usable version of known restaurants.

    ``version_rank`` orders versions of one restaurant sharing an
    ``update_ts`` by their text, so choosing elements needs no document text
    in the shuffle. Exact repeats get distinct ranks but equal content.
    """
    v = J.parse("object_value")
    versions = (valid_versions(restaurant_docs)
                .select("object_id", "update_ts", "object_value", J.text(v, "$._id").alias("restaurant_key"))
                .join(restaurants.select(F.col("restaurant_id").alias("restaurant_key")),
                      "restaurant_key", "left_semi"))
    ties = Window.partitionBy("restaurant_key", "update_ts").orderBy("object_value")
    ranked = versions.withColumn("version_rank", F.row_number().over(ties))
    e = F.col("element")
    return (ranked
            .select("object_id", "restaurant_key", "update_ts", "version_rank",
                    F.posexplode(J.array_of(J.parse("object_value"), "$.menu")).alias("position", "element"))
            .select("object_id", "restaurant_key", "update_ts", "version_rank", "position",
                    J.text(e, "$._id").alias("product_id"),
                    J.text(e, "$.name").alias("product_name"),
                    J.absent_or_null(e, "$.name").alias("name_missing"),
                    *J.checked(e, "$.price", J.money(e, "$.price"), "product_price"))
            .where(F.col("product_id").isNotNull()))


def picked_menu_elements(restaurant_docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per (restaurant, product) the element from the latest version holding it.

    Within one menu the last element with the id wins. Items dropped from
    later menus keep their last element.
    """
    return latest_per_key(menu_elements(restaurant_docs, restaurants),
                          ["restaurant_key", "product_id"],
                          ["update_ts", "version_rank", "position"],
                          ["product_name", "product_price", "name_missing", "product_price_missing",
                           "product_price_raw", "object_id"])


def dim_products(picked: DataFrame) -> DataFrame:
    """One row per product and restaurant with a name and a convertible price."""
    ok = picked.where(F.col("product_name").isNotNull() & F.col("product_price").isNotNull())
    return ok.select(surrogate_id("product_id", "restaurant_key").alias("id"), "product_id",
                     "restaurant_key", "product_name", "product_price",
                     F.col("update_ts").alias("active_from"), open_end().alias("active_to"))


def valid_deliveries(records: DataFrame) -> DataFrame:
    """Delivery records that pass typing and range rules."""
    return records.where(
        F.col("delivery_ts").isNotNull()
        & F.col("rate").between(1, 5)
        & (F.col("sum") >= 0) & (F.col("tip_sum") >= 0)
        & F.col("address").isNotNull())


def dim_deliveries(records: DataFrame) -> DataFrame:
    """One row per delivery whose current record is valid."""
    return valid_deliveries(records).select(
        surrogate_id("delivery_id").alias("id"), "delivery_id", "delivery_ts", "rate",
        "sum", "tip_sum", "address")


def quarantined_deliveries(records: DataFrame) -> DataFrame:
    """Current delivery records that fail typing or range rules."""
    return records.join(valid_deliveries(records).select("delivery_id"), "delivery_id", "left_anti")


def dim_couriers(records: DataFrame) -> DataFrame:
    """One row per courier with its latest name, exactly as given."""
    return (records.where(F.col("courier_name").isNotNull())
            .select(surrogate_id("courier_id").alias("id"), "courier_id", "courier_name"))
