"""Delivery-service API responses: landing, rejects and record shredding.

Each raw row is one HTTP response: ``request_id``, ``request_date`` and the
body ``response``, normally a JSON array of records. Error objects and invalid
text are rejects. Records are chosen per key from the latest fetch, so a
record fetched again later (for example after a rename) replaces the earlier
one, whatever order pages land in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.latest import latest_per_key

PAGE_COLUMNS = ("request_id", "request_date", "response")


def rejected_responses(pages: DataFrame, source: str) -> DataFrame:
    """Responses that cannot be landed: invalid JSON or JSON that is not an array."""
    parsed = J.parse("response")
    reason = (F.when(parsed.isNull(), F.lit("invalid_json"))
              .when(~J.starts_as("response", "["), F.lit("not_array")))
    return (pages.select(F.lit(source).alias("source"), "request_id", "request_date",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def array_pages(pages: DataFrame) -> DataFrame:
    """Responses that parse as JSON arrays (empty ones included)."""
    return pages.select(*PAGE_COLUMNS).where(J.is_array("response"))


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Every response that is a non-empty array, its body canonical, with the number of records."""
    parsed = F.col("_v")
    return (J.parsed(pages.select(*PAGE_COLUMNS), "response", "[")
            .select("request_id", "request_date", J.canonical(parsed).alias("response"),
                    F.array_size(J.array_of(parsed, "$")).cast("int").alias("record_count"))
            .where(F.col("record_count") > 0))


def staged_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct non-empty body, compared as parsed JSON.

    ``request_id`` and ``request_date`` come from the latest fetch of the body
    (ties: greatest request id); ``record_count`` is the number of records.
    """
    latest = latest_per_key(accepted_pages(pages), ["response"], ["request_date", "request_id"], ["record_count"])
    return latest.select("request_id", "request_date", "response", "record_count")


def merge_pages(staged: DataFrame, pages: DataFrame) -> DataFrame:
    """Merge fetched pages into staged pages; a repeated body only refreshes its request."""
    incoming = staged_pages(pages)
    both = staged.select("request_id", "request_date", "response", "record_count").unionByName(incoming)
    latest = latest_per_key(both, ["response"], ["request_date", "request_id"], ["record_count"])
    return latest.select("request_id", "request_date", "response", "record_count")


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per record of every array response: request, position and the record.

    Each response is parsed once. A response that is not an array has nothing
    to explode, so no filter precedes the parse.
    """
    return (pages.select(*PAGE_COLUMNS)
            .select("request_id", "request_date",
                    F.posexplode(J.array_of(J.parse("response"), "$")).alias("position", "record")))


def delivery_fields(elements: DataFrame) -> DataFrame:
    """Typed delivery record fields with their checks."""
    r = F.col("record")
    return elements.select(
        "request_id", "request_date", "position",
        J.text(r, "$.delivery_id").alias("delivery_id"),
        J.text(r, "$.order_id").alias("order_id"),
        J.text(r, "$.courier_id").alias("courier_id"),
        J.text(r, "$.address").alias("address"),
        *J.checked(r, "$.delivery_ts", J.timestamp(r, "$.delivery_ts", fraction=True), "delivery_ts"),
        *J.checked(r, "$.rate", J.integer(r, "$.rate"), "rate"),
        *J.checked(r, "$.sum", J.money(r, "$.sum"), "sum"),
        *J.checked(r, "$.tip_sum", J.money(r, "$.tip_sum"), "tip_sum"),
        J.text(r, "$.delivery_ts").alias("delivery_ts_text"),
        J.text(r, "$.rate").alias("rate_text"),
        J.absent_or_null(r, "$.address").alias("address_missing"),
        J.absent_or_null(r, "$.order_id").alias("order_id_missing"),
        J.absent_or_null(r, "$.courier_id").alias("courier_id_missing"),
    )


DELIVERY_RECORD_COLUMNS = (
    "order_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum",
    "delivery_ts_text", "rate_text", "delivery_ts_missing", "rate_missing", "sum_missing", "tip_sum_missing",
    "address_missing", "order_id_missing", "courier_id_missing",
    "delivery_ts_raw", "rate_raw", "sum_raw", "tip_sum_raw",
)


def delivery_records(pages: DataFrame) -> DataFrame:
    """The current record of each delivery: the one from the latest fetch.

    Ties on ``request_date`` go to the greatest ``request_id``, then to the
    later position within the page.
    """
    fields = delivery_fields(page_elements(pages)).where(F.col("delivery_id").isNotNull())
    return latest_per_key(fields, ["delivery_id"], ["request_date", "request_id", "position"],
                          list(DELIVERY_RECORD_COLUMNS))


def courier_records(pages: DataFrame) -> DataFrame:
    """The current record of each courier: the one from the latest fetch."""
    r = F.col("record")
    fields = (page_elements(pages)
              .select("request_id", "request_date", "position",
                      J.text(r, "$._id").alias("courier_id"),
                      J.text(r, "$.name").alias("courier_name"),
                      J.absent_or_null(r, "$.name").alias("name_missing"))
              .where(F.col("courier_id").isNotNull()))
    return latest_per_key(fields, ["courier_id"], ["request_date", "request_id", "position"],
                          ["courier_name", "name_missing"])


def conflicting_deliveries(pages: DataFrame) -> DataFrame:
    """Delivery ids whose records differ in content across all fetched responses."""
    r = F.col("record")
    contents = (page_elements(pages)
                .select(J.text(r, "$.delivery_id").alias("key_value"),
                        F.sha2(J.canonical(r), 256).alias("digest"))
                .where(F.col("key_value").isNotNull())
                .distinct())
    return (contents.groupBy("key_value").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1)
            .select(F.lit("delivery_id").alias("key_name"), "key_value", "count"))


def renamed_couriers(pages: DataFrame) -> DataFrame:
    """Courier ids seen with more than one distinct name."""
    r = F.col("record")
    names = (page_elements(pages)
             .select(J.text(r, "$._id").alias("key_value"), J.text(r, "$.name").alias("name"))
             .where(F.col("key_value").isNotNull() & F.col("name").isNotNull())
             .distinct())
    return (names.groupBy("key_value").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1)
            .select(F.lit("courier_id").alias("key_name"), "key_value", "count"))
