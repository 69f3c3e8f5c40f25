"""Full warehouse rebuild: staging, dimensions, checks, fact and marts, in order.

Every table is written to the store as it is built, and later steps read the
written tables, so each step's lineage starts at Parquet and a lost executor
recomputes one step, not the whole chain. Data contract checks run after the
dimensions and before the fact and marts are published and are counted in
``data_quality``. Values that do not fit their types stop the rebuild unless
``quarantine`` is chosen; they are stored with their keys either way. Marts are
published only after the fact they read has been written completely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.store import TableStore, upsert
from ledgerline.plans import api, contracts, documents
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import RawTables

DIMENSIONS = ("dim_users", "dim_restaurants", "dim_timestamps", "dim_products", "dim_orders",
              "dim_deliveries", "dim_couriers")


def _staging_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {
        "stage_loyalty_ranks": upsert(None, raw.loyalty_ranks, ["id"]),
        "stage_loyalty_users": upsert(None, raw.loyalty_users, ["id"]),
        "stage_outbox_events": upsert(None, raw.bonus_outbox, ["id"]),
        "stage_order_documents": documents.staged_documents(raw.order_docs),
        "stage_restaurant_documents": documents.staged_documents(raw.restaurant_docs),
        "stage_user_documents": documents.staged_documents(raw.user_docs),
        "stage_delivery_pages": api.staged_pages(raw.delivery_pages),
        "stage_courier_pages": api.staged_pages(raw.courier_pages),
    }


def rebuild(raw: RawTables, store: TableStore, as_of, quarantine: bool = False) -> DataFrame:
    """Rebuild every table from ``raw`` into ``store``; one row per table with its row count."""
    counts: dict[str, int] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        written = store.write(name, df)
        counts[name] = written.count()
        return written

    for name, df in _staging_tables(raw).items():
        publish(name, df)

    wh = Warehouse(raw)
    # Orders and payments feed several tables and every check: their texts are parsed once.
    wh.keep(store, "order_fields", "payment_elements")
    # Each dimension is written, then read back in place of its plan, so the
    # fact and marts below start from stored tables.
    for name in ("dim_users", "dim_restaurants", "dim_timestamps"):
        wh.__dict__[name] = publish(name, getattr(wh, name))
    wh.keep(store, "picked_menu_elements", "delivery_records", "courier_records")
    for name in ("dim_products", "dim_orders", "dim_deliveries", "dim_couriers"):
        wh.__dict__[name] = publish(name, getattr(wh, name))

    rejects = contracts.quarantine(store, contracts.coerce_typed_rows(wh), allowed=quarantine)
    store.write("data_quality", contracts.data_quality_summary(
        contracts.check_not_null(wh), contracts.check_ranges(wh), contracts.check_unique(wh),
        contracts.check_foreign_keys(wh), rejects))

    wh.__dict__["fact_product_sales"] = publish("fact_product_sales", wh.fact_product_sales)
    publish("courier_ledger", wh.courier_ledger)
    publish("settlement_report", wh.settlement_report(as_of))

    spark = store.spark
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, row_count bigint")

