"""The warehouse as one graph of DataFrames over the raw tables.

``Warehouse`` builds every staging table, dimension, the fact and the marts
lazily from ``RawTables``. Each property is computed once per instance and
returned as the same DataFrame object, so a mart that uses a dimension twice
shares one plan and Spark reuses its exchanges instead of recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.store import TableStore
from ledgerline.plans import api, dimensions, documents, marts, sales
from ledgerline.sources.tables import RawTables


class Warehouse:
    """Staging, dimensional and mart layers derived from the raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(RawTables.read(spark, source_dir))

    def keep(self, store: TableStore, *names: str) -> None:
        """Write the named tables to ``store``; whatever is built on them afterwards reads the stored rows."""
        for name in names:
            self.__dict__[name] = store.write(name, getattr(self, name))

    # Latest source documents.
    @cached_property
    def latest_users(self) -> DataFrame:
        return documents.latest_versions(self.raw.user_docs)

    @cached_property
    def latest_restaurants(self) -> DataFrame:
        return documents.latest_versions(self.raw.restaurant_docs)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return documents.latest_versions(self.raw.order_docs)

    @cached_property
    def order_fields(self) -> DataFrame:
        return dimensions.order_fields(self.raw.order_docs)

    # API records.
    @cached_property
    def delivery_records(self) -> DataFrame:
        return api.delivery_records(self.raw.delivery_pages)

    @cached_property
    def courier_records(self) -> DataFrame:
        return api.courier_records(self.raw.courier_pages)

    # Dimensions.
    @cached_property
    def dim_users(self) -> DataFrame:
        return dimensions.dim_users(self.latest_users)

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        return dimensions.dim_restaurants(self.latest_restaurants)

    @cached_property
    def dim_timestamps(self) -> DataFrame:
        return dimensions.dim_timestamps(self.order_fields)

    @cached_property
    def restaurant_versions(self) -> DataFrame:
        """Every restaurant document version; menus are read from all of them."""
        return self.raw.restaurant_docs

    @cached_property
    def picked_menu_elements(self) -> DataFrame:
        return dimensions.picked_menu_elements(self.restaurant_versions, self.dim_restaurants)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.picked_menu_elements)

    @cached_property
    def dim_orders(self) -> DataFrame:
        return dimensions.dim_orders(self.order_fields, self.dim_users, self.dim_restaurants,
                                     self.dim_timestamps)

    @cached_property
    def dim_deliveries(self) -> DataFrame:
        return dimensions.dim_deliveries(self.delivery_records)

    @cached_property
    def dim_couriers(self) -> DataFrame:
        return dimensions.dim_couriers(self.courier_records)

    # Sales.
    @cached_property
    def payment_elements(self) -> DataFrame:
        return sales.payment_elements(sales.bonus_events(self.raw.bonus_outbox))

    @cached_property
    def winning_lines(self) -> DataFrame:
        return sales.winning_lines(self.payment_elements)

    @cached_property
    def qualifying_deliveries(self) -> DataFrame:
        return sales.qualifying_deliveries(self.delivery_records, self.dim_deliveries, self.dim_couriers)

    @cached_property
    def order_delivery_bridge(self) -> DataFrame:
        return sales.order_delivery_bridge(self.delivery_records, self.dim_orders, self.dim_deliveries,
                                           self.dim_couriers)

    @cached_property
    def fact_product_sales(self) -> DataFrame:
        return sales.fact_product_sales(self.winning_lines, self.dim_orders, self.dim_products,
                                        self.order_delivery_bridge)

    # Marts.
    @cached_property
    def order_totals(self) -> DataFrame:
        return marts.order_totals(self.fact_product_sales, self.dim_orders)

    @cached_property
    def courier_ledger(self) -> DataFrame:
        return marts.courier_ledger(self.order_totals, self.dim_deliveries, self.dim_couriers)

    @cached_property
    def courier_ledger_with_tier(self) -> DataFrame:
        return marts.courier_ledger(self.order_totals, self.dim_deliveries, self.dim_couriers,
                                    keep_tier=True)

    @cached_property
    def courier_ledger_per_order(self) -> DataFrame:
        return marts.courier_ledger_per_order(self.order_totals, self.dim_deliveries, self.dim_couriers)

    def settlement_report(self, as_of) -> DataFrame:
        return marts.settlement_report(self.order_totals, self.dim_restaurants, as_of)

    @cached_property
    def restaurant_monthly_settlement(self) -> DataFrame:
        return marts.restaurant_monthly_settlement(self.order_totals, self.dim_restaurants)
