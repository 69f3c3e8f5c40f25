"""Runnable jobs: each reads the raw tables under a folder and returns a DataFrame.

Every job takes ``(spark, source_dir)`` plus keyword parameters with
defaults, reads the raw tables ``<source_dir>/<table>.parquet`` and returns the
lazily planned result. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.store import Cursor, TableStore
from ledgerline.plans import api, contracts, dimensions, documents, exports, history, marts, rebuild, reports, sales, staging, update
from ledgerline.plans.incremental import SalesLoader
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import work_dir
from ledgerline.sources import batches
from ledgerline.streaming import jobs as streams
from ledgerline.sources.tables import DOCUMENT_TABLES, RAW_SCHEMAS, RawTables

# Default settlement day of the settlement jobs.
DEFAULT_AS_OF = "2025-03-31"
# Default day on which couriers are paid for the month before.
DEFAULT_PAYOUT_DAY = "2025-03-10"


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.read(spark, source_dir)


# Jobs that build one table of the warehouse. Each brings the stored table under ``root``
# (a new folder if not given) to its new state by key and returns it.

def _upserted(spark: SparkSession, name: str, rows: DataFrame, root: str | None) -> DataFrame:
    return update.upsert_table(TableStore(spark, root or work_dir(spark, name)), name, rows)


def dim_users(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """User dimension: one row per user with name and login."""
    wh, root = _wh(spark, source_dir), root or work_dir(spark, "dim_users")
    TableStore(spark, root).write("dim_users_rejects", dimensions.rejected_users(wh.latest_users))
    return _upserted(spark, "dim_users", wh.dim_users, root)


def dim_restaurants(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Restaurant dimension with an open validity interval."""
    return _upserted(spark, "dim_restaurants", _wh(spark, source_dir).dim_restaurants, root)


def dim_timestamps(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Time dimension: distinct order times of closed or cancelled orders."""
    return _upserted(spark, "dim_timestamps", _wh(spark, source_dir).dim_timestamps, root)


def dim_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Product dimension: one row per menu product and restaurant."""
    return _upserted(spark, "dim_products", _wh(spark, source_dir).dim_products, root)


def dim_orders(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Order dimension with resolved user, restaurant and order time."""
    return _upserted(spark, "dim_orders", _wh(spark, source_dir).dim_orders, root)


def dim_deliveries(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Delivery dimension from the deliveries API."""
    return _upserted(spark, "dim_deliveries", _wh(spark, source_dir).dim_deliveries, root)


def dim_couriers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Courier dimension with each courier's latest name."""
    return _upserted(spark, "dim_couriers", _wh(spark, source_dir).dim_couriers, root)


def order_delivery_bridge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One chosen delivery and courier per order."""
    return _upserted(spark, "order_delivery_bridge", _wh(spark, source_dir).order_delivery_bridge, root)


def fact_product_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Sales fact: paid product lines of delivered orders."""
    wh, root = _wh(spark, source_dir), root or work_dir(spark, "fact_product_sales")
    fact = _upserted(spark, "fact_product_sales", wh.fact_product_sales, root)
    last = wh.raw.bonus_outbox.agg(F.max("id")).first()[0]
    TableStore(spark, root).save_cursor("fact_product_sales", Cursor(last_loaded_id=last))
    return fact


def courier_ledger(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Monthly courier payout mart, floor applied to the month."""
    return _upserted(spark, "courier_ledger", _wh(spark, source_dir).courier_ledger, root)


def courier_ledger_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier payout mart, floor applied to each order."""
    return _wh(spark, source_dir).courier_ledger_per_order


def settlement_report(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Daily restaurant settlement for the trailing calendar month up to ``as_of``."""
    return _upserted(spark, "settlement_report", _wh(spark, source_dir).settlement_report(as_of), root)


def restaurant_monthly_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant settlement by calendar month over all history."""
    return _wh(spark, source_dir).restaurant_monthly_settlement


def courier_payout_statement(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each courier's ledger row for the month before the settlement day."""
    return marts.courier_payout_statement(_wh(spark, source_dir).courier_ledger, as_of)


def courier_tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Couriers per rating tier and month, and what the ledger pays them."""
    return marts.courier_tier_distribution(_wh(spark, source_dir).courier_ledger_with_tier)


def courier_delivery_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per courier and month: deliveries, rating, low ratings, tips, next-day deliveries."""
    wh = _wh(spark, source_dir)
    return reports.courier_delivery_scorecard(wh.order_delivery_bridge, wh.dim_deliveries, wh.dim_couriers,
                                              wh.dim_orders)


def cross_midnight_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered on a later calendar day than ordered."""
    wh = _wh(spark, source_dir)
    return reports.cross_midnight_deliveries(wh.order_delivery_bridge, wh.dim_orders, wh.dim_deliveries)


def product_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per menu product and month."""
    wh = _wh(spark, source_dir)
    return reports.product_sales_by_month(wh.fact_product_sales, wh.dim_orders, wh.dim_products)


def top_products_per_restaurant(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Each restaurant's ``k`` best-selling products by revenue."""
    return reports.top_products_per_restaurant(_wh(spark, source_dir).fact_product_sales, k)


def reconcile_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-by-month check of both marts against the sales fact."""
    wh = _wh(spark, source_dir)
    return reports.reconcile_marts(wh.fact_product_sales, wh.dim_orders, wh.courier_ledger,
                                   wh.restaurant_monthly_settlement)


def shared_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids on several menus and the sales rows they duplicate."""
    wh = _wh(spark, source_dir)
    return reports.shared_product_ids(wh.dim_products, wh.fact_product_sales)


def orders_with_multiple_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with more than one delivery record, and the credited one."""
    wh = _wh(spark, source_dir)
    return reports.orders_with_multiple_deliveries(wh.delivery_records, wh.order_delivery_bridge)


def orders_without_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders that never enter the fact for lack of a delivery."""
    wh = _wh(spark, source_dir)
    paid = sales.paid_orders(sales.bonus_events(wh.raw.bonus_outbox))
    return reports.orders_without_delivery(wh.dim_orders, paid, sales.complete_lines(wh.winning_lines),
                                           wh.dim_products, wh.order_delivery_bridge)


def cancelled_orders_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders counted in the marts although not closed."""
    wh = _wh(spark, source_dir)
    return reports.cancelled_orders_paid(wh.fact_product_sales, wh.dim_orders)


def top_settlement_rows(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                        n: int = 10000) -> DataFrame:
    """First ``n`` settlement rows in restaurant, then date order."""
    return reports.top_settlement_rows(_wh(spark, source_dir).settlement_report(as_of), n)


def document_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source document: versions, first and last change, repeats and unusable rows."""
    raw = RawTables.read(spark, source_dir)
    return (documents.version_history(raw.order_docs, "orders")
            .unionByName(documents.version_history(raw.restaurant_docs, "restaurants"))
            .unionByName(documents.version_history(raw.user_docs, "users")))


# Staging loads. Each runs its incremental load to completion into a fresh
# store under the session's checkpoint folder and returns the staged table.

# Staged tables with a history, by the job that loads each.
STAGING_JOBS = {"bonus_outbox": "stage_outbox_events", "order_docs": "stage_order_documents", "user_docs": "stage_user_documents",
                "restaurant_docs": "stage_restaurant_documents", "delivery_pages": "stage_delivery_pages",
                "courier_pages": "stage_courier_pages"}

_ID_TABLES = ("loyalty_ranks", "loyalty_users", "bonus_outbox")


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, work_dir(spark, name))


def _stage(spark: SparkSession, source_dir: str, table: str, batch_size: int | None,
           store: TableStore | None = None) -> tuple[TableStore, list]:
    store = store or _store(spark, f"stage-{table}")
    raw = RawTables.read(spark, source_dir)
    if table in _ID_TABLES:
        reports = staging.load_by_id(store, table, raw.table(table), table, batch_size)
    elif table in DOCUMENT_TABLES:
        reports = staging.load_documents(store, table, raw.table(table), table, batch_size)
    else:
        reports = staging.load_pages(store, table, raw.table(table), table, batch_size)
    return store, reports


def _staged(spark: SparkSession, source_dir: str, table: str, batch_size: int | None) -> DataFrame:
    store, _ = _stage(spark, source_dir, table, batch_size)
    return staging.read_staged(store, table)


def stage_loyalty_ranks(spark: SparkSession, source_dir: str, batch_size: int = staging.DEFAULT_BATCH) -> DataFrame:
    """Loyalty ranks mirrored into staging by source id."""
    return _staged(spark, source_dir, "loyalty_ranks", batch_size)


def stage_loyalty_users(spark: SparkSession, source_dir: str, batch_size: int = staging.DEFAULT_BATCH) -> DataFrame:
    """Loyalty accounts mirrored into staging by source id."""
    return _staged(spark, source_dir, "loyalty_users", batch_size)


def stage_outbox_events(spark: SparkSession, source_dir: str, batch_size: int = staging.DEFAULT_BATCH) -> DataFrame:
    """The loyalty event log landed into staging, one row per event id."""
    return _staged(spark, source_dir, "bonus_outbox", batch_size)


def stage_order_documents(spark: SparkSession, source_dir: str,
                          batch_size: int = staging.DEFAULT_BATCH) -> DataFrame:
    """Order documents landed into staging: latest version, canonical JSON."""
    return _staged(spark, source_dir, "order_docs", batch_size)


def stage_restaurant_documents(spark: SparkSession, source_dir: str,
                               batch_size: int = staging.DEFAULT_BATCH) -> DataFrame:
    """Restaurant documents landed into staging: latest version, canonical JSON."""
    return _staged(spark, source_dir, "restaurant_docs", batch_size)


def stage_user_documents(spark: SparkSession, source_dir: str,
                         batch_size: int = staging.DEFAULT_BATCH) -> DataFrame:
    """User documents landed into staging: latest version, canonical JSON."""
    return _staged(spark, source_dir, "user_docs", batch_size)


def stage_delivery_pages(spark: SparkSession, source_dir: str, batch_size: int = 1000) -> DataFrame:
    """Deliveries API responses landed into staging, one row per distinct body."""
    return _staged(spark, source_dir, "delivery_pages", batch_size)


def stage_courier_pages(spark: SparkSession, source_dir: str, batch_size: int = 1000) -> DataFrame:
    """Couriers API responses landed into staging, one row per distinct body."""
    return _staged(spark, source_dir, "courier_pages", batch_size)


def compact_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of each staged table landed month by month, then merged into one row per key."""
    store, raw = _store(spark, "compact-staging"), RawTables.read(spark, source_dir)
    for table in STAGING_JOBS:
        staging.land_history(store, table, raw.table(table))
    return staging.compact_staging(store, list(STAGING_JOBS), STAGING_JOBS)


def stage_document_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document-store exports landed as plain JSON: latest version per collection and document."""
    staged = exports.load_exports(_store(spark, "document-exports"), exports.read_exports(spark, source_dir))
    return staged.select("collection", "object_id", "update_ts", "object_value")


def restaurant_menu_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products added, removed and repriced by each menu version."""
    return history.restaurant_menu_changes(RawTables.read(spark, source_dir).restaurant_docs)


def loyalty_rank_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rank an account was given, with the payments made under it."""
    raw = RawTables.read(spark, source_dir)
    return history.loyalty_rank_history(raw.loyalty_users, raw.loyalty_ranks, raw.bonus_outbox)


def courier_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in deliveries, rating and payout of each courier against the month before."""
    return history.courier_month_over_month(_wh(spark, source_dir).courier_ledger)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders on which the order system and the loyalty system disagree."""
    raw = RawTables.read(spark, source_dir)
    return history.order_payment_reconciliation(raw.order_docs, raw.bonus_outbox)


def paid_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines charged at another price than the menu showed when the order was placed."""
    wh = _wh(spark, source_dir)
    return history.paid_price_audit(wh.fact_product_sales, wh.dim_orders, wh.raw.restaurant_docs)


def courier_payout_corrections(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_PAYOUT_DAY) -> DataFrame:
    """What late data changes in the payouts settled on ``as_of``."""
    wh = _wh(spark, source_dir)
    paid = Warehouse(wh.raw.arrived_before(_timestamp(as_of))).courier_ledger
    return history.courier_payout_corrections(paid, wh.courier_ledger, wh.dim_couriers, as_of)


def loyalty_balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonuses granted and paid per account and month against the balances reported."""
    raw = RawTables.read(spark, source_dir)
    return history.loyalty_balance_reconciliation(raw.loyalty_users, raw.bonus_outbox)


def cursor_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staging load run over all input; the saved position of each workflow."""
    store = _store(spark, "cursor-state")
    for table in RAW_SCHEMAS:
        _stage(spark, source_dir, table, staging.DEFAULT_BATCH, store)
    return staging.cursor_report(store, list(RAW_SCHEMAS))


def catch_up_batches(spark: SparkSession, source_dir: str, n: int = staging.DEFAULT_BATCH) -> DataFrame:
    """Bounded loads of the event log from the saved cursor until a batch is empty."""
    _, reports = _stage(spark, source_dir, "bonus_outbox", n)
    rows = [(r.batch_no, r.row_count, r.min_key, r.max_key) for r in reports]
    return spark.createDataFrame(rows, "batch_no int, row_count bigint, min_id bigint, max_id bigint")


def next_batch_by_id(spark: SparkSession, source_dir: str, cursor: int = -1, n: int = 1000) -> DataFrame:
    """The next ``n`` events after an id cursor."""
    return batches.next_batch_by_id(RawTables.read(spark, source_dir).bonus_outbox, cursor, n)


# Default composite cursor of the change-time batch.
DEFAULT_TS_CURSOR = ("2024-06-01 00:00:00", "")


def next_batch_by_ts(spark: SparkSession, source_dir: str, cursor_ts: str = DEFAULT_TS_CURSOR[0],
                     cursor_key: str = DEFAULT_TS_CURSOR[1], n: int = 1000) -> DataFrame:
    """The next ``n`` order-document rows after a ``(update_ts, object_id)`` cursor."""
    return batches.next_batch_by_ts(RawTables.read(spark, source_dir).order_docs,
                                    _timestamp(cursor_ts), cursor_key, n)


def limit_shredded_pages(spark: SparkSession, source_dir: str, cursor_date: str = DEFAULT_TS_CURSOR[0],
                         cursor_request: str = DEFAULT_TS_CURSOR[1], n: int = 100) -> DataFrame:
    """Records of the next ``n`` whole delivery pages after a fetch-order cursor."""
    return batches.limit_shredded_pages(RawTables.read(spark, source_dir).delivery_pages,
                                        _timestamp(cursor_date), cursor_request, n)


def page_by_offset(spark: SparkSession, source_dir: str, offset: int = 100, limit: int = 50,
                   direction: str = "asc") -> DataFrame:
    """One slice of delivery records sorted by delivery id, as the API serves it."""
    return batches.page_by_offset(_wh(spark, source_dir).delivery_records, offset, limit, direction)


def rejected_api_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """API responses that cannot be landed: invalid JSON or not an array."""
    raw = RawTables.read(spark, source_dir)
    return (api.rejected_responses(raw.delivery_pages, "deliveries")
            .unionByName(api.rejected_responses(raw.courier_pages, "couriers")))


def _timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Data contracts.

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required fields that are null or missing in the records the warehouse would load."""
    return contracts.check_not_null(_wh(spark, source_dir))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the allowed ranges."""
    return contracts.check_ranges(_wh(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that name several things."""
    return contracts.check_unique(_wh(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """References to parents the warehouse does not hold."""
    return contracts.check_foreign_keys(_wh(spark, source_dir))


def coerce_typed_rows(spark: SparkSession, source_dir: str, quarantine: bool = True) -> DataFrame:
    """Payloads and values that do not fit their declared types, stored apart; without ``quarantine`` any of them is an error."""
    return contracts.quarantine(_store(spark, "coerce"), contracts.coerce_typed_rows(_wh(spark, source_dir)), allowed=quarantine)


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty measures of sale lines with absent keys filled with zero."""
    return contracts.apply_defaults(_wh(spark, source_dir).winning_lines)


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts per check and category."""
    wh = _wh(spark, source_dir)
    # The checks look at the same records: each text is parsed once, for all of them.
    wh.keep(_store(spark, "data-quality"), "order_fields", "payment_elements", "delivery_records", "courier_records",
            "dim_users", "dim_restaurants", "picked_menu_elements", "dim_orders")
    return contracts.data_quality_summary(contracts.check_not_null(wh), contracts.check_ranges(wh),
                                          contracts.check_unique(wh), contracts.check_foreign_keys(wh),
                                          contracts.coerce_typed_rows(wh))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dimension's natural keys with their surrogate ids."""
    return contracts.surrogate_keys(_wh(spark, source_dir))


def surrogate_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys whose surrogate id collides within their dimension."""
    return contracts.surrogate_collisions(contracts.surrogate_keys(_wh(spark, source_dir)))


# Late lines, streams and the full rebuild.

# Default moment at which the input is cut for the late-lines report.
DEFAULT_CUTOFF = "2025-01-01 00:00:00"


def late_arriving_sales(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Paid lines that could not enter the fact by ``cutoff``, and which parents were missing."""
    wh = Warehouse(RawTables.read(spark, source_dir).arrived_before(_timestamp(cutoff)))
    return sales.unresolved_lines(sales.complete_lines(wh.winning_lines), wh.dim_orders, wh.dim_products,
                                  wh.qualifying_deliveries, wh.dim_couriers, wh.delivery_records)


def _stream_setup(spark: SparkSession, name: str) -> tuple[TableStore, str]:
    root = work_dir(spark, name)
    return TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def stream_outbox_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event log staged from a stream of its landed files."""
    store, checkpoint = _stream_setup(spark, "stream-outbox")
    stream = streams.table_stream(spark, source_dir, "bonus_outbox", file_pattern="bonus_outbox*.parquet", bytes_per_trigger=streams.BATCH_BYTES)
    return streams.stream_outbox_events(stream, store, checkpoint)


def stream_document_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order documents staged from a stream of versions, latest per document."""
    store, checkpoint = _stream_setup(spark, "stream-documents")
    stream = streams.table_stream(spark, source_dir, "order_docs", file_pattern="order_docs*.parquet", bytes_per_trigger=streams.BATCH_BYTES)
    return streams.stream_document_changes(stream, store, checkpoint)


def stream_delivery_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery dimension maintained from a stream of API responses."""
    store, checkpoint = _stream_setup(spark, "stream-deliveries")
    stream = streams.table_stream(spark, source_dir, "delivery_pages", file_pattern="delivery_pages*.parquet", bytes_per_trigger=streams.BATCH_BYTES)
    return streams.stream_delivery_pages(stream, store, checkpoint)


def stream_courier_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The courier dimension maintained from a stream of API responses."""
    store, checkpoint = _stream_setup(spark, "stream-couriers")
    stream = streams.table_stream(spark, source_dir, "courier_pages", file_pattern="courier_pages*.parquet", bytes_per_trigger=streams.BATCH_BYTES)
    return streams.stream_courier_pages(stream, store, checkpoint)


def stream_sales_fact(spark: SparkSession, source_dir: str, events_per_batch: int | None = None) -> DataFrame:
    """The sales fact maintained from streams of all six inputs."""
    store, checkpoint = _stream_setup(spark, "stream-sales")
    inputs = {t: streams.table_stream(spark, source_dir, t, file_pattern=f"{t}*.parquet", bytes_per_trigger=streams.BATCH_BYTES)
              for t in streams.SALES_INPUTS}
    return streams.stream_sales_fact(streams.sales_stream(spark, inputs), SalesLoader(store), checkpoint,
                                     events_per_batch)


def warehouse_rebuild(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, quarantine: bool = True) -> DataFrame:
    """Rebuild staging, dimensions, fact and marts from the raw tables; rows written per table."""
    store = _store(spark, "rebuild")
    return rebuild.rebuild(RawTables.read(spark, source_dir), store, as_of, quarantine)
