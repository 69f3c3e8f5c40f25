"""The raw input tables of the warehouse and how to read them.

The warehouse is fed by three source systems: the loyalty (bonus) database,
the order system's document store and the delivery service's HTTP API. Each
lands as one table of raw rows; payload columns hold JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import ts_lit

# Declared schema of each raw table.
RAW_SCHEMAS = {
    "loyalty_ranks": "id int, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    "loyalty_users": "id bigint, order_user_id string",
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "order_docs": "object_id string, update_ts timestamp_ntz, object_value string",
    "restaurant_docs": "object_id string, update_ts timestamp_ntz, object_value string",
    "user_docs": "object_id string, update_ts timestamp_ntz, object_value string",
    "delivery_pages": "request_id string, request_date timestamp_ntz, response string",
    "courier_pages": "request_id string, request_date timestamp_ntz, response string",
}

# Column that orders each table's arrival (the loyalty tables have none).
ARRIVAL_COLUMN = {
    "bonus_outbox": "event_ts",
    "order_docs": "update_ts",
    "restaurant_docs": "update_ts",
    "user_docs": "update_ts",
    "delivery_pages": "request_date",
    "courier_pages": "request_date",
}

DOCUMENT_TABLES = ("order_docs", "restaurant_docs", "user_docs")
PAGE_TABLES = ("delivery_pages", "courier_pages")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, spread over the cluster's cores.

    Parquet splits a scan at row groups. A table stored as a few large row
    groups would otherwise be parsed by a few tasks while the other cores wait,
    so when the scan yields fewer splits than the default parallelism its rows
    are dealt round-robin across that many partitions. Large tables, stored as
    many files or row groups, are read as they are. Parsing steps keep their
    filters after the parse, so the parse itself stays on the spread rows.
    """
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


@dataclass(frozen=True)
class RawTables:
    """The eight raw tables, as DataFrames."""

    loyalty_ranks: DataFrame
    loyalty_users: DataFrame
    bonus_outbox: DataFrame
    order_docs: DataFrame
    restaurant_docs: DataFrame
    user_docs: DataFrame
    delivery_pages: DataFrame
    courier_pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        return cls(**{f.name: read_table(spark, source_dir, f.name) for f in fields(cls)})

    @classmethod
    def empty(cls, spark: SparkSession) -> "RawTables":
        return cls(**{f.name: spark.createDataFrame([], RAW_SCHEMAS[f.name]) for f in fields(cls)})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def arrived_before(self, cutoff) -> "RawTables":
        """The input as it stood at ``cutoff``: rows whose arrival time is earlier."""
        bound = ts_lit(cutoff)
        return replace(self, **{name: self.table(name).where(F.col(c) < bound)
                                for name, c in ARRIVAL_COLUMN.items()})

    def arrived_from(self, cutoff) -> "RawTables":
        """Rows arriving at or after ``cutoff``; the loyalty tables are kept whole."""
        bound = ts_lit(cutoff)
        return replace(self, **{name: self.table(name).where(F.col(c) >= bound)
                                for name, c in ARRIVAL_COLUMN.items()})


def read_with_schema(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read Parquet folders written under older and newer schemas as one table.

    Columns that a folder lacks (for example nullable columns added later)
    read as NULL; every other value is unchanged.
    """
    return spark.read.schema(schema).parquet(*paths)
