"""Document-store exports landed as plain JSON, latest version per document.

A dump's row is accepted if its text is one JSON object whose ``_id`` is text or a
wrapped object id, whose ``update_ts`` is a wrapped time and whose wrapped times all
convert. Other rows go to ``<table>_rejects`` with their export id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import export_json as E
from ledgerline.functions import json as J
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.store import Cursor, TableStore
from ledgerline.sources.tables import table_path

EXPORT_SCHEMA = "export_id bigint, collection string, exported_at timestamp_ntz, document string"
STAGED_COLUMNS = ["collection", "object_id", "update_ts", "export_id", "object_value"]


def read_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(table_path(source_dir, "document_exports"))


def converted_exports(exports: DataFrame) -> DataFrame:
    """Every row in plain form; ``document`` keeps the original text of rejected rows only."""
    v = F.col("_v")
    fields = (exports.withColumn("_v", J.parse("document"))
              .select("export_id", "collection", "document", J.canonical(v).alias("_text"),
                      J.string(v, "$._id").alias("_plain_id"), J.text(v, "$._id['$oid']").alias("_inner_id"),
                      J.raw(v, "$._id").alias("_id"), J.raw(v, "$.update_ts").alias("_time")))
    typed = fields.select(
        "export_id", "collection", "document", "_text",
        F.coalesce("_plain_id", F.when(E.wrapped_id(F.col("_id")), F.col("_inner_id"))).alias("object_id"),
        E.wrapped_time(F.col("_time")).alias("update_ts"))
    accepted = F.coalesce(F.col("_text").startswith("{") & F.col("object_id").isNotNull()
                          & F.col("update_ts").isNotNull() & E.dates_convert(F.col("_text")), F.lit(False))
    return typed.withColumn("accepted", accepted).select(
        "export_id", "collection", "object_id", "update_ts", "accepted",
        F.when(F.col("accepted"), E.unwrapped(F.col("_text"))).alias("object_value"),
        F.when(~F.col("accepted"), F.col("document")).alias("document"))


def load_exports(store: TableStore, exports: DataFrame, table: str = "document_exports") -> DataFrame:
    """Merge the dumps after the saved export id into staging; the cursor moves after the data.

    Per collection and document the greatest ``(update_ts, export_id)`` stands, so any
    split into batches, and any replay, gives the rows of one load.
    """
    saved = store.cursor(table)
    pending = exports if saved is None else exports.where(F.col("export_id") > saved.last_loaded_id)
    batch = store.write(f"{table}_batch", converted_exports(pending))
    last = batch.agg(F.max("export_id")).first()[0]
    staged = store.read(table)
    if last is None and staged is not None:
        return staged
    incoming = batch.where("accepted").select(*STAGED_COLUMNS)
    rows = incoming if staged is None else staged.select(*STAGED_COLUMNS).unionByName(incoming)
    result = store.write(table, latest_per_key(rows, ["collection", "object_id"], ["update_ts", "export_id"])
                         .select(*STAGED_COLUMNS))
    rejects = batch.where(~F.col("accepted")).select("export_id", "collection", "document")
    old = store.read(f"{table}_rejects")
    store.write(f"{table}_rejects", rejects if old is None else old.unionByName(rejects).distinct())
    if last is not None:
        store.save_cursor(table, Cursor(last_loaded_id=int(last)))
    return result
