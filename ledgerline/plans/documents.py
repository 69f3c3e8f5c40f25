"""Source documents: valid versions, latest version per document, staging form.

Order, restaurant and user documents arrive as one row per captured version:
``object_id``, ``update_ts`` and the JSON text ``object_value``. A version is
usable when its text parses as a JSON object. The latest version of a
document is its usable row with the greatest ``update_ts``, ties going to the
greatest ``object_value`` in code-point order, so the choice never depends on
arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.latest import latest_per_key

DOCUMENT_COLUMNS = ("object_id", "update_ts", "object_value")


def valid_versions(docs: DataFrame) -> DataFrame:
    """Versions whose ``object_value`` parses as a JSON object."""
    return docs.select(*DOCUMENT_COLUMNS).where(J.is_object("object_value"))


def rejected_versions(docs: DataFrame) -> DataFrame:
    """Versions whose ``object_value`` is not a JSON object."""
    return docs.select(*DOCUMENT_COLUMNS).where(~J.is_object("object_value"))


def latest_versions(docs: DataFrame) -> DataFrame:
    """One row per document: its latest usable version, raw text kept."""
    return latest_per_key(valid_versions(docs), ["object_id"], ["update_ts", "object_value"])


def canonical_documents(latest: DataFrame) -> DataFrame:
    """Re-serialise ``object_value`` with sorted keys, the staging form."""
    return latest.select("object_id", "update_ts",
                         J.canonical(J.parse("object_value")).alias("object_value"))


def staged_documents(docs: DataFrame) -> DataFrame:
    """Staging table of a document collection: latest version, canonical JSON."""
    return canonical_documents(latest_versions(docs))


def landed_documents(versions: DataFrame) -> DataFrame:
    """The latest of the given versions per document, canonical, with the text as it came in ``original_value``."""
    incoming = latest_versions(versions).withColumnRenamed("object_value", "original_value")
    return incoming.withColumn("object_value", J.canonical(J.parse("original_value")))


def merge_documents(staged: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Merge new versions into staged documents (None: nothing staged yet); a stored version yields only to a newer one.

    Versions of the same time compete by their text as it came, kept in
    ``original_value``, since the canonical text may sort differently. So
    merging a batch twice, or in any split, gives the same table. Stored and new
    versions meet in one shuffle, and only new winners get their canonical text made.
    """
    incoming = valid_versions(versions).select("object_id", "update_ts", F.col("object_value").alias("original_value"),
                                               F.lit(None).cast("string").alias("object_value"))
    both = incoming if staged is None else staged.select(*incoming.columns).unionByName(incoming)
    winners = latest_per_key(both, ["object_id"], ["update_ts", "original_value"])
    text = F.coalesce("object_value", J.canonical(J.parse("original_value")))
    return winners.withColumn("object_value", text).select(*DOCUMENT_COLUMNS, "original_value")


def version_history(docs: DataFrame, collection: str) -> DataFrame:
    """Per document: distinct versions, first and last change, repeats and unusable rows."""
    ok = J.is_object("object_value")
    # Versions are told apart by a SHA-256 digest of their text, so the shuffle
    # carries 32 bytes per distinct version rather than the whole document.
    per_version = (docs.select("object_id", "update_ts",
                               F.sha2("object_value", 256).alias("digest"),
                               F.when(ok, 0).otherwise(1).alias("bad"))
                   .groupBy("object_id", "update_ts", "digest")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad")))
    return (per_version.groupBy("object_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("update_ts").alias("first_update_ts"),
                 F.max("update_ts").alias("last_update_ts"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.sum(F.col("n") * F.col("bad")).alias("bad_rows"))
            .select(F.lit(collection).alias("collection"), "object_id", "versions",
                    "first_update_ts", "last_update_ts",
                    F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
                    F.col("bad_rows").cast("bigint").alias("bad_rows")))
