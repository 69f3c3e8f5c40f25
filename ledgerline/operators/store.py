"""Versioned Parquet tables and load cursors under one folder.

Parquet files cannot be updated in place, and a plan must never overwrite the
files it reads. ``TableStore`` therefore writes every new state of a table to
a fresh version folder ``<root>/<table>/v=<n>``; the current state is the
highest version that Spark committed (it holds the ``_SUCCESS`` marker), with
what was appended to it since (see ``KeyedTable``). A
job that dies mid-write leaves an uncommitted folder that readers ignore, and
its rerun writes the next version. Nothing is ever deleted here.

Cursors live in the same store, as small versioned JSON files under
``_cursors``. A load writes its data first and its cursor last, so a stop
between the two replays the batch, and replays are idempotent upserts.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key

CURSOR_SCHEMA = ("workflow_key string, last_loaded_id bigint, last_loaded_ts timestamp_ntz, "
                 "last_loaded_key string, last_loaded_offset bigint")

CURSOR_TABLE = "_cursors"

# Most of what is stored is JSON text, which this codec packs much tighter than Spark's default.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Cursor:
    """A workflow's saved position."""

    last_loaded_id: int | None = None
    last_loaded_ts: dt.datetime | None = None
    last_loaded_key: str | None = None
    last_loaded_offset: int | None = None


class TableStore:
    """Versioned tables under ``root``, which must be a folder shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        """``buckets`` is the number of folders of each ``BucketedTable``; it must not change while the store lives."""
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            leaf = status.getPath().getName()
            if leaf.startswith("v=") and leaf[2:].isdigit():
                if self._fs.exists(self._Path(f"{self.root}/{name}/{leaf}/_SUCCESS")):
                    found.append(int(leaf[2:]))
        return sorted(found)

    def _next_version(self, name: str) -> int:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return 1
        taken = [int(s.getPath().getName()[2:]) for s in self._fs.listStatus(base)
                 if s.getPath().getName().startswith("v=") and s.getPath().getName()[2:].isdigit()]
        return max(taken, default=0) + 1

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v={versions[-1]}" if versions else None

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """The current version of a table; None when it was never written.

        With ``schema``, an unwritten table reads as an empty DataFrame.
        """
        path = self.path(name)
        if path is None:
            return self.spark.createDataFrame([], schema) if schema else None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return that version."""
        path = f"{self.root}/{name}/v={self._next_version(name)}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def version(self, name: str) -> int:
        """The number of the current version, 0 before the first."""
        return max(self._versions(name), default=0)

    def newest_parts(self, name: str, column: str, count: int, upto: int | None = None) -> dict[int, str]:
        """For each of ``count`` partitions by ``column`` the folder in the newest version that has it."""
        found: dict[int, str] = {}
        for version in sorted(self._versions(name), reverse=True):
            if upto is not None and version > upto:
                continue
            for status in self._fs.listStatus(self._Path(f"{self.root}/{name}/v={version}")):
                leaf = status.getPath().getName()
                if leaf.startswith(f"{column}="):
                    found.setdefault(int(leaf.split("=")[1]), f"{self.root}/{name}/v={version}/{leaf}")
            if len(found) == count:
                break
        return found

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the current version of ``name``; files already there stay as they are."""
        path = self.path(name)
        if path is None:
            self.write(name, df)
        else:
            df.write.mode("append").option("compression", COMPRESSION).parquet(path)

    # Cursors: a few bytes per workflow, kept as JSON files written through the
    # cluster file system (write a temporary file, then rename it into place),
    # so saving or reading a position needs no Spark job.
    def _cursor_state(self) -> dict[str, dict]:
        base = self._Path(f"{self.root}/{CURSOR_TABLE}")
        if not self._fs.exists(base):
            return {}
        names = [st.getPath().getName() for st in self._fs.listStatus(base)]
        done = sorted(int(n[2:-5]) for n in names if n.startswith("v=") and n.endswith(".json"))
        if not done:
            return {}
        stream = self._fs.open(self._Path(f"{self.root}/{CURSOR_TABLE}/v={done[-1]}.json"))
        try:
            jvm = self.spark.sparkContext._jvm
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def cursors(self) -> DataFrame:
        rows = [(w, c.get("last_loaded_id"), _parse_ts(c.get("last_loaded_ts")), c.get("last_loaded_key"),
                 c.get("last_loaded_offset")) for w, c in self._cursor_state().items()]
        return self.spark.createDataFrame(rows, CURSOR_SCHEMA)

    def cursor(self, workflow: str) -> Cursor | None:
        c = self._cursor_state().get(workflow)
        if c is None:
            return None
        return Cursor(c.get("last_loaded_id"), _parse_ts(c.get("last_loaded_ts")), c.get("last_loaded_key"),
                      c.get("last_loaded_offset"))

    def save_cursor(self, workflow: str, cursor: Cursor) -> None:
        self.save_cursors({workflow: cursor})

    def save_cursors(self, cursors: dict[str, Cursor]) -> None:
        """Save several workflows' positions in one file, so they move together."""
        state = self._cursor_state()
        for w, c in cursors.items():
            state[w] = {"last_loaded_id": c.last_loaded_id,
                        "last_loaded_ts": c.last_loaded_ts.isoformat() if c.last_loaded_ts else None,
                        "last_loaded_key": c.last_loaded_key, "last_loaded_offset": c.last_loaded_offset}
        base = f"{self.root}/{CURSOR_TABLE}"
        self._fs.mkdirs(self._Path(base))
        names = [st.getPath().getName() for st in self._fs.listStatus(self._Path(base))]
        taken = [int(n[2:].split(".")[0]) for n in names if n.startswith("v=") and n[2:].split(".")[0].isdigit()]
        version = max(taken, default=0) + 1
        temp = self._Path(f"{base}/_v={version}.json.tmp")
        out = self._fs.create(temp, False)
        try:
            out.write(bytearray(json.dumps(state, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(temp, self._Path(f"{base}/v={version}.json")):
            raise RuntimeError(f"could not publish cursor version {version}")


@dataclass(frozen=True)
class KeyedTable:
    """A table that loads only append to, and of which readers get one row per key.

    Landing a batch costs what the batch holds, however large the table is. Of the
    rows with one key the greatest in ``order`` counts, so a batch landed twice
    changes nothing a reader gets. ``compact`` merges the batches to keep reading
    cheap; the rows it replaces stay readable until its own are complete. One
    writer at a time may land or compact.
    """

    name: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    schema: str

    @property
    def columns(self) -> list[str]:
        return [c.strip().split(" ")[0] for c in self.schema.split(", ")]

    def _winners(self, rows: DataFrame, *more: str) -> DataFrame:
        order = [c for c in self.order if c not in more]
        return latest_per_key(rows, [*self.keys, *more], order).select(*self.columns, "batch")

    def land(self, store: TableStore, rows: DataFrame, batch: int | Column) -> None:
        """Append one row per key and batch; ``batch`` is a rising number, or a column that deals rows to many batches at once."""
        numbered = rows.withColumn("batch", (batch if isinstance(batch, Column) else F.lit(batch)).cast("bigint"))
        store.append(self.name, self._winners(numbered, "batch"))

    def landed(self, store: TableStore) -> DataFrame:
        """Every landed row with its batch."""
        return store.read(self.name, f"{self.schema}, batch bigint")

    def read(self, store: TableStore, near: DataFrame | None = None, upto: int | None = None) -> DataFrame:
        """One row per key, as of batch ``upto`` if given.

        ``near`` holds values of one column; then only keys are read of which some landed
        row has such a value, so that the shuffle follows what is asked for.
        """
        rows = self.landed(store) if upto is None else self.landed(store).where(F.col("batch") <= upto)
        if near is not None:
            rows = rows.join(rows.join(near, near.columns, "left_semi").select(*self.keys), [*self.keys], "left_semi")
        return self._winners(rows).select(*self.columns)

    def changed(self, store: TableStore, after: int, column: str) -> DataFrame:
        """Distinct values of ``column`` in all landed rows, old and new, of the keys that batches beyond ``after`` hold."""
        rows = self.landed(store)
        late = rows.where(F.col("batch") > after).select(*self.keys)
        return rows.join(late, [*self.keys], "left_semi").select(column).where(F.col(column).isNotNull()).distinct()

    def compact(self, store: TableStore) -> DataFrame:
        """Store one row per key as the table's next version."""
        store.write(self.name, self._winners(self.landed(store)))
        return self.read(store)


@dataclass(frozen=True)
class BucketedTable:
    """A table dealt to folders by a hash of ``group``, of which a batch rewrites only those it touches.

    Every write is a version that holds the touched buckets whole; a reader takes each
    bucket from the newest version that has it. The store's number of buckets should let
    one hold some hundred megabytes.
    """

    name: str
    group: str
    schema: str

    def _bucket(self, store: TableStore) -> Column:
        return F.pmod(F.xxhash64(self.group), F.lit(store.buckets)).cast("int")

    def read(self, store: TableStore, touched: list[int] | None = None, upto: int | None = None) -> DataFrame:
        """All rows, or those of some buckets, as of version ``upto`` if given."""
        paths = store.newest_parts(self.name, "bucket", store.buckets, upto)
        wanted = [path for bucket, path in paths.items() if touched is None or bucket in touched]
        if not wanted:
            return store.spark.createDataFrame([], self.schema)
        return store.spark.read.schema(self.schema).parquet(*wanted).where(F.col(self.group).isNotNull())

    def replace(self, store: TableStore, groups: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows whose group is in ``groups`` (one column)."""
        groups = groups.toDF(self.group)
        touched = [r[0] for r in groups.select(self._bucket(store)).distinct().collect()]
        if not touched:
            return
        kept = self.read(store, touched).join(groups, self.group, "left_anti")
        self._write(store, kept.unionByName(rows.select(*kept.columns)), touched)

    def fill(self, store: TableStore, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in the place of the whole table."""
        self._write(store, rows, range(store.buckets))
        return self.read(store)

    def _write(self, store: TableStore, rows: DataFrame, touched: Iterable[int]) -> None:
        columns = [c.split(" ")[0] for c in self.schema.split(", ")]
        # One row without a group marks each touched bucket, also one that is left empty.
        marks = store.spark.createDataFrame([(b,) for b in touched], "bucket int")
        full = rows.select(*columns).withColumn("bucket", self._bucket(store)).unionByName(marks, allowMissingColumns=True)
        store.write(self.name, full.repartition("bucket"), ["bucket"])


def _parse_ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def upsert(target: DataFrame | None, changes: DataFrame, keys: list[str],
           order: list[str] | None = None) -> DataFrame:
    """Merge ``changes`` into ``target`` on ``keys``.

    Without ``order`` a change replaces the stored row with the same key (the
    latest change per key wins when a batch repeats a key, by all columns).
    With ``order`` stored rows and changes compete, and the greatest row in
    ``order`` wins, so a stale change never replaces a newer stored row.
    Either way merging the same changes twice changes nothing.
    """
    if order is None:
        rest = [c for c in changes.columns if c not in keys]
        latest = latest_per_key(changes, keys, rest).select(*changes.columns)
        if target is None:
            return latest
        return target.join(latest.select(*keys), keys, "left_anti").unionByName(latest)
    both = changes if target is None else target.select(*changes.columns).unionByName(changes)
    return latest_per_key(both, keys, order).select(*changes.columns)
