"""Parallel paging of an HTTP API that has no total count.

The deliveries and couriers APIs serve sorted slices of records with
``offset`` and ``limit`` and signal the end with an empty page. The first page
shows how many records the server really returns; further pages are then
fetched in waves of that size, in parallel on the executors. Each wave is
written to storage before anything reads it, so a re-run task cannot yield a
second copy of a page. A wave of full pages doubles the next one, and landing
appends, so the number of waves grows with the logarithm of the number of pages
and each page is written once. A page that is shorter than expected ends its
wave, and paging goes on right behind its last record.

The fetch function is injected: ``fetch(offset, limit) -> (status, headers,
body)``. It must be picklable, since executors call it.
"""

from __future__ import annotations

import datetime as dt
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.store import Cursor, TableStore

PAGE_SCHEMA = "page long, request_id string, request_date timestamp_ntz, status int, response string"
LANDED_SCHEMA = "request_id string, request_date timestamp_ntz, response string, offset long, status int"

# Responses that a task holds at once.
HELD_PAGES = 200

Fetch = Callable[[int, int], tuple[int, Mapping[str, str], str]]


def response_identity(headers: Mapping[str, str]) -> tuple[str, dt.datetime]:
    """The request id and UTC time that a response names; a new id and the current time where it names none."""
    named = {k.lower(): v for k, v in headers.items()}
    when = parsedate_to_datetime(named["date"]) if "date" in named else dt.datetime.now(dt.timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return named.get("x-request-id") or str(uuid.uuid4()), when


def _fetcher(fetch: Fetch, start: int, limit: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids in (batch["id"][k:k + HELD_PAGES] for batch in batches for k in range(0, len(batch), HELD_PAGES)):
            rows = []
            for page in ids:
                status, headers, body = fetch(start + int(page) * limit, limit)
                rows.append((int(page), *response_identity(headers), int(status), body))
            yield pd.DataFrame(rows, columns=["page", "request_id", "request_date", "status", "response"])
    return run


def fetch_pages(spark: SparkSession, fetch: Fetch, store: TableStore, table: str, limit: int = 10, wave: int = 64,
                max_waves: int | None = None) -> tuple[DataFrame, int]:
    """Fetch pages from the offset saved for ``table`` (at first 0) until an empty one.

    ``wave`` is the number of pages in the first parallel wave; each full wave
    doubles the next. Returns the landed non-empty responses (request_id,
    request_date, response, offset, status) and the offset after the last record.
    The offset is saved after the responses; a fetch that broke off between the
    two drops the responses beyond the saved offset when it resumes, so none is
    lost or landed twice. A response that is no array with status 200 stops the
    fetch with an error once the pages before it have landed.
    """
    # The per-partition fetch loop travels to executors by value, so it runs
    # where only PySpark is installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    saved = store.cursor(table)
    offset = saved.last_loaded_offset if saved else 0
    old = store.read(table, LANDED_SCHEMA)
    if not old.where(F.col("offset") >= offset).isEmpty():
        store.write(table, old.where(F.col("offset") < offset))
    size = None  # records per page, once a page has shown it
    waves, ahead = 0, wave
    while max_waves is None or waves < max_waves:
        pages, step = (1, limit) if size is None else (ahead, size)
        fetched = (spark.range(pages, numPartitions=min(pages, spark.sparkContext.defaultParallelism))
                   .mapInPandas(_fetcher(fetch, offset, step), PAGE_SCHEMA)
                   .withColumn("offset", F.lit(offset).cast("long") + F.col("page") * F.lit(step)))
        landed = store.write(f"{table}_wave", fetched)
        records = F.when((F.col("status") == 200) & J.is_array("response"), F.array_size(J.array_of(J.parse("response"), "$")))
        odd = landed.select("page", records.alias("n")).where(~F.col("n").eqNullSafe(F.lit(step))).orderBy("page").first()
        whole, ends = (odd["page"], odd["n"]) if odd else (pages, None)
        taken = whole + (1 if ends else 0)
        if taken:
            store.append(table, landed.where(F.col("page") < taken).select(*old.columns))
            offset += whole * step + (ends or 0)
            store.save_cursor(table, Cursor(last_loaded_offset=offset))
        if odd and ends is None:
            raise RuntimeError(f"page at offset {offset} could not be fetched; stopping here")
        if ends == 0:
            break
        ahead = 2 * pages if size is not None and not odd else wave
        size = (ends or step) if size is None else None if odd else size
        waves += 1
    return store.read(table, LANDED_SCHEMA), offset
