"""Small raw tables built inside tests.

All names, ids, amounts and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from ledgerline.sources.tables import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each raw table (missing ones empty) as ``<folder>/<name>.parquet``."""
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def doc(object_id: str, update_ts: str, value) -> tuple:
    body = value if isinstance(value, str) else json.dumps(value)
    return (object_id, ts(update_ts), body)


def page(request_id: str, request_date: str, records) -> tuple:
    body = records if isinstance(records, str) else json.dumps(records)
    return (request_id, ts(request_date), body)


def event(event_id: int, event_ts: str, value, event_type: str = "bonus_transaction") -> tuple:
    body = value if isinstance(value, str) else json.dumps(value)
    return (event_id, ts(event_ts), event_type, body)
