"""Time literals that keep their wall-clock value whatever the session time zone.

Warehouse timestamps carry no zone (``timestamp_ntz``). A Python ``datetime``
turned into a Spark literal directly passes through the session zone, so
literals are built from ISO text instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal with the given wall-clock time."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def lit(value) -> Column:
    """A literal; datetimes become zone-free timestamps, other values pass through."""
    return ts_lit(value) if isinstance(value, dt.datetime) else F.lit(value)
