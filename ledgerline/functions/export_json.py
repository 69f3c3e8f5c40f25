"""Documents as a document store's export tool writes them, turned into plain JSON.

The tool wraps object ids as ``{"$oid": text}`` and times as ``{"$date": ISO 8601
text}``. All patterns here read text built by ``json.canonical``: it has no spaces, and
a quote inside a string is always escaped, so ``{"$`` can only open such a wrapper.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_OBJECT_ID = r'\{"\$oid":(' + _STRING + r")\}"
_DATE = r'\{"\$date":(' + _STRING + r'|[^"{}\[\],]+)\}'
_NESTED_DATE = r'\{"\$date":[{\[]'
_ISO = r'^"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2}))"$'


def _utc(quoted: Column) -> Column:
    """The UTC time of quoted ISO text with a zone, whatever the session's zone; NULL if it is none."""
    instant = F.nullif(F.regexp_extract(quoted, _ISO, 1), F.lit("")).try_cast("timestamp")
    seconds = (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def dates_convert(canonical: Column) -> Column:
    """True when every wrapped time in the text is ISO 8601 with a zone."""
    dates = F.regexp_extract_all(canonical, F.lit(_DATE), F.lit(1))
    return F.forall(dates, lambda d: _utc(d).isNotNull()) & ~F.regexp_like(canonical, F.lit(_NESTED_DATE))


def unwrapped(canonical: Column) -> Column:
    """The text with ids as plain strings and times as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction cut off."""
    text = F.regexp_replace(canonical, _OBJECT_ID, "$1")
    dates = F.regexp_extract_all(text, F.lit(_DATE), F.lit(1))
    between = F.split(text, _DATE, -1)
    plain = F.zip_with(between, dates, lambda part, d: F.concat(
        part, F.when(d.isNull(), "").otherwise(F.concat(F.lit('"'), F.substring(_utc(d).cast("string"), 1, 19), F.lit('"')))))
    return F.array_join(plain, "")


def wrapped_time(canonical: Column) -> Column:
    """The UTC time, with its fraction, of text that is one wrapped time; NULL for other text."""
    return _utc(F.regexp_extract(canonical, f"^{_DATE}$", 1))


def wrapped_id(canonical: Column) -> Column:
    """True for text that is one wrapped object id."""
    return F.regexp_like(canonical, F.lit(f"^{_OBJECT_ID}$"))
