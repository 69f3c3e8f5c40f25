"""JSON column helpers: validity, canonical text and typed field access.

Source documents, loyalty events and API responses arrive as JSON text. Every
helper here returns a Column expression built from Spark's variant functions,
so parsing and typing run inside generated JVM code on the executors.

Typed access follows the warehouse's acceptance rules:

* integers: a JSON integer, or a string of decimal digits (``"5"``);
  ``4.5`` or ``"five"`` do not convert;
* money: a JSON number with at most two decimals, as ``decimal(14,2)``;
  strings do not convert;
* timestamps: text ``yyyy-MM-dd HH:mm:ss``, with an optional fraction where
  the caller allows it.

Each typed getter yields NULL for a value that is missing, JSON null, or does
not convert. ``raw`` gives the value's JSON text, so callers can tell a missing
value (raw NULL or ``'null'``) from one that failed to convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_WHOLE_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_WITH_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_end_mark(text: Column | str) -> tuple[Column, Column]:
    """The text as first element of a JSON array that ends in the text's own hash, and that hash.

    Spark's parser stops after the first value and ignores what follows it. Inside the
    array, text after the value either breaks the syntax or moves the hash from its place.
    """
    mark = F.xxhash64(_col(text))
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(","), mark.cast("string"), F.lit("]"))), mark


def is_valid(text: Column | str) -> Column:
    """True when the whole text is one JSON value."""
    pair, mark = _with_end_mark(text)
    return F.coalesce(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.lit(False))


def parse(text: Column | str) -> Column:
    """Variant value of JSON text; NULL when the text is not exactly one JSON value."""
    pair, mark = _with_end_mark(text)
    # Both arguments are always evaluated, so generated code parses the text once.
    value = F.array(F.try_variant_get(pair, "$[0]", "variant"))
    return F.get(value, F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, 0))


def starts_as(text: Column | str, opener: str) -> Column:
    """True when the first non-blank character of the text is ``opener``."""
    return F.regexp_like(_col(text), F.lit(r"^[ \t\r\n]*\%s" % opener))


def is_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object."""
    return F.coalesce(starts_as(text, "{") & is_valid(text), F.lit(False))


def is_array(text: Column | str) -> Column:
    """True when the text parses as a JSON array."""
    return F.coalesce(starts_as(text, "[") & is_valid(text), F.lit(False))


def canonical(value: Column) -> Column:
    """JSON text with object keys sorted at every depth and arrays in order.

    Equal JSON values give equal text, whatever their key order or spacing.
    """
    return F.to_json(value)


def node(value: Column, path: str) -> Column:
    """The sub-value at a JSON path, as a variant (NULL when absent)."""
    return F.try_variant_get(value, path, "variant")


def raw(value: Column, path: str) -> Column:
    """JSON text of the value at a path: ``'null'`` for JSON null, NULL when absent."""
    return F.to_json(node(value, path))


def kind(value: Column, path: str) -> Column:
    """Variant type name of the value at a path, such as BIGINT or STRING."""
    return F.schema_of_variant(node(value, path))


def array_of(value: Column, path: str) -> Column:
    """The array at a path as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def text(value: Column, path: str) -> Column:
    """Text of a scalar value: a string's content or a number's digits."""
    return F.try_variant_get(value, path, "string")


def string(value: Column, path: str) -> Column:
    """A JSON string's content; NULL for any other type."""
    return F.when(kind(value, path) == "STRING", text(value, path))


def integer(value: Column, path: str) -> Column:
    """An integer given as a JSON integer or as quoted decimal digits."""
    n = node(value, path)
    k = F.schema_of_variant(n)
    s = F.try_variant_get(n, "$", "string")
    return (
        F.when(k.isin(*_INTEGER_TYPES), F.try_variant_get(n, "$", "int"))
        .when((k == "STRING") & F.regexp_like(s, F.lit(r"^[0-9]+$")), s.try_cast("int"))
    )


def money(value: Column, path: str) -> Column:
    """A JSON number with at most two decimals, as ``decimal(14,2)``."""
    n = node(value, path)
    k = F.schema_of_variant(n)
    exact = k.isin(*_INTEGER_TYPES) | F.regexp_like(k, F.lit(r"^DECIMAL\([0-9]+,[012]\)$"))
    as_double = F.try_variant_get(n, "$", "double")
    whole_cents = (k == "DOUBLE") & (F.round(as_double, 2) == as_double)
    return F.when(exact | whole_cents, F.try_variant_get(n, "$", MONEY))


def timestamp(value: Column, path: str, fraction: bool = False) -> Column:
    """A JSON string ``yyyy-MM-dd HH:mm:ss`` (optionally with a fraction) as timestamp_ntz."""
    return timestamp_text(string(value, path), fraction)


def timestamp_text(s: Column, fraction: bool = False) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` (optionally with a fraction) as timestamp_ntz."""
    pattern = _WITH_FRACTION if fraction else _WHOLE_SECONDS
    return F.when(F.regexp_like(s, F.lit(pattern)), s.try_cast("timestamp_ntz"))


def missing(raw_text: Column) -> Column:
    """True when a value's raw JSON text shows it absent or null."""
    return raw_text.isNull() | (raw_text == "null")


def absent_or_null(value: Column, path: str) -> Column:
    """True when the value at a path is absent or JSON null (no text is built)."""
    n = node(value, path)
    return n.isNull() | F.coalesce(F.is_variant_null(n), F.lit(False))


def absent(value: Column, path: str) -> Column:
    """True when the key at a path is absent (an explicit JSON null is present)."""
    return node(value, path).isNull()


def parsed(df, text_col: str, opener: str = "{", name: str = "_v"):
    """``df`` with the variant of ``text_col`` in column ``name``, keeping only rows whose
    text parses as a JSON object (``opener`` '{') or array ('[').

    The text is parsed once; later columns read fields from the variant.
    """
    with_value = df.withColumn(name, parse(text_col))
    return with_value.where(F.col(name).isNotNull() & starts_as(text_col, opener))


def checked(value: Column, path: str, typed: Column, prefix: str) -> list[Column]:
    """A typed value with its checks: ``prefix``, ``prefix_missing`` and ``prefix_raw``.

    ``prefix_missing`` is true when the value is absent or JSON null;
    ``prefix_raw`` holds the value's JSON text only when it is present but
    does not convert, so the text is built for rejects alone.
    """
    gone = absent_or_null(value, path)
    return [typed.alias(prefix), gone.alias(f"{prefix}_missing"),
            F.when(~gone & typed.isNull(), raw(value, path)).alias(f"{prefix}_raw")]
