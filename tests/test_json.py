"""Typed access to JSON fields follows the warehouse's acceptance rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import json as J


def _eval(spark, texts, exprs):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    v = J.parse("s")
    return [tuple(r) for r in df.select(*[e(v).alias(f"c{i}") for i, e in enumerate(exprs)]).collect()]


def test_object_and_array_detection(spark):
    texts = ['{"a": 1}', '  {"a": 1}', '[1, 2]', '[]', '{"a": ', 'garbage', '"text"', '42']
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(J.is_object("s").alias("o"), J.is_array("s").alias("a")).collect()
    assert [(r.o, r.a) for r in rows] == [
        (True, False), (True, False), (False, True), (False, True), (False, False), (False, False),
        (False, False), (False, False)]


def test_integers_accept_numbers_and_quoted_digits(spark):
    texts = ['{"r": 5}', '{"r": "5"}', '{"r": 4.5}', '{"r": "five"}', '{"r": null}', '{}', '{"r": -2}']
    rows = _eval(spark, texts, [lambda v: J.integer(v, "$.r")])
    assert [r[0] for r in rows] == [5, 5, None, None, None, None, -2]


def test_money_needs_a_number_with_two_decimals(spark):
    texts = ['{"m": 450.0}', '{"m": 123.45}', '{"m": 1.234}', '{"m": "5"}', '{"m": 7}',
             '{"m": 12345678901.10}', '{"m": null}']
    rows = _eval(spark, texts, [lambda v: J.money(v, "$.m")])
    assert [r[0] for r in rows] == [Decimal("450.00"), Decimal("123.45"), None, None, Decimal("7.00"),
                                    Decimal("12345678901.10"), None]


def test_timestamps_whole_seconds_or_fraction(spark):
    texts = ['{"t": "2024-02-27 18:06:37"}', '{"t": "2024-02-27 18:06:37.153903"}',
             '{"t": "2024-02-30 10:00:00"}', '{"t": "2024-02-27T18:06:37"}', '{"t": 5}']
    rows = _eval(spark, texts, [lambda v: J.timestamp(v, "$.t"), lambda v: J.timestamp(v, "$.t", fraction=True)])
    whole = [r[0] for r in rows]
    frac = [r[1] for r in rows]
    assert whole[0] is not None and whole[1] is None and whole[2] is None and whole[3] is None
    assert frac[1].microsecond == 153903 and frac[4] is None


def test_raw_text_tells_missing_from_bad(spark):
    texts = ['{"r": "five"}', '{"r": null}', '{}']
    rows = _eval(spark, texts, [lambda v: J.raw(v, "$.r")])
    assert [r[0] for r in rows] == ['"five"', "null", None]
    df = spark.createDataFrame([(r[0],) for r in rows], "raw string")
    assert [r[0] for r in df.select(J.missing(F.col("raw"))).collect()] == [False, True, True]


def test_canonical_text_ignores_key_order_and_spacing(spark):
    texts = ['{"b": {"y": 1, "x": [2, {"q": 1, "p": 2}]}, "a": "é"}',
             '{"a":"\\u00e9","b":{"x":[2,{"p":2,"q":1}],"y":1}}']
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = [r[0] for r in df.select(J.canonical(J.parse("s"))).collect()]
    assert out[0] == out[1]
