"""Payout tiers are decided exactly and money is rounded half-up once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.money import dec, tier_floor, tier_number, tier_share, to_money


def test_tier_bounds_are_exact(spark):
    # (sum of ratings, number of ratings): means 3.99, 4, 4.49, 4.5, 4.8999.., 4.9, 5
    cases = [(399, 100), (4, 1), (449, 100), (9, 2), (48999, 10000), (49, 10), (137, 28), (5, 1)]
    df = spark.createDataFrame(cases, "s long, c long")
    tiers = [r[0] for r in df.select(tier_number(F.col("s"), F.col("c"))).collect()]
    assert tiers == [1, 2, 2, 3, 3, 4, 3, 4]


def test_share_and_floor_per_tier(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "t int")
    rows = df.select(tier_share(F.col("t")).alias("s"), tier_floor(F.col("t")).alias("f")).collect()
    assert [(str(r.s), str(r.f)) for r in rows] == [("0.05", "100"), ("0.07", "150"), ("0.08", "175"),
                                                    ("0.10", "200")]


def test_half_up_rounding_once(spark):
    df = spark.createDataFrame([(Decimal("4000.10"),), (Decimal("400.01"),)], "t decimal(14,2)")
    fee = [r[0] for r in df.select(to_money(dec("0.25") * F.col("t"))).collect()]
    assert fee == [Decimal("1000.03"), Decimal("100.00")]
    assert df.select((dec("0.25") * F.col("t")).alias("x")).schema["x"].dataType.typeName() == "decimal"
