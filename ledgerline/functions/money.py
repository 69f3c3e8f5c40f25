"""Exact money arithmetic and the courier payout tiers.

All money is ``decimal(14,2)``. Intermediate values stay unrounded decimals and
each stored measure is rounded half-up once, by the final cast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"

# Courier payout tiers: lower bound of the mean delivery rating (inclusive;
# the first tier has none), share of the order total paid, and minimum payout.
PAYOUT_TIERS = (
    (None, "0.05", "100"),
    ("4", "0.07", "150"),
    ("4.5", "0.08", "175"),
    ("4.9", "0.10", "200"),
)

# Share of the order total kept as the processing fee.
PROCESSING_FEE_SHARE = "0.25"

# Share of tips passed on to the courier.
COURIER_TIP_SHARE = "0.95"


def dec(value: str) -> Column:
    """A decimal literal (never a float, which would turn money into double)."""
    return F.lit(Decimal(value))


def to_money(c: Column) -> Column:
    """Round half-up to two places, as stored money."""
    return c.cast(MONEY)


def tier_number(rate_sum: Column, rate_count: Column) -> Column:
    """Payout tier 1-4 of the mean rating ``rate_sum / rate_count``.

    The comparison ``rate_sum * 10 >= (bound * 10) * rate_count`` runs on
    whole numbers, so a mean of exactly 4.9 lands in the top tier and 4.89996
    does not.
    """
    bounds = [Decimal(b) for b, _, _ in PAYOUT_TIERS if b is not None]
    scale = 10 ** max(-b.as_tuple().exponent for b in bounds)
    scaled_sum = rate_sum.cast("bigint") * F.lit(scale)
    count = rate_count.cast("bigint")
    expr = F.lit(1)
    for number, (bound, _, _) in enumerate(PAYOUT_TIERS, start=1):
        if bound is not None:
            scaled_bound = F.lit(int(Decimal(bound) * scale))
            expr = F.when(scaled_sum >= scaled_bound * count, F.lit(number)).otherwise(expr)
    return expr


def tier_share(tier: Column) -> Column:
    """Share of the order total paid at a tier."""
    return _by_tier(tier, 1)


def tier_floor(tier: Column) -> Column:
    """Minimum payout at a tier."""
    return _by_tier(tier, 2)


def _by_tier(tier: Column, field: int) -> Column:
    expr = None
    for number, spec in enumerate(PAYOUT_TIERS, start=1):
        value = dec(spec[field])
        expr = F.when(tier == number, value) if expr is None else expr.when(tier == number, value)
    return expr


def tier_pay(tier_index: int, total: Column) -> Column:
    """max(share x total, floor) for one tier, unrounded."""
    _, share, floor = PAYOUT_TIERS[tier_index - 1]
    return F.greatest(dec(share) * total, dec(floor))


def processing_fee(total: Column) -> Column:
    return dec(PROCESSING_FEE_SHARE) * total


def tip_share(tips: Column) -> Column:
    return dec(COURIER_TIP_SHARE) * tips
