"""Exact money arithmetic in 64-bit integer cents.

Money is stored as ``decimal(12,2)``. Products and sums of such decimals exceed 18
digits, which Spark computes with arbitrary-precision objects, several times slower
than primitive longs. Every amount is therefore turned into whole cents (exact
for two decimal places), multiplied and summed as a long, and turned back into a
``decimal(38,2)`` once per result row. A long holds about 9.2e16 in currency units
per sum; with ANSI mode an overflow raises instead of wrapping.

Means and percentages are rounded half up (away from zero) by integer division
of the exact numerator and denominator, so no intermediate rounding can push a
value across a half cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.schema import MONEY_SUM


def cents(money: Column | str) -> Column:
    """A two-place decimal as whole cents (long); null stays null."""
    c = F.col(money) if isinstance(money, str) else money
    return (c * F.lit(100)).cast("long")


def line_cents(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Quantity times unit price in cents; null when either is null."""
    return F.col(quantity).cast("long") * cents(unit_price)


def money_from_cents(total_cents: Column, result_type: T.DecimalType = MONEY_SUM) -> Column:
    """Whole cents back to a two-place decimal."""
    return (total_cents.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(result_type)


def sum_cents(x: Column) -> Column:
    """Sum of cents; nulls skipped, null when there is no value."""
    return F.sum(x)


def line_amount_sum() -> Column:
    """Exact sum of quantity x unit price over the group's lines, as ``decimal(38,2)``."""
    return money_from_cents(F.sum(line_cents()))


def round_hundredths(numerator: Column, denominator: Column,
                     result_type: T.DecimalType = MONEY_SUM) -> Column:
    """``numerator / denominator`` rounded half away from zero, read as hundredths.

    Both are integers; the result is round(n / d) / 100 as a two-place decimal,
    computed as sign(n) * ((2|n| + d) div 2d). Null when either is null or the
    denominator is not positive.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    units = F.call_function("div", F.abs(n) * F.lit(2) + d, d * F.lit(2))
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d > 0, money_from_cents(signed, result_type))


def mean_money(total_cents: Column, count: Column) -> Column:
    """Mean of amounts given their total in cents and their count, half up to cents."""
    return round_hundredths(total_cents, count)


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` with real division, rounded half up to two places."""
    return round_hundredths(part.cast("long") * F.lit(10000), whole, T.DecimalType(5, 2))


def round_money(x: Column) -> Column:
    """Round a decimal half up to two places, as ``decimal(38,2)``."""
    return F.round(x, 2).cast(MONEY_SUM)
