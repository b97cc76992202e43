"""Exact ratios and rounding.

Reports round ratios half away from zero.  Rounding a decimal quotient a
second time can round twice (12.3449999 -> 12.345 -> 12.35), so these helpers
round the exact rational value with integer arithmetic:
``round(a / b, p) = sign(a) * ((2 |a| 10^p + b) div (2 b)) / 10^p`` for b > 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_integer(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def round_ratio(numerator: Column, denominator: Column, scale: int, result_type: str) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both arguments must be whole numbers (counts, or money already in cents).
    Null when the denominator is 0 or null.
    """
    a = _as_integer(numerator)
    b = _as_integer(denominator)
    two = F.lit(2).cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    num = two * F.abs(a) * factor + b
    den = two * b
    # Exact floor of num / den: subtract the remainder, then divide exactly.
    floor_q = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(a < 0, -floor_q).otherwise(floor_q)
    return F.when(b == 0, F.lit(None)).otherwise((signed / factor).cast(result_type))


def cents(money: Column) -> Column:
    """A decimal amount with two decimals as a whole number of cents."""
    return (money * F.lit(100)).cast("decimal(38,0)")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; 0 when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Ratio of two amounts as a double, 0 when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
