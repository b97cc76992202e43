"""Day and month arithmetic on time-zone-free timestamps.

All timestamps are ``timestamp_ntz``, so no expression here depends on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounded down (toward minus infinity) by a positive constant."""
    return ((numerator - F.pmod(numerator, F.lit(divisor))) / F.lit(divisor)).cast("long")


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed 24-hour periods from ``start`` to ``end``, rounded down.

    23:00 on one day to 01:00 two days later is 1, where a calendar-date
    difference would give 2.  A negative span rounds down as well.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return floor_div(micros, MICROS_PER_DAY).cast("int")



def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_index(cohort_month: Column, month: Column) -> Column:
    """Calendar months from ``cohort_month`` to ``month`` (12 x years + months)."""
    return (
        (F.year(month) - F.year(cohort_month)) * F.lit(12) + (F.month(month) - F.month(cohort_month))
    ).cast("int")


def month_label(month: Column) -> Column:
    """``yyyy-MM`` label of a month."""
    return F.date_format(month, "yyyy-MM")


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time.

    ``F.lit`` of a Python datetime makes a zoned timestamp, which shifts the
    wall clock when cast if the session time zone differs from the local
    one; casting the text form is free of any time zone.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
