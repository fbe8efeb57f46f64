"""Exact arithmetic for durations and percentages.

Rounding is done on decimals (half away from zero), never on doubles:
23 of 80 is 28.8 in decimal arithmetic but 28.7 in binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def elapsed_micros(end: Column, start: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def sum_micros(micros: Column) -> Column:
    """Sum of microseconds as a decimal; 64 bits overflow at some fifty million long durations."""
    return F.sum(micros.cast("decimal(20,0)"))


def micros_to_hours(micros: Column) -> Column:
    """Exact decimal hours for a count, or a sum over many rows, of microseconds."""
    return micros.cast("decimal(26,0)") / F.lit(_MICROS_PER_HOUR).cast("decimal(11,0)")


def hours_between(end: Column, start: Column) -> Column:
    """Exact decimal hours from ``start`` to ``end``."""
    return micros_to_hours(elapsed_micros(end, start))


def round_tenths(dec: Column) -> Column:
    """Round a decimal to one place, half away from zero, and return a double."""
    return F.round(dec, 1).cast("double")


def percent(num: Column, den: Column) -> Column:
    """``num * 100 / den`` rounded to one place; 0 when the denominator is 0."""
    ratio = (num.cast("decimal(20,0)") * F.lit(100)) / den.cast("decimal(20,0)")
    return F.when(den == 0, F.lit(0.0)).otherwise(round_tenths(ratio))
