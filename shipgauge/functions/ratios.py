"""Ratio expressions that handle zero denominators and round consistently at large counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullifzero,
    try_divide,
    when,
)

from shipgauge.functions.times import MINUTES_PER_HOUR, ColumnOrName, as_column


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient truncated toward zero, or null if the denominator is 0."""
    return call_function("div", as_column(numerator), nullifzero(denominator))


def _divide_half_up(numerator: Column, denominator: Column, precision: int) -> Column:
    """Divide by a positive denominator and round to two decimal places, with ties away from zero.

    Decimal division would round twice, first to the quotient's scale and then to two places.
    """
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    hundredths = integer_divide(numerator * 200 + rounding_offset, denominator * 2)
    return (hundredths * lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def rounded_hours(minutes: ColumnOrName) -> Column:
    """Convert whole minutes to ``decimal(10,2)`` hours."""
    return _divide_half_up(as_column(minutes), lit(MINUTES_PER_HOUR), precision=10)


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int = 5
) -> Column:
    """Return a percentage rounded to two decimal places, or null if ``denominator`` is 0."""
    return _divide_half_up(
        as_column(numerator) * 100, as_column(denominator), precision
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded ratio, or 0 if ``denominator`` is 0 or null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded percentage, or 0 if ``denominator`` is 0 or null."""
    return ratio(as_column(numerator) * 100.0, denominator)
