"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts values that
fall into a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, trunc, unix_micros, when

ColumnOrName = Column | str

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR

# An ISO-8601 timestamp with an explicit UTC offset, such as 2024-02-01T09:30:00Z.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(value).isoformat()}'")


def span(days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    total_minutes = days * MINUTES_PER_DAY + hours * MINUTES_PER_HOUR + minutes
    return expr(f"INTERVAL {total_minutes:d} MINUTES")


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset into UTC. Return null for any other input."""
    instant = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))
    return timestamp_literal(datetime(1970, 1, 1)) + unix_micros(instant) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def days_around(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return the given dates plus those up to ``before`` days earlier or ``after`` days later."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week (Monday), month, quarter or year."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain: {grain!r}")
    return day_of(timestamp) if grain == "day" else trunc(day_of(timestamp), grain)


def minute_index(timestamp: ColumnOrName) -> Column:
    """Return whole minutes since year 1. With a later epoch, timestamps before it would round up."""
    return (
        (as_column(timestamp) - timestamp_literal(datetime.min))
        .cast("interval minute")
        .cast("bigint")
    )


def time_bucket(timestamp: ColumnOrName, hours: int) -> Column:
    """Return the index of the ``hours``-wide bucket containing ``timestamp``, from a midnight epoch."""
    return floor(minute_index(timestamp) / (hours * MINUTES_PER_HOUR))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count minute boundaries crossed: 10:59:59 to 11:00:00 is 1. Negative if ``end`` is earlier."""
    return minute_index(end) - minute_index(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count hour boundaries crossed: 10:59:59 to 11:00:00 is 1."""
    return time_bucket(end, 1) - time_bucket(start, 1)


def is_recent(timestamp: ColumnOrName, as_of: datetime, **lookback: int) -> Column:
    """Check whether ``timestamp`` is at most ``days``, ``hours`` and ``minutes`` before ``as_of``."""
    return as_column(timestamp) >= timestamp_literal(as_of) - span(**lookback)
