"""Conversions from epoch milliseconds to UTC dates and ``timestamp_ntz`` values.

All conversions use epoch arithmetic, because casting the result of Spark's ``timestamp_millis`` to
``timestamp_ntz`` would shift it by the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofweek,
    expr,
    hour,
    lit,
    trunc,
    unix_date,
)

from tunehouse.functions.columns import ColumnOrName, as_column
from tunehouse.functions.text import digits_to_bigint, is_digits

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The 13-digit limit caps timestamps at the year 2286. Regardless of the input, this bounds results to
# 115,741 rows at daily grain and under 2.8 million rows at hourly grain.
_MAX_DIGITS = 13


def is_epoch_ms(text: ColumnOrName) -> Column:
    """Check whether the string can be parsed as epoch milliseconds."""
    return is_digits(text, _MAX_DIGITS)


def parse_epoch_ms(text: ColumnOrName) -> Column:
    """Parse the string as epoch milliseconds, returning null if it is invalid."""
    return digits_to_bigint(text, _MAX_DIGITS)


def midnight_ms(day: datetime.date) -> int:
    """Return the epoch milliseconds at midnight UTC on the given date."""
    return (day - datetime.date(1970, 1, 1)).days * DAY_MS


def period_index(ms: ColumnOrName, period_ms: int) -> Column:
    """Return the number of whole periods in ``ms``, using integer division."""
    return call_function("div", as_column(ms), lit(period_ms))


def to_timestamp(ms: ColumnOrName, granularity_ms: int = 1) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, truncated to a multiple of ``granularity_ms``."""
    ms = as_column(ms)
    if granularity_ms > 1:
        ms = ms - ms % granularity_ms
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '0.001' SECOND") * ms
    )


def to_start_time(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, as stored in the fact table."""
    return to_timestamp(ms, SECOND_MS)


def to_date(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_index(ms, DAY_MS).cast("int"))


def to_week_start(ms: ColumnOrName) -> Column:
    """Return the Monday on or before the UTC date. The epoch was a Thursday, hence the three-day offset."""
    weeks = period_index(as_column(ms) + 3 * DAY_MS, WEEK_MS)
    return date_from_unix_date((weeks * 7 - 3).cast("int"))


def to_month_start(ms: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return trunc(to_date(ms), "month")


def weekday_from_sunday(day: ColumnOrName) -> Column:
    """Return the day of the week of a date or ``timestamp_ntz``, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def to_epoch_hours(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since the epoch."""
    return unix_date(as_column(timestamp).cast("date")) * 24 + hour(timestamp)
