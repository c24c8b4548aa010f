"""Date and time arithmetic on epoch milliseconds. Always uses UTC, regardless of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc, when

from playmart.functions.columns import ColumnOrName, as_column, floor_div, truncated_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Start of year 1 (inclusive) and year 10000 (exclusive). Values outside this range are invalid timestamps.
CALENDAR_START_MS = -62_135_596_800_000
CALENDAR_END_MS = 253_402_300_800_000


def midnight_ms(day: datetime.date) -> int:
    """Return the start of `day` in epoch milliseconds."""
    return (day - datetime.date(1970, 1, 1)).days * DAY_MS


def is_valid_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Check whether a value is a valid timestamp, using a range predicate that can be pushed down to Parquet."""
    epoch_ms = as_column(epoch_ms)
    return (epoch_ms >= CALENDAR_START_MS) & (epoch_ms < CALENDAR_END_MS)


def epoch_ms_or_null(epoch_ms: ColumnOrName) -> Column:
    """Return the value if it is in the valid timestamp range, otherwise null."""
    epoch_ms = as_column(epoch_ms)
    return when(is_valid_epoch_ms(epoch_ms), epoch_ms)


def to_timestamp(epoch_ms: ColumnOrName) -> Column:
    """Convert to TIMESTAMP_NTZ with millisecond precision."""
    return _epoch() + as_column(epoch_ms) * expr("INTERVAL '0.001' SECOND")


def truncate_ms_to_second(epoch_ms: ColumnOrName) -> Column:
    """Truncate epoch milliseconds to a whole second, rounding toward zero."""
    return truncated_div(epoch_ms, SECOND_MS) * SECOND_MS


def to_second_timestamp(epoch_ms: ColumnOrName) -> Column:
    """Convert to TIMESTAMP_NTZ with second precision, as used for the warehouse's `start_time`."""
    return to_timestamp(truncate_ms_to_second(epoch_ms))


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds. Avoids `timestamp_diff`, which applies the session time zone."""
    seconds = (as_column(timestamp) - _epoch()).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def to_date(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a date."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a TIMESTAMP_NTZ."""
    return as_column(timestamp).cast("date")


def week_start(col: ColumnOrName) -> Column:
    """Return the Monday on or before a date or TIMESTAMP_NTZ."""
    return trunc(date_of(col), "week")


def month_start(col: ColumnOrName) -> Column:
    """Return the first day of the month for a date or TIMESTAMP_NTZ."""
    return trunc(date_of(col), "month")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
