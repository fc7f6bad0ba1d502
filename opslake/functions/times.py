"""Arithmetic and formatting for timezone-naive UTC timestamps.

Most Spark time functions first convert a `timestamp_ntz` to the session time zone, which shifts
timestamps that fall in a daylight saving gap. These helpers use intervals and calendar fields
instead, so their results are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    day,
    expr,
    lit,
    lpad,
    make_dt_interval,
    minute,
    monthname,
    pmod,
    substring_index,
    when,
    year,
)

from opslake.functions import ColumnOrName, as_column
from opslake.functions.text import concat_text

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)
_DATETIME_RANGE_MILLIS = (datetime.max - datetime.min) // timedelta(milliseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from start to end, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from start to end."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), time)


def add_micros(time: ColumnOrName, micros: ColumnOrName) -> Column:
    """Add microseconds to a timestamp."""
    return as_column(time) + as_column(micros) * expr("INTERVAL '0.000001' SECOND")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of `epoch_micros`."""
    return add_micros(timestamp_literal(EPOCH), micros)


def add_millis(time: ColumnOrName, millis: ColumnOrName) -> Column:
    """Add milliseconds to a timestamp; null if the result is outside the years 1 to 9999."""
    millis = as_column(millis)
    valid_millis = when(
        millis.between(-_DATETIME_RANGE_MILLIS, _DATETIME_RANGE_MILLIS), millis
    )
    shifted_time = add_micros(time, valid_millis * 1000)
    return when(year(shifted_time).between(1, 9999), shifted_time)


def to_local_time(time: ColumnOrName, utc_offset_minutes: ColumnOrName) -> Column:
    """Convert a UTC timestamp to server local time; a null offset leaves it unchanged."""
    offset = coalesce(utc_offset_minutes, lit(0))
    return as_column(time) + make_dt_interval(mins=offset)


def ceil_timestamp(time: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of `interval` since the Unix epoch."""
    return add_micros(
        time, pmod(-epoch_micros(time), interval // timedelta(microseconds=1))
    )


def _pad_two_digits(number: Column, pad: str) -> Column:
    return lpad(number.cast("string"), 2, pad)


def english_text(time: ColumnOrName) -> Column:
    """Format a timestamp like `Mar  3 2025  7:24AM`, with a space-padded day and hour."""
    date = as_column(time).cast("date")
    hour = F.hour(time)
    date_text = concat_text(
        monthname(date),
        " ",
        _pad_two_digits(day(date), " "),
        " ",
        date_format(date, "yyyy"),
    )
    time_text = concat_text(
        _pad_two_digits((hour + 11) % 12 + 1, " "),
        ":",
        _pad_two_digits(minute(time), "0"),
    )
    return concat_text(date_text, " ", time_text, when(hour < 12, "AM").otherwise("PM"))


def sortable_text(time: ColumnOrName) -> Column:
    """Format a timestamp like `2025-03-03 07:24:25`, dropping fractional seconds."""
    return substring_index(as_column(time).cast("string"), ".", 1)
