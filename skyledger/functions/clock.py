"""Arithmetic on wall-clock timestamps (`timestamp_ntz`), independent of the session time zone.

Spark's `date_trunc`, `unix_micros` and `timestampdiff` first convert a timestamp to an instant in
the session zone, which shifts or merges the hours around a daylight-saving transition. Subtracting
two `timestamp_ntz` values does not, so these helpers are built on subtraction.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, expr, lit, unix_micros

from skyledger.functions.common import ColumnOrName, as_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal, dropping any time zone without converting."""
    return expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'")


def utc_now() -> Column:
    """Return the current UTC time, evaluated once per query or streaming micro-batch."""
    since_epoch = lit(MICROSECOND) * unix_micros(current_timestamp())
    return timestamp_literal(datetime(1970, 1, 1)) + since_epoch


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return as_column(day).cast("timestamp_ntz")


def time_bucket_index(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the time bucket of size `length` that contains `timestamp`."""
    return integer_divide(
        as_column(timestamp) - timestamp_literal(datetime.min), lit(length)
    )


def time_bucket_start(bucket_index: ColumnOrName, length: timedelta) -> Column:
    """Return the start timestamp of a bucket indexed by `time_bucket_index`."""
    return timestamp_literal(datetime.min) + lit(length) * as_column(bucket_index)


def floor_time(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `length`."""
    return time_bucket_start(time_bucket_index(timestamp, length), length)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return integer_divide(as_column(end) - as_column(start), lit(MICROSECOND))


def micros_to(micros: ColumnOrName, unit: timedelta) -> Column:
    """Convert microseconds to a fractional number of `unit`."""
    return as_column(micros) / float(unit // MICROSECOND)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of `unit`."""
    return micros_to(micros_between(start, end), unit)


def within(start: ColumnOrName, end: ColumnOrName, limit: timedelta) -> Column:
    """Check whether `end` is at most `limit` after `start`; false if either is null."""
    return (as_column(end) - as_column(start) <= lit(limit)).eqNullSafe(True)
