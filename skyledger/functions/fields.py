"""Derived message fields and predicates shared by all reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, struct, trim, upper, when

from skyledger.functions.clock import day_of
from skyledger.functions.common import ColumnOrName, as_column

# Emergency type for each reserved squawk code.
EMERGENCY_SQUAWKS = {7500: "hijack", 7600: "radio_failure", 7700: "emergency"}


def aircraft() -> Column:
    """Return the aircraft's transponder address in upper case, or null if it is missing."""
    return when(col("hex_ident") != "", upper("hex_ident"))


def date_seen() -> Column:
    """Return the message's UTC arrival date, aliased as `date_seen`."""
    return day_of("parsed_time").alias("date_seen")


def has_position() -> Column:
    """Check whether `lat` and `lon` are within the valid coordinate ranges."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def flag_is_on(flag: str) -> Column:
    """Check whether a flag is set. Decoders send -1 or 1 for true; null is treated as false."""
    return (col(flag) != 0).eqNullSafe(True)


def trimmed_callsign() -> Column:
    """Return the trimmed callsign, or null if it is missing or blank."""
    trimmed = trim("callsign")
    return when(trimmed != "", trimmed)


def canonical_callsign() -> Column:
    """Return the trimmed, upper-case callsign for use in comparisons."""
    return upper(trim("callsign"))


def generated_at() -> Column:
    """Parse the message's send time on the receiver's clock; null if missing or invalid."""
    time_text = col("generated_time")
    timestamp_text = concat(col("generated_date").cast("string"), lit(" "), time_text)
    is_valid_time = time_text.rlike(r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}\z")
    return when(is_valid_time, timestamp_text.try_cast("timestamp_ntz"))


def timestamped_value(value: ColumnOrName) -> Column:
    """Return a (parsed_time, value) struct, or null if `value` is null.

    The maximum struct is the latest reading, with ties broken by the greatest value. `max` does
    not depend on row order, so it supports partial aggregation and merging across batches.
    """
    value = as_column(value)
    return when(value.isNotNull(), struct("parsed_time", value.alias("value")))


def timestamped_position() -> Column:
    """Return a (parsed_time, lat, lon) struct ordered like `timestamped_value`; null if invalid."""
    return when(has_position(), struct("parsed_time", "lat", "lon"))
