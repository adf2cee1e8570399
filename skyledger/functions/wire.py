"""The feed's line format: 22 comma-separated fields without quoting.

Spark's casts are more lenient than the format ('1.5d' is a double, '2024' is a date), so each
field is validated against a regular expression before it is cast.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    replace,
    rpad,
    substring_index,
    when,
)
from pyspark.sql.types import IntegerType

from skyledger.schemas import WIRE

# Possessive quantifiers keep matching linear on very long fields.
INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
DATE_PATTERN = r"(?!0000)\d{4}[/-]\d\d?+[/-]\d\d?+"
TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6}+)?+"

# Fields required on every line.
HEADER = {
    "transmission_type": INTEGER_PATTERN,
    "session_id": INTEGER_PATTERN,
    "aircraft_id": INTEGER_PATTERN,
    "generated_date": DATE_PATTERN,
    "generated_time": TIME_PATTERN,
    "logged_date": DATE_PATTERN,
    "logged_time": TIME_PATTERN,
}

# Optional numeric fields.
MEASUREMENTS = {
    "flight_id": INTEGER_PATTERN,
    "altitude": INTEGER_PATTERN,
    "ground_speed": DECIMAL_PATTERN,
    "track": DECIMAL_PATTERN,
    "lat": DECIMAL_PATTERN,
    "lon": DECIMAL_PATTERN,
    "vertical_rate": DECIMAL_PATTERN,
    "squawk": INTEGER_PATTERN,
    "alert": INTEGER_PATTERN,
    "emergency": INTEGER_PATTERN,
    "spi": INTEGER_PATTERN,
    "is_on_ground": INTEGER_PATTERN,
}


def line_pattern(
    required: Mapping[str, str] | None = None, optional: Mapping[str, str] | None = None
) -> str:
    """Build a full-line regex from patterns for the required and optional fields."""
    patterns = {name: f"(?:{pattern})?+" for name, pattern in (optional or {}).items()}
    patterns.update(required or {})
    return r"\A" + ",".join(patterns.get(name, "[^,]*+") for name in WIRE.names) + r"\z"


def fast_path_line_pattern() -> str:
    """Build a regex for lines that are guaranteed to be storable, which covers nearly all input.

    In a matching line, numbers are too short to overflow, dates are valid in any year, and a
    latitude is always followed by a longitude.
    """
    month_and_day = (
        r"(?:0[1-9]|1[0-2])/(?:0[1-9]|1\d|2[0-8])"
        r"|(?:0[13-9]|1[0-2])/(?:29|30)"
        r"|(?:0[13578]|1[02])/31"
    )
    strict_patterns = {
        INTEGER_PATTERN: r"-?+(?:[12]\d{4}|\d{1,4}+)",
        DECIMAL_PATTERN: r"-?+\d{1,4}+(?:\.\d*+)?+",
        DATE_PATTERN: rf"[1-9]\d{{3}}/(?:{month_and_day})",
        TIME_PATTERN: TIME_PATTERN,
    }

    def to_strict_patterns(patterns: Mapping[str, str]) -> dict[str, str]:
        return {
            name: (
                r"-?+\d{1,9}+"
                if WIRE[name].dataType == IntegerType()
                else strict_patterns[pattern]
            )
            for name, pattern in patterns.items()
        }

    measurements = to_strict_patterns(MEASUREMENTS)
    measurements["lat"] += "(?!,,)"
    return line_pattern(required=to_strict_patterns(HEADER), optional=measurements)


def parse_field(name: str, text: Column) -> Column:
    """Cast a regex-validated field to its column type; null if the value does not fit that type."""
    pattern = HEADER.get(name)
    if pattern == TIME_PATTERN:
        hh_mm_ss = lpad(substring_index(text, ".", 1), 8, "0")
        fraction = when(text.contains("."), substring_index(text, ".", -1)).otherwise(
            ""
        )
        return concat(hh_mm_ss, lit("."), rpad(fraction, 6, "0"))
    if pattern == DATE_PATTERN:
        text = replace(text, lit("/"), lit("-"))
    if name == "vertical_rate":
        text = F.round(text.try_cast("double"))
    return text.try_cast(WIRE[name].dataType.simpleString())


def write_field(name: str) -> Column:
    """Format a message column as a feed field; null becomes an empty string."""
    value = col(name)
    text = value.cast("string")
    if HEADER.get(name) == DATE_PATTERN:
        text = replace(text, lit("-"), lit("/"))
    if name == "squawk":
        text = when(value.between(0, 999), lpad(text, 4, "0")).otherwise(text)
    return coalesce(text, lit(""))


def format_feed_line() -> Column:
    """Format a message as a feed line, without a line terminator."""
    return concat_ws(",", *map(write_field, WIRE.names))
