"""Reconstruct aircraft state from messages that each populate only a subset of fields."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, last, lit, when

from skyledger.functions import fields
from skyledger.operators.sessions import filter_identified_messages
from skyledger.operators.timeline import BoundedTimeWindow

LAST_KNOWN_FIELDS = (
    "callsign",
    "altitude",
    "ground_speed",
    "track",
    "vertical_rate",
    "squawk",
)
FORWARD_FILL_FIELDS = ("ground_speed", "track", "vertical_rate", "squawk", "callsign")


def last_state(messages: DataFrame) -> DataFrame:
    """Return each aircraft's last known field values, regardless of age. Supports streaming."""
    latest_position = F.max(fields.timestamped_position())
    return (
        filter_identified_messages(messages)
        .groupBy("aircraft")
        .agg(
            count("*").alias("messages"),
            F.max("parsed_time").alias("last_seen"),
            *(
                F.max(fields.timestamped_value(_field_value(name)))["value"].alias(name)
                for name in LAST_KNOWN_FIELDS
            ),
            latest_position["lat"].alias("lat"),
            latest_position["lon"].alias("lon"),
        )
    )


def state_vectors(
    messages: DataFrame, max_age: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return every position report with its aircraft's state forward-filled for up to `max_age`.

    State is computed once per aircraft and timestamp and then joined back, so duplicate reports
    never pass through a window function.
    """
    identified = filter_identified_messages(messages)
    join_keys = ["aircraft", "parsed_time"]
    has_state_field = greatest(
        *(_field_value(name).isNotNull() for name in FORWARD_FILL_FIELDS)
    )
    readings = (
        identified.filter(fields.has_position() | has_state_field)
        .groupBy(*join_keys)
        .agg(
            F.max(fields.has_position()).alias("has_position"),
            *(F.max(_field_value(name)).alias(name) for name in FORWARD_FILL_FIELDS),
        )
    )
    lookback_window = BoundedTimeWindow("aircraft", "parsed_time", back=max_age)

    def forward_fill(name: str) -> Column:
        timestamp = col("parsed_time")
        reported_at = F.max(when(col(name).isNotNull(), timestamp)).over(
            lookback_window.order
        )
        value = last(name, ignorenulls=True).over(lookback_window.order)
        return when(reported_at >= timestamp - lit(max_age), value)

    states = (
        lookback_window.with_columns(
            readings, **{name: forward_fill(name) for name in FORWARD_FILL_FIELDS}
        )
        .filter("has_position")
        .drop("has_position")
    )
    positions = identified.filter(fields.has_position()).select(
        *join_keys, "lat", "lon", "altitude"
    )
    return positions.join(states, join_keys)


def _field_value(name: str) -> Column:
    return fields.trimmed_callsign() if name == "callsign" else col(name)
