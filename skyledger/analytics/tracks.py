"""Validate and resample aircraft tracks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lag, lit, sequence, struct, when

from skyledger.functions import clock, geo
from skyledger.operators.sessions import get_position_fixes, filter_identified_messages
from skyledger.operators.timeline import BoundedTimeWindow, with_previous

FIX_COLUMNS = ["parsed_time", "lat", "lon"]


def with_legs(positions: DataFrame, partition_key: str) -> DataFrame:
    """Add the `previous` fix, `leg_nm` distance and `is_flyable` flag to distinct positions."""
    hours = clock.elapsed("previous.parsed_time", "parsed_time", clock.HOUR)
    max_distance_nm = geo.POSITION_ERROR_NM + geo.TOP_SPEED_KNOTS * hours
    return (
        with_previous(positions, [partition_key], FIX_COLUMNS)
        .withColumn(
            "leg_nm", geo.distance_nm("previous.lat", "previous.lon", "lat", "lon")
        )
        .withColumn("is_flyable", col("leg_nm") <= max_distance_nm)
    )


def position_jumps(messages: DataFrame) -> DataFrame:
    """Return physically impossible jumps, which indicate a decoding error or a shared address."""
    legs = with_legs(
        get_position_fixes(filter_identified_messages(messages)), "aircraft"
    )
    return legs.filter(~col("is_flyable")).select(
        "aircraft",
        "parsed_time",
        col("previous.parsed_time").alias("previous_time"),
        "lat",
        "lon",
        col("leg_nm").alias("jump_nm"),
    )


def resample(
    messages: DataFrame,
    step: timedelta = timedelta(seconds=30),
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Interpolate positions onto a regular time grid between fixes at most `max_gap` apart."""
    lookback_window = BoundedTimeWindow("aircraft", "parsed_time", back=max_gap)
    legs = lookback_window.with_columns(
        get_position_fixes(filter_identified_messages(messages)),
        previous=lag(struct(*FIX_COLUMNS)).over(lookback_window.order),
    )
    start = col("previous.parsed_time")
    end = col("parsed_time")
    # A fix with no predecessor within `max_gap` is emitted only if it falls exactly on the grid.
    just_before_end = end - lit(clock.MICROSECOND)
    exclusive_start = when(clock.within(start, end, max_gap), start).otherwise(
        just_before_end
    )
    first_tick = clock.time_bucket_index(exclusive_start, step) + 1
    last_tick = clock.time_bucket_index(end, step)
    fraction = clock.micros_between(start, "tick") / clock.micros_between(start, end)

    def interpolate(name: str) -> Column:
        previous = col("previous")[name]
        current = col(name)
        return (
            when(col("tick") == end, current)
            .otherwise(previous + (current - previous) * fraction)
            .alias(name)
        )

    return (
        legs.withColumn(
            "tick",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .withColumn("tick", clock.time_bucket_start("tick", step))
        .select("aircraft", "tick", interpolate("lat"), interpolate("lon"))
    )
