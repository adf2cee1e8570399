"""Build the automatic flight log: sighting sessions and the events detected within them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from skyledger.functions import fields, geo
from skyledger.functions.geo import Receiver
from skyledger.operators.enrichment import with_tail_number
from skyledger.operators.runs import find_state_runs
from skyledger.operators.sessions import (
    SESSION_KEY,
    filter_identified_messages,
    row_count,
    session_slot,
    aggregate_session_slots,
    sessionize,
)


def sighting_sessions(messages: DataFrame) -> DataFrame:
    """Return one row per continuous sighting, with its latest callsign and altitude range."""
    sessions = sessionize(
        filter_identified_messages(messages),
        messages=row_count(),
        callsign=(F.max, fields.timestamped_value(fields.trimmed_callsign())),
        min_altitude=(F.min, "altitude"),
        max_altitude=(F.max, "altitude"),
    )
    callsign = col("callsign.value").alias("callsign")
    return with_tail_number(sessions, "aircraft").select(
        *SESSION_KEY,
        "session_end",
        "n_num",
        "messages",
        callsign,
        "min_altitude",
        "max_altitude",
    )


def emergency_episodes(
    messages: DataFrame, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Sessionize emergency squawks and flags per aircraft, listing each episode's `codes`."""
    squawk = col("squawk")
    codes = sorted(fields.EMERGENCY_SQUAWKS)
    emergencies = filter_identified_messages(messages).filter(
        squawk.isin(codes) | (col("emergency") != 0)
    )
    code_flags = {f"has_{code}": (F.max, squawk == code) for code in codes}
    episodes = sessionize(emergencies, gap, messages=row_count(), **code_flags)
    observed_codes = (
        when(col(flag), str(code)) for flag, code in zip(code_flags, codes)
    )
    return with_tail_number(episodes, "aircraft").select(
        "aircraft",
        col("session_start").alias("episode_start"),
        col("session_end").alias("episode_end"),
        "n_num",
        "messages",
        concat_ws(",", *observed_codes).alias("codes"),
    )


def low_overflights(
    messages: DataFrame, receiver: Receiver, radius_nm: float = 3.0, ceiling: int = 8000
) -> DataFrame:
    """Return each sighting's closest airborne pass below `ceiling` and within `radius_nm`."""
    distance = col("distance_nm")
    is_low = (
        fields.has_position()
        & (col("altitude") < ceiling)
        & ~fields.flag_is_on("is_on_ground")
    )
    with_distance = filter_identified_messages(messages).withColumn(
        "distance_nm", when(is_low, geo.distance_nm(*receiver, "lat", "lon"))
    )
    low_pass = when(distance <= radius_nm, struct(distance, "parsed_time", "altitude"))
    overflights = sessionize(with_distance, closest=(F.min, low_pass)).filter(
        col("closest").isNotNull()
    )
    return with_tail_number(overflights, "aircraft").select(
        *SESSION_KEY,
        "n_num",
        col("closest.parsed_time").alias("closest_time"),
        "closest.distance_nm",
        "closest.altitude",
    )


def circling_sessions(messages: DataFrame, min_sweep: float = 720.0) -> DataFrame:
    """Return the sightings whose cumulative heading change spans at least `min_sweep` degrees.

    Computes a running sum within each time slot, then offsets each slot's range by the cumulative
    heading change at the start of that slot.
    """
    identified = filter_identified_messages(messages)
    slot_window = Window.partitionBy("aircraft", "slot").orderBy("parsed_time")
    slots = (
        identified.filter(col("track").between(0, 360))
        .groupBy("aircraft", "parsed_time")
        .agg(F.min("track").cast("double").alias("heading"))
        .withColumn("slot", session_slot())
        .withColumn(
            "turn", _heading_change(lag("heading").over(slot_window), col("heading"))
        )
        .withColumn("turned", F.sum("turn").over(slot_window))
        .groupBy("aircraft", "slot")
        .agg(
            count("*").alias("headings"),
            min_by("heading", "parsed_time").alias("first"),
            max_by("heading", "parsed_time").alias("last"),
            F.sum("turn").alias("net"),
            F.min("turned").alias("least"),
            F.max("turned").alias("most"),
        )
    )
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    slot_offset = col("base")
    net_turn = col("net")
    return (
        slots.join(aggregate_session_slots(identified), ["aircraft", "slot"])
        .withColumn(
            "gain",
            _heading_change(lag("last").over(session_window), col("first")) + net_turn,
        )
        .withColumn("base", F.sum("gain").over(session_window) - net_turn)
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("headings").alias("headings"),
            (
                F.max(slot_offset + col("most")) - F.min(slot_offset + col("least"))
            ).alias("sweep_degrees"),
            F.sum("gain").alias("net_degrees"),
        )
        .filter(col("sweep_degrees") >= min_sweep)
    )


def flight_phases(messages: DataFrame, max_level_rate: int = 300) -> DataFrame:
    """Segment flights into climb, level and descent phases by vertical rate (feet per minute)."""
    rate = col("rate")
    climb_or_descent = when(rate > max_level_rate, "climb").when(
        rate < -max_level_rate, "descent"
    )
    readings = (
        filter_identified_messages(messages)
        .filter(col("vertical_rate").isNotNull())
        .groupBy("aircraft", "parsed_time")
        .agg(F.max("vertical_rate").alias("rate"))
        .withColumn("phase", climb_or_descent.otherwise("level"))
    )
    return find_state_runs(
        readings, "phase", readings=row_count(), rate=(F.sum, rate)
    ).select(
        "aircraft",
        col("run_start").alias("phase_start"),
        col("run_end").alias("phase_end"),
        "phase",
        "readings",
        (rate / col("readings")).alias("mean_rate"),
    )


def _heading_change(previous: Column, current: Column) -> Column:
    """Return the heading change in [-180, 180), positive clockwise, or 0 if `previous` is null."""
    change = coalesce(current - previous, lit(0.0))
    return change - 360 * floor((change + 180) / 360)
