"""Stateful filters for position outlier detection and altitude smoothing."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType

from skyledger.functions import fields
from skyledger.functions.geo import EARTH_RADIUS_NM, POSITION_ERROR_NM, TOP_SPEED_KNOTS
from skyledger.operators.pieces import (
    MAX_CHUNK_POINTS,
    State,
    split_into_chunks,
    scan,
    explode_chunks,
)
from skyledger.operators.sessions import get_position_fixes, filter_identified_messages
from skyledger.schemas import build_schema

TOP_SPEED_NM_PER_MICRO = TOP_SPEED_KNOTS / 3.6e9

# After this many consecutive dropped fixes, assume the last kept fix was the outlier.
MAX_DROPS = 3

# The altitude filter's noise model, in feet and seconds.
REPORT_VARIANCE = 625.0
INITIAL_RATE_VARIANCE = 2500.0
ACCELERATION_DENSITY = 4.0
SPIKE_DEVIATIONS = 10.0


def flag_outliers(messages: DataFrame, chunk_size: int = MAX_CHUNK_POINTS) -> DataFrame:
    """Flag each position fix as `kept` if it is reachable from its session's last kept fix."""
    identified = filter_identified_messages(messages)
    chunks = split_into_chunks(
        identified, fields.has_position(), get_position_fixes(identified), chunk_size
    )
    flagged = explode_chunks(
        scan(chunks, _flag_unreachable_fixes, build_schema(kept=BooleanType())),
        "points",
        "results",
    )
    return flagged.select(
        "aircraft", "parsed_time", "session_start", "lat", "lon", "kept"
    )


def smooth_altitudes(
    messages: DataFrame, chunk_size: int = MAX_CHUNK_POINTS
) -> DataFrame:
    """Estimate altitude and climb rate at each reading with a Kalman filter that ignores spikes."""
    altitude_messages = filter_identified_messages(messages).filter(
        col("altitude").isNotNull()
    )
    readings = altitude_messages.groupBy("aircraft", "parsed_time").agg(
        F.min("altitude").alias("reported")
    )
    chunks = split_into_chunks(altitude_messages, lit(True), readings, chunk_size)
    result_schema = build_schema(
        smoothed=DoubleType(), rate=DoubleType(), spike=BooleanType()
    )
    climb_rate = F.round(col("rate") * 60).try_cast("long").alias("climb_rate")
    return explode_chunks(
        scan(chunks, _kalman_filter_altitudes, result_schema), "points", "results"
    ).select("aircraft", "parsed_time", "reported", "smoothed", climb_rate, "spike")


def _flag_unreachable_fixes(
    points: Iterable[tuple], state: State
) -> tuple[list[tuple], State]:
    """Return a `kept` flag for each fix, and the updated state.

    The state holds the last kept fix and the number of fixes dropped since.
    """
    last_micros, last_phi, last_lam, drop_count = state or (0.0, 0.0, 0.0, MAX_DROPS)
    flags = []
    for micros, lat, lon in points:
        phi, lam = math.radians(lat), math.radians(lon)
        haversine = (
            math.sin((phi - last_phi) / 2) ** 2
            + math.cos(phi) * math.cos(last_phi) * math.sin((lam - last_lam) / 2) ** 2
        )
        distance = 2 * EARTH_RADIUS_NM * math.asin(math.sqrt(min(haversine, 1.0)))
        max_distance = POSITION_ERROR_NM + TOP_SPEED_NM_PER_MICRO * (
            micros - last_micros
        )
        if distance <= max_distance or drop_count == MAX_DROPS:
            last_micros = micros
            last_phi = phi
            last_lam = lam
            drop_count = 0
        else:
            drop_count += 1
        flags.append((drop_count == 0,))
    return flags, (last_micros, last_phi, last_lam, drop_count)


def _kalman_filter_altitudes(
    points: Iterable[tuple], state: State
) -> tuple[list[tuple], State]:
    """Return the estimated altitude, rate and spike flag for each reading, and the updated state.

    The state holds the timestamp, the altitude and its rate, and their variances and covariance.
    """
    estimates = []
    for micros, measurement in points:
        if state is None:
            state = (
                micros,
                measurement,
                0.0,
                REPORT_VARIANCE,
                INITIAL_RATE_VARIANCE,
                0.0,
            )
            estimates.append((measurement, 0.0, False))
            continue
        prev_micros, altitude, rate, altitude_var, rate_var, covariance = state
        dt = (micros - prev_micros) / 1e6
        process_noise = ACCELERATION_DENSITY * dt
        altitude += rate * dt
        altitude_var += dt * (2 * covariance + dt * (rate_var + process_noise / 3))
        covariance += dt * (rate_var + process_noise / 2)
        rate_var += process_noise

        innovation = measurement - altitude
        innovation_var = altitude_var + REPORT_VARIANCE
        is_spike = abs(innovation) > SPIKE_DEVIATIONS * math.sqrt(innovation_var)
        if not is_spike:
            altitude += innovation * altitude_var / innovation_var
            rate += innovation * covariance / innovation_var
            rate_var -= covariance * covariance / innovation_var
            altitude_var *= REPORT_VARIANCE / innovation_var
            covariance *= REPORT_VARIANCE / innovation_var
        state = (micros, altitude, rate, altitude_var, rate_var, covariance)
        estimates.append((altitude, rate, is_spike))
    return estimates, state
