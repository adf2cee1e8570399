"""Detect takeoffs and landings, match them to airfields and aggregate routes."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    struct,
    when,
)

from skyledger.functions import clock, fields, geo
from skyledger.operators import grid, ranking
from skyledger.operators.components import with_connected_component
from skyledger.operators.sessions import SESSION_GAP, filter_identified_messages
from skyledger.operators.timeline import filter_by_neighbours
from skyledger.scratch import materialize

# Maximum time difference between a movement and the position report used to locate it.
POSITION_TIME_TOLERANCE = timedelta(minutes=2)
AIRFIELD_RADIUS_NM = 5.0
MAX_FLIGHT_DURATION = timedelta(hours=3)

MOVEMENT_KEY = ["aircraft", "event_time", "movement"]


def takeoffs_and_landings(messages: DataFrame, airfields: DataFrame) -> DataFrame:
    """Detect on-ground flag transitions where the flag is stable for two readings on each side.

    `airfield_id` is the nearest airfield within five nautical miles, or null if there is none.
    """
    cell_nm = 2 * AIRFIELD_RADIUS_NM
    located_airfields = airfields.filter(fields.has_position())
    airfield_cells = grid.explode_to_cells(
        located_airfields, grid.build_spatial_axes(cell_nm, AIRFIELD_RADIUS_NM)
    ).select(
        "cell",
        "airfield_id",
        col("lat").alias("field_lat"),
        col("lon").alias("field_lon"),
    )
    candidate = when(
        col("distance") <= AIRFIELD_RADIUS_NM, struct("distance", "airfield_id")
    )
    return (
        _detect_movements(messages)
        .withColumn("cell", grid.containing_cell(grid.build_spatial_axes(cell_nm)))
        .join(airfield_cells, "cell", "left")
        .withColumn("distance", geo.distance_nm("lat", "lon", "field_lat", "field_lon"))
        .groupBy(*MOVEMENT_KEY)
        .agg(F.min(candidate)["airfield_id"].alias("airfield_id"))
    )


def airfield_routes(messages: DataFrame, airfields: DataFrame) -> DataFrame:
    """Compute flight count, aircraft count and exact median duration per origin and destination."""
    event = struct("event_time", "movement", "airfield_id")
    is_flight_end = (
        (col("before.movement") == "takeoff")
        & (col("movement") == "landing")
        & clock.within("before.event_time", "event_time", MAX_FLIGHT_DURATION)
    )
    movements = takeoffs_and_landings(messages, airfields).withColumn("event", event)
    landings = filter_by_neighbours(
        movements,
        "aircraft",
        "event_time",
        is_flight_end,
        back=MAX_FLIGHT_DURATION,
        before=("event", -1),
    )
    route_keys = ["origin_id", "destination_id"]
    flights = landings.select(
        "aircraft",
        col("before.airfield_id").alias("origin_id"),
        col("airfield_id").alias("destination_id"),
        clock.micros_between("before.event_time", "event_time").alias("duration"),
    ).dropna(subset=route_keys)
    totals = flights.groupBy(*route_keys).agg(
        count("*").alias("flights"), count_distinct("aircraft").alias("aircraft_count")
    )
    duration_counts = ranking.value_counts(flights, route_keys, "duration")
    medians = ranking.compute_exact_medians(duration_counts, route_keys, "duration")
    median = clock.micros_to(
        (col("lower_median") + col("upper_median")) / 2, clock.MINUTE
    )
    return totals.join(
        medians.select(*route_keys, median.alias("median_minutes")), route_keys
    )


def ground_sites(
    messages: DataFrame, cells_per_degree: int = 128, min_reports: int = 5
) -> DataFrame:
    """Find airfields, listed or not, by clustering adjacent cells dense with on-ground reports."""
    cell_cols = ["cell_y", "cell_x"]
    visits = (
        filter_identified_messages(messages)
        .filter(fields.has_position() & (col("is_on_ground") != 0))
        .select("aircraft", "parsed_time", "lat", "lon")
        .distinct()
        .groupBy(
            floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
            floor(col("lon") * cells_per_degree).cast("int").alias("cell_x"),
            "aircraft",
        )
        .agg(
            count("*").alias("reports"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
        .withColumn("cell", struct(*cell_cols))
    )
    visits = materialize(visits)
    dense_cells = visits.groupBy("cell").agg(F.sum("reports").alias("reports"))
    dense_cells = dense_cells.filter(col("reports") >= min_reports).select("cell")

    forward_neighbours = (
        struct(
            *(
                (col("cell")[axis] + offset).alias(axis)
                for axis, offset in zip(cell_cols, offsets)
            )
        )
        for offsets in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = dense_cells.select(
        col("cell").alias("a"), explode(array(*forward_neighbours)).alias("b")
    ).join(dense_cells.toDF("b"), "b", "left_semi")

    report_count = F.sum("reports")
    return (
        visits.join(with_connected_component(dense_cells, "cell", edges), "cell")
        .groupBy("component")
        .agg(
            F.min("cell").alias("corner"),
            count_distinct("cell").alias("cells"),
            report_count.alias("reports"),
            count_distinct("aircraft").alias("aircraft_count"),
            (F.sum("lat") / report_count).alias("lat"),
            (F.sum("lon") / report_count).alias("lon"),
        )
        .select("corner.*", "cells", "reports", "aircraft_count", "lat", "lon")
    )


def _detect_movements(messages: DataFrame) -> DataFrame:
    """Detect movements and add the position nearest in time, or nulls if none is in tolerance."""
    readings = [col(name) for name in ("first", "second", "reading", "fourth")]
    first, second, third, fourth = (reading["value"] for reading in readings)
    is_movement = (first == second) & (second != third) & (third == fourth)
    for earlier, later in pairwise(readings):
        is_movement &= clock.within(earlier.parsed_time, later.parsed_time, SESSION_GAP)

    def key_by_time_diff(fix_col: str) -> Column:
        time_diff = F.abs(col(fix_col).parsed_time - col("parsed_time"))
        return when(
            time_diff <= lit(POSITION_TIME_TOLERANCE),
            struct(time_diff, col(fix_col).alias("fix")),
        )

    movements = filter_by_neighbours(
        _aggregate_by_timestamp(messages),
        "aircraft",
        "parsed_time",
        is_movement,
        back=2 * SESSION_GAP,
        ahead=SESSION_GAP,
        first=("reading", -2),
        second=("reading", -1),
        fourth=("reading", 1),
        fix_before=("fix", 0),
        fix_after=("fix", 1),
    )
    nearest_fix = least(key_by_time_diff("fix_before"), key_by_time_diff("fix_after"))[
        "fix"
    ]
    return movements.select(
        "aircraft",
        col("parsed_time").alias("event_time"),
        when(third, "landing").otherwise("takeoff").alias("movement"),
        nearest_fix.lat.alias("lat"),
        nearest_fix.lon.alias("lon"),
    )


def _aggregate_by_timestamp(messages: DataFrame) -> DataFrame:
    """Return the on-ground `reading` and `fix` per aircraft and timestamp that has at least one."""
    on_ground = F.max(col("is_on_ground") != 0)
    return (
        filter_identified_messages(messages)
        .filter(col("is_on_ground").isNotNull() | fields.has_position())
        .groupBy("aircraft", "parsed_time")
        .agg(
            fields.timestamped_value(on_ground).alias("reading"),
            F.min(fields.timestamped_position()).alias("fix"),
        )
    )
