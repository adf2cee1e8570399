"""Learn airways and arrival and departure corridors by clustering track shapes."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    hypot,
    lit,
    percentile_approx,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.functions import clock, fields, geo
from skyledger.functions.geo import Receiver
from skyledger.operators import grid
from skyledger.operators.components import with_connected_component
from skyledger.operators.neighbours import (
    find_max_weight_neighbours,
    sum_neighbour_weights,
)
from skyledger.operators.sessions import (
    SESSION_KEY,
    filter_identified_messages,
    session_slot,
    aggregate_session_slots,
    sessionize,
)
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.scratch import materialize

WAYPOINTS = 6
COORDINATES = [f"{axis}{waypoint}" for waypoint in range(WAYPOINTS) for axis in "xyz"]

# Altitude scale for comparing shapes: this many feet are equivalent to one nautical mile.
FEET_PER_UNIT = 1000

# Minimum start-to-end distance of a track. Excludes tracks such as circuits and patrols.
MIN_LENGTH_NM = 10.0

# Shapes within this RMS waypoint distance may belong to the same corridor.
SAME_CORRIDOR_NM = 16.0

# Grid cell size for the neighbour search. Larger cells replicate each shape fewer times.
CELL_SIZE_IN_RADII = 4

# Minimum altitude gain or loss to classify a corridor as a departure or an arrival.
CLIMB_FEET = 5000


def compute_track_shapes(messages: DataFrame, receiver: Receiver) -> DataFrame:
    """Summarize each session's airborne track as its median position in six equal time segments.

    Medians are robust to bad positions and avoid sorting a track or collecting it in one task.
    An empty segment is filled with the midpoint of the nearest non-empty segments.
    """
    identified = filter_identified_messages(messages)
    is_airborne = (
        receiver.could_hear("lat", "lon")
        & col("altitude").isNotNull()
        & ~fields.flag_is_on("is_on_ground")
    )
    airborne_at = when(is_airborne, col("parsed_time"))
    window = Window.partitionBy(*SESSION_KEY)
    slots = aggregate_session_slots(
        identified, first=(F.min, airborne_at), last=(F.max, airborne_at)
    ).withColumns(
        {"first": F.min("first").over(window), "last": F.max("last").over(window)}
    )
    position = (*receiver.to_plane("lat", "lon"), col("altitude") / FEET_PER_UNIT)
    duration = clock.micros_between("first", "last") + 1
    progress = clock.micros_between("first", "parsed_time") / duration
    segments = (
        identified.filter(is_airborne)
        .withColumns({"slot": session_slot(), **dict(zip("xyz", position))})
        .join(slots, ["aircraft", "slot"])
        .groupBy(*SESSION_KEY, floor(progress * WAYPOINTS).alias("waypoint"))
        .agg(*(percentile_approx(axis, 0.5, 1000).alias(axis) for axis in "xyz"))
    )

    waypoint = col("waypoint")
    waypoint_struct = struct("waypoint", *"xyz")
    coordinates = []
    for index in range(WAYPOINTS):
        before = F.max(when(waypoint <= index, waypoint_struct))
        after = F.min(when(waypoint >= index, waypoint_struct))
        for axis in "xyz":
            coordinates.append(
                ((before[axis] + after[axis]) / 2).alias(f"{axis}{index}")
            )
    displacement = hypot(
        *(col(f"{axis}{WAYPOINTS - 1}") - col(f"{axis}0") for axis in "xy")
    )
    return (
        segments.groupBy(*SESSION_KEY)
        .agg(count("*").alias("stretches"), *coordinates)
        .filter((col("stretches") > WAYPOINTS / 2) & (displacement >= MIN_LENGTH_NM))
        .drop("stretches")
    )


def learn_corridors(
    messages: DataFrame,
    receiver: Receiver,
    radius_nm: float = SAME_CORRIDOR_NM,
    max_offset_nm: float = 15.0,
    min_flights: int = 3,
) -> DataFrame:
    """Return one row per session, with the centre line and width of its assigned corridor.

    Each density peak of the track shapes defines a corridor, whose `centre_line` is the median
    shape as a GeoJSON geometry. A flight is assigned to it if its mean distance from that line,
    `offset_nm`, is at most `max_offset_nm`. `width_nm` covers 90% of the assigned flights.
    Unassigned flights are reclustered until no new corridors are found, so the number of corridors
    is not fixed in advance. `status` is 'in_corridor', 'rare_route' for a flight that remains
    unassigned, or 'no_route' for a session with too few positions or too little displacement.
    """
    unassigned = materialize(compute_track_shapes(messages, receiver))
    assignments = []
    while not assignments or not assignments[-1].isEmpty():
        assignments.append(
            _filter_corridor_members(
                _with_density_peak(unassigned, radius_nm), max_offset_nm, min_flights
            )
        )
        unassigned = materialize(
            unassigned.join(assignments[-1], SESSION_KEY, "left_anti")
        )

    members = reduce(lambda acc, df: acc.union(df), assignments).select(
        *SESSION_KEY,
        lit("in_corridor").alias("status"),
        "corridor_id",
        _classify_corridor().alias("corridor_kind"),
        _centre_line_geojson(receiver).alias("centre_line"),
        "width_nm",
        "flights",
        "offset_nm",
    )
    rare_routes = unassigned.select(*SESSION_KEY, lit("rare_route").alias("status"))
    routes = members.unionByName(rare_routes, allowMissingColumns=True)
    sessions = sessionize(filter_identified_messages(messages)).select(*SESSION_KEY)
    return sessions.join(routes, SESSION_KEY, "left").fillna({"status": "no_route"})


def _filter_corridor_members(
    clustered: DataFrame, max_offset_nm: float, min_flights: int
) -> DataFrame:
    """Keep flights near their component's `centre`, if there are at least `min_flights` of them."""
    medians = (percentile_approx(name, 0.5).alias(name) for name in COORDINATES)
    centres = clustered.groupBy("component").agg(struct(*medians).alias("centre"))
    offsets = clustered.join(prepare_for_skew_join(centres), "component").select(
        *SESSION_KEY, "component", "centre", _centre_line_offset().alias("offset_nm")
    )
    inliers = materialize(offsets).filter(col("offset_nm") <= max_offset_nm)
    corridors = inliers.groupBy("component").agg(
        xxhash64(F.min(struct("session_start", "aircraft"))).alias("corridor_id"),
        count("*").alias("flights"),
        (2 * percentile_approx("offset_nm", 0.9)).alias("width_nm"),
    )
    valid_corridors = prepare_for_skew_join(
        corridors.filter(col("flights") >= min_flights)
    )
    return materialize(inliers.join(valid_corridors, "component"))


def _with_density_peak(shapes: DataFrame, radius_nm: float) -> DataFrame:
    """Add a `component` label for each shape's density peak, using quick shift on a grid.

    Based on Vedaldi and Soatto, "Quick shift and kernel methods for mode seeking" (2008). Shapes
    are pooled by the cells of their first, middle and last waypoints. A pool's density is the
    flight count of all pools within the radius, and each pool links to the densest of those.
    """
    last_index = WAYPOINTS - 1
    key_cols = (
        f"{axis}{index}" for index in (0, WAYPOINTS // 2, last_index) for axis in "xyz"
    )
    pool_id = grid.containing_cell(
        [grid.GridAxis(col(name), radius_nm / 2, 0.0) for name in key_cols]
    )
    shapes = shapes.withColumn("pool", pool_id)
    centroid = array(*(F.round(avg(name), 6) for name in COORDINATES))
    pools = shapes.groupBy("pool").agg(centroid, count("*"))
    pools = materialize(pools.toDF("id", "place", "weight"))

    # Convert the RMS radius to a Euclidean distance over all waypoints.
    max_distance = radius_nm * WAYPOINTS**0.5
    axes = [
        grid.GridAxis(projection, CELL_SIZE_IN_RADII * max_distance, max_distance)
        for projection in _project_shape("place")
    ]
    densities = sum_neighbour_weights(pools, axes, max_distance).toDF("id", "weight")
    pools_with_density = materialize(pools.drop("weight").join(densities, "id"))
    densest_neighbours = find_max_weight_neighbours(
        pools_with_density, axes, max_distance
    )
    return with_connected_component(
        shapes, "pool", _compress_paths(densest_neighbours.toDF("a", "b"))
    )


def _compress_paths(edges: DataFrame, iterations: int = 3) -> DataFrame:
    """Shorten paths by pointer jumping, so the same components are found in fewer iterations."""
    for _ in range(iterations):
        edges = materialize(edges)
        edges = edges.toDF("a", "via").join(edges.toDF("via", "b"), "via").drop("via")
    return edges


def _project_shape(shape_col: str) -> Iterator[Column]:
    """Project an array of `COORDINATES` onto its overall position and direction, east and north.

    These projections capture most of the difference between two shapes. Each is onto a unit
    vector, so the projected distance never exceeds the true distance.
    """
    constant = [1.0] * WAYPOINTS
    slope = [n - (WAYPOINTS - 1) / 2 for n in range(WAYPOINTS)]
    for axis, weights in product("xy", (constant, slope)):
        values = (
            col(shape_col)[COORDINATES.index(f"{axis}{n}")] for n in range(WAYPOINTS)
        )
        yield sum(
            value * weight for value, weight in zip(values, weights)
        ) / math.hypot(*weights)


def _waypoint_array(prefix: str = "") -> Column:
    return array(
        *(
            struct(*(col(f"{prefix}{axis}{index}").alias(axis) for axis in "xy"))
            for index in range(WAYPOINTS)
        )
    )


def _centre_line_offset() -> Column:
    """Return the mean distance of a track's waypoints from its cluster's centre line."""
    centre_line = _waypoint_array("centre.")
    starts = F.slice(centre_line, 1, WAYPOINTS - 1)
    ends = F.slice(centre_line, 2, WAYPOINTS - 1)

    def add_distance(total: Column, point: Column) -> Column:
        distances = zip_with(
            starts, ends, lambda a, b: geo.distance_to_segment(point, a, b)
        )
        return total + array_min(distances)

    return aggregate(_waypoint_array(), lit(0.0), add_distance) / WAYPOINTS


def _classify_corridor() -> Column:
    altitude_gain = (col(f"centre.z{WAYPOINTS - 1}") - col("centre.z0")) * FEET_PER_UNIT
    kind = when(altitude_gain >= CLIMB_FEET, "departure").when(
        altitude_gain <= -CLIMB_FEET, "arrival"
    )
    return kind.otherwise("airway")


def _centre_line_geojson(receiver: Receiver) -> Column:
    def to_lon_lat(point: Column) -> Column:
        lat, lon = receiver.from_plane(point.x, point.y)
        return array(F.round(lon, 4), F.round(lat, 4))

    coordinates = transform(_waypoint_array("centre."), to_lon_lat).alias("coordinates")
    return to_json(struct(lit("LineString").alias("type"), coordinates))
