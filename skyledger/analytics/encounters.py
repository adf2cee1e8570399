"""Detect close approaches between airborne aircraft."""

import math
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, IntegerType

from skyledger.functions import clock, fields, geo
from skyledger.functions.common import integer_divide
from skyledger.operators import grid
from skyledger.operators.box_search import Boxes, KDTree, find_min_cost_pair
from skyledger.operators.pieces import MAX_CHUNK_POINTS, make_arrow_udf
from skyledger.operators.sessions import filter_identified_messages
from skyledger.scratch import materialize

# Cell width as a multiple of the separation threshold. Larger cells replicate fewer reports but
# require more comparisons.
CELL_SIZE_IN_SEPARATIONS = 4

# If either aircraft has at most this many reports in a cell, a k-d tree search is no faster than
# comparing all pairs.
SMALL_GROUP_MAX_REPORTS = 32

_DAY_MICROS = clock.DAY // clock.MICROSECOND


class SeparationThreshold(NamedTuple):
    """Time, distance and altitude thresholds. Two reports are close if within all three."""

    time: timedelta = timedelta(seconds=10)
    nm: float = 1.0
    feet: int = 500


def close_approaches(
    messages: DataFrame, threshold: SeparationThreshold = SeparationThreshold()
) -> DataFrame:
    """Return the first and last close-approach time and minimum distance per aircraft pair and day.

    Each report is replicated to the time, space and altitude grid cells within half the threshold,
    so close reports share the cell containing their midpoint. Reports are compared only in cells
    shared by two different aircraft. When both have many reports, a bounding-box search selects
    just the pairs that determine the aggregates, so the result is still exact.
    """
    candidates = materialize(_find_candidate_pairs(messages, threshold))
    is_large_group = least(size("of_a"), size("of_b")) > SMALL_GROUP_MAX_REPORTS
    pairs = (
        candidates.filter(~is_large_group)
        .withColumn("a", explode("of_a"))
        .select("aircraft_a", "aircraft_b", "a", explode("of_b").alias("b"))
    )
    if not (large_groups := candidates.filter(is_large_group)).isEmpty():
        best_pairs = transform(
            _first_last_nearest_indices(threshold),
            lambda indices: struct(col("of_a")[indices[0]], col("of_b")[indices[1]]),
        )
        pairs = pairs.union(
            large_groups.select("aircraft_a", "aircraft_b", inline(best_pairs))
        )

    a, b = col("a"), col("b")
    time = least(a.parsed_time, b.parsed_time)
    return (
        pairs.filter(F.abs(a.parsed_time - b.parsed_time) <= lit(threshold.time))
        .filter(F.abs(a.altitude.cast("long") - b.altitude) <= threshold.feet)
        .withColumn("distance", geo.distance_nm(a.lat, a.lon, b.lat, b.lon))
        .filter(col("distance") <= threshold.nm)
        .groupBy("aircraft_a", "aircraft_b", clock.day_of(time).alias("date_seen"))
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.min("distance").alias("min_distance_nm"),
        )
    )


def find_first_last_nearest_pairs(
    a: pa.StructArray, b: pa.StructArray, threshold: SeparationThreshold
) -> list[tuple]:
    """Return the indices into `a` and `b` of each day's first, last and nearest close pair."""
    midnight = a.field("parsed_time")[0].value // _DAY_MICROS * _DAY_MICROS
    points = _to_coordinate_array(pa.concat_arrays([a, b]), midnight)
    # Rotate onto the principal axes so straight tracks get thin bounding boxes and tight bounds.
    tracks = np.hsplit(points, [len(a)])
    covariance = sum(np.cov(track[2:], bias=True) for track in tracks)
    points[2:] = np.linalg.eigh(covariance)[1].T @ (points[2:] - points[2:, :1])
    extents = np.ptp(points, axis=1).clip(1e-9)
    trees = [
        KDTree(track, np.array([*extents[:2], *[extents[2:].max()] * 3]))
        for track in tracks
    ]
    max_chord = (
        2 * geo.EARTH_RADIUS_NM * math.sin(threshold.nm / geo.EARTH_RADIUS_NM / 2)
    )

    def cost_lower_bound(
        left: Boxes, right: Boxes, day: int, objective: int
    ) -> np.ndarray:
        gaps = left.gaps(right)
        chord = np.sqrt((gaps[2:] ** 2).sum(axis=0))
        earliest = np.minimum(left.low[0], right.low[0]).clip(day * _DAY_MICROS)
        latest = np.minimum(left.high[0], right.high[0]).clip(
            None, (day + 1) * _DAY_MICROS - 1
        )
        is_close = (gaps[0] <= threshold.time / clock.MICROSECOND) & (
            gaps[1] <= threshold.feet
        )
        is_close &= (chord <= max_chord) & (earliest <= latest)
        return np.where(is_close, (earliest, -latest, chord)[objective], np.inf)

    days = np.unique(points[0] // _DAY_MICROS)
    cost_fns = (
        partial(cost_lower_bound, day=day, objective=i)
        for day in days
        for i in range(3)
    )
    return sorted(
        {find_min_cost_pair(*trees, cost_fn) for cost_fn in cost_fns} - {None}
    )


def _find_candidate_pairs(
    messages: DataFrame, threshold: SeparationThreshold
) -> DataFrame:
    """Return the aircraft pairs in each grid cell, with their reports in `of_a` and `of_b`."""
    is_airborne = (
        fields.has_position()
        & col("altitude").isNotNull()
        & ~fields.flag_is_on("is_on_ground")
    )
    report_cols = ["parsed_time", "lat", "lon", "altitude"]
    reports = (
        filter_identified_messages(messages)
        .filter(is_airborne)
        .select("aircraft", *report_cols)
        .distinct()
    )

    seconds = clock.time_bucket_index("parsed_time", clock.MICROSECOND) / 1e6
    extents = [
        (seconds, threshold.time.total_seconds()),
        (col("altitude"), threshold.feet),
    ]
    extents += [
        (coordinate, threshold.nm) for coordinate in geo.cartesian_nm("lat", "lon")
    ]
    axes = [
        grid.GridAxis(value, CELL_SIZE_IN_SEPARATIONS * extent, extent / 2)
        for value, extent in extents
    ]
    row_number = F.row_number().over(
        Window.partitionBy("cell", "aircraft").orderBy(*report_cols)
    )
    cell_reports = (
        grid.explode_to_cells(reports, axes)
        .withColumn("piece", integer_divide(row_number, MAX_CHUNK_POINTS))
        .groupBy("cell", "aircraft", "piece")
        .agg(collect_list(struct(*report_cols)))
        .drop("piece")
    )
    return (
        cell_reports.toDF("cell", "aircraft_a", "of_a")
        .join(cell_reports.toDF("cell", "aircraft_b", "of_b"), "cell")
        .filter(col("aircraft_a") < col("aircraft_b"))
    )


def _to_coordinate_array(reports: pa.StructArray, midnight: int) -> np.ndarray:
    """Return rows of microseconds since `midnight`, altitude (ft) and Earth-centred x/y/z (nm)."""
    time, lat, lon, altitude = (column.to_numpy() for column in reports.flatten())
    phi, lam = np.radians(lat), np.radians(lon)
    unit_vectors = np.array(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )
    return np.vstack(
        [time.view(np.int64) - midnight, altitude, geo.EARTH_RADIUS_NM * unit_vectors]
    )


def _first_last_nearest_indices(threshold: SeparationThreshold) -> Column:
    def search_batch(batch_a: pa.Array, batch_b: pa.Array) -> pa.Array:
        indices = [
            find_first_last_nearest_pairs(a.values, b.values, threshold)
            for a, b in zip(batch_a, batch_b)
        ]
        return pa.array(indices, pa.list_(pa.list_(pa.int32())))

    return make_arrow_udf(search_batch, ArrayType(ArrayType(IntegerType())))(
        "of_a", "of_b"
    )
