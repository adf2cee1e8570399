"""Simplify tracks with Douglas-Peucker, splitting segments at the fix farthest from the chord."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from skyledger.functions import fields, geo
from skyledger.functions.common import integer_divide
from skyledger.functions.geo import Receiver
from skyledger.operators import pieces
from skyledger.operators.pieces import CHUNK_KEY
from skyledger.operators.sessions import (
    SESSION_KEY,
    get_position_fixes,
    filter_identified_messages,
)
from skyledger.scratch import materialize

# A long segment that has not halved after this many splits is split at its midpoint. This keeps
# the number of passes logarithmic in track length, at the cost of at most one extra fix each time.
MAX_UNBALANCED_SPLITS = 8


def simplify(
    messages: DataFrame,
    receiver: Receiver,
    tolerance_nm: float = 0.1,
    piece_points: int = 10_000,
) -> DataFrame:
    """Return the fixes needed to approximate each sighting's track within `tolerance_nm`.

    Segments of up to `piece_points` fixes are simplified in a single task. Longer ones are first
    split by a distributed version of the algorithm, which finds the farthest fix by aggregation.
    """
    identified = filter_identified_messages(messages)
    chunks = pieces.split_into_chunks(
        identified, fields.has_position(), get_position_fixes(identified), piece_points
    )
    chunks = materialize(chunks)
    lon_scale, lat_scale = receiver.nm_per_degree

    def simplify_batch(points: pa.Array) -> pa.Array:
        flat_points = points.flatten()
        bounds = points.offsets.to_numpy() - points.offsets[0].as_py()
        coords = (
            lon_scale * flat_points.field("lon").to_numpy()
            + 1j * lat_scale * flat_points.field("lat").to_numpy()
        )
        keep_mask = _douglas_peucker(coords, bounds, tolerance_nm)
        offsets = np.searchsorted(np.flatnonzero(keep_mask), bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, flat_points.filter(keep_mask))

    def simplify_segments(segments: DataFrame) -> DataFrame:
        simplified_points = pieces.make_arrow_udf(
            simplify_batch, segments.schema["points"].dataType
        )("points")
        fixes = pieces.explode_chunks(
            segments.withColumn("points", simplified_points), "points"
        )
        return fixes.select("aircraft", "parsed_time", "session_start", "lat", "lon")

    short_track_fixes = simplify_segments(chunks.filter(~col("is_cut")))
    long_track_chunks = chunks.filter("is_cut")
    if long_track_chunks.isEmpty():
        return short_track_fixes
    projected_point = struct(
        (col("piece") * piece_points + col("place")).alias("number"),
        (lon_scale * col("point.lon")).alias("x"),
        (lat_scale * col("point.lat")).alias("y"),
    )
    points = long_track_chunks.select(
        *CHUNK_KEY, posexplode("points").alias("place", "point")
    )
    segments = _split_long_segments(
        points.withColumn("spot", projected_point), tolerance_nm, piece_points
    )
    return short_track_fixes.union(simplify_segments(segments).distinct())


def _split_long_segments(points: DataFrame, tolerance: float, size: int) -> DataFrame:
    """Split sessions until each segment `a` to `b` spans at most `size` or is within tolerance."""
    span = col("b.number") - col("a.number")
    point_index = col("spot.number")
    segments = materialize(
        points.groupBy(*SESSION_KEY)
        .agg(F.min("spot").alias("a"), F.max("spot").alias("b"))
        .withColumns({"goal": span / 2, "misses": lit(0), "is_straight": lit(False)})
    )
    chord_distance = geo.distance_to_segment(col("spot"), col("a"), col("b"))
    midpoint_offset = F.abs(2 * point_index - col("a.number") - col("b.number"))
    is_pending = (span > size) & ~col("is_straight")
    completed = []
    while not segments.filter(is_pending).isEmpty():
        completed.append(segments.filter(~is_pending))
        split_candidates = (
            _join_segment_points(segments.filter(is_pending), points, size)
            .groupBy(*SESSION_KEY, "a", "b", "goal", "misses")
            .agg(
                F.max(
                    struct(chord_distance.alias("distance"), -point_index, "spot")
                ).alias("farthest"),
                F.min(struct(midpoint_offset, "spot")).alias("middle"),
            )
        )
        segments = materialize(
            split_candidates.select(*SESSION_KEY, inline(_split_segment(tolerance)))
        )

    is_endpoint = (point_index == col("a.number")) | (point_index == col("b.number"))
    segments = reduce(lambda acc, df: acc.union(df), completed, segments)
    return (
        _join_segment_points(segments, points, size)
        .filter(is_endpoint | ~col("is_straight"))
        .groupBy(*SESSION_KEY, col("a.number").alias("piece"))
        .agg(sort_array(collect_list("point")).alias("points"))
    )


def _join_segment_points(
    segments: DataFrame, points: DataFrame, size: int
) -> DataFrame:
    start_index = col("a.number")
    end_index = col("b.number")
    chunk_index = explode(
        sequence(integer_divide(start_index, size), integer_divide(end_index, size))
    )
    joined = segments.withColumn("piece", chunk_index).join(points, CHUNK_KEY)
    return joined.filter(col("spot.number").between(start_index, end_index))


def _split_segment(tolerance: float) -> Column:
    """Return an array of two subsegments, or of the segment itself if it is within tolerance."""

    def build_segment(start: Column, end: Column, is_straight: bool = False) -> Column:
        span = end["number"] - start["number"]
        has_halved = span <= ceil("goal")
        return struct(
            start.alias("a"),
            end.alias("b"),
            when(has_halved, span / 2).otherwise(col("goal")).alias("goal"),
            when(has_halved, 0).otherwise(col("misses") + 1).alias("misses"),
            lit(is_straight).alias("is_straight"),
        )

    start = col("a")
    end = col("b")
    farthest = col("farthest")
    split_point = when(col("misses") < MAX_UNBALANCED_SPLITS, farthest.spot).otherwise(
        col("middle.spot")
    )
    subsegments = array(
        build_segment(start, split_point), build_segment(split_point, end)
    )
    return when(farthest.distance > tolerance, subsegments).otherwise(
        array(build_segment(start, end, True))
    )


def _douglas_peucker(
    coords: np.ndarray, bounds: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the complex `coords` to keep, vectorized over tracks split at `bounds`."""
    keep_mask = np.zeros(len(coords), dtype=bool)
    starts, ends = bounds[:-1], bounds[1:] - 1
    keep_mask[starts] = keep_mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        interior_indices = (
            np.arange(len(segment_ids)) + (starts + 1 - offsets)[segment_ids]
        )

        point = coords[interior_indices] - coords[starts][segment_ids]
        chord = (coords[ends] - coords[starts])[segment_ids]
        projection = (point / np.where(chord == 0, 1, chord)).real.clip(0, 1)
        distance = np.abs(point - projection * chord)

        max_distance = np.maximum.reduceat(distance, offsets)
        max_indices = np.flatnonzero(distance == max_distance[segment_ids])
        needs_split = max_distance > tolerance
        split_indices = interior_indices[
            max_indices[np.searchsorted(max_indices, offsets)]
        ][needs_split]
        keep_mask[split_indices] = True
        starts = np.append(starts[needs_split], split_indices)
        ends = np.append(split_indices, ends[needs_split])
    return keep_mask
