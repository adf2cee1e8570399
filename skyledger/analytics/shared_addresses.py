"""Separate the tracks of aircraft that transmit the same address at the same time."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64
from pyspark.sql.types import BooleanType, DoubleType, LongType

from skyledger.analytics.tracker import follow_tracks
from skyledger.functions import fields
from skyledger.operators.components import with_connected_component
from skyledger.operators.intervals import find_overlapping_intervals
from skyledger.operators.pieces import (
    MAX_CHUNK_POINTS,
    split_into_chunks,
    scan,
    explode_chunks,
)
from skyledger.operators.sessions import SESSION_KEY, filter_identified_messages
from skyledger.schemas import build_schema
from skyledger.scratch import materialize

# Tracks with fewer fixes are treated as decoding errors rather than a second aircraft.
MIN_TRACK_POINTS = 5

# The anchor identifies a track within a chunk. It is the track's first fix or, if `inherited`,
# the fix carried over from an earlier chunk.
ANCHOR_SCHEMA = build_schema(
    anchor=build_schema(micros=LongType(), lat=DoubleType(), lon=DoubleType()),
    inherited=BooleanType(),
)


def split_tracks(
    messages: DataFrame, piece_points: int = MAX_CHUNK_POINTS
) -> DataFrame:
    """Assign each distinct position of an address to a physically feasible track.

    Among the open tracks that can reach its position and altitude, a fix extends the one with the
    closest predicted position. If there is none, it starts a new track.
    `track_kind` is 'stray' for tracks with fewer than `MIN_TRACK_POINTS` fixes, 'shared' if another
    non-stray track of the same address overlaps in time, and 'sole' otherwise.
    """
    labelled = _assign_tracks(filter_identified_messages(messages), piece_points)
    tracks = labelled.groupBy("aircraft", "component").agg(
        xxhash64("aircraft", F.min(struct("parsed_time", "lat", "lon"))).alias(
            "track_id"
        ),
        F.min("parsed_time").alias("start_time"),
        F.max("parsed_time").alias("end_time"),
        count("*").alias("track_points"),
    )
    is_stray = col("track_points") < MIN_TRACK_POINTS
    shared_tracks = find_overlapping_intervals(
        tracks.filter(~is_stray), "aircraft"
    ).select("component", lit("shared").alias("track_kind"))
    track_kind = coalesce("track_kind", when(is_stray, "stray").otherwise("sole"))
    track_metadata = tracks.join(shared_tracks, "component", "left")
    return labelled.join(track_metadata, ["aircraft", "component"]).select(
        "aircraft",
        "parsed_time",
        "lat",
        "lon",
        "track_id",
        col("start_time").alias("track_start"),
        "track_points",
        track_kind.alias("track_kind"),
    )


def _assign_tracks(messages: DataFrame, piece_points: int) -> DataFrame:
    """Return the distinct positions with a `component` column that identifies their track."""
    columns = ["aircraft", "parsed_time", "lat", "lon"]
    altitude = coalesce(F.min("altitude"), lit(math.inf)).alias("altitude")
    positions = messages.filter(fields.has_position()).groupBy(*columns).agg(altitude)
    chunks = split_into_chunks(messages, fields.has_position(), positions, piece_points)
    anchored = materialize(
        explode_chunks(scan(chunks, follow_tracks, ANCHOR_SCHEMA), "points", "results")
    )
    fixes = anchored.select(
        *columns,
        "inherited",
        struct(*SESSION_KEY, "micros", "lat", "lon").alias("a"),
        struct(*SESSION_KEY, "anchor.*").alias("b"),
    )
    # Link tracks across chunks: a fix inherited as an anchor forms an edge to its own anchor.
    inherited_anchors = fixes.filter("inherited").select(col("b").alias("a")).distinct()
    edges = fixes.join(inherited_anchors, "a", "left_semi")
    return with_connected_component(fixes, "b", edges).select(*columns, "component")
