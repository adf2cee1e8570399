"""History tables that grow with the feed, where late data can still update any row.

Spark's session windows and stream-stream joins bound their state with a watermark, which drops
late rows. Instead, each micro-batch here appends only its own updates to the stored table. The
updates are merged on read, and compaction persists the merged result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StringType,
    TimestampNTZType,
)

from skyledger.functions import clock, fields
from skyledger.operators import sessions
from skyledger.schemas import build_schema
from skyledger.scratch import cached
from skyledger.sources.table import BatchId, Table
from skyledger.sources.warehouse import Warehouse, partition_by_day
from skyledger.streaming.runner import StreamingJob, StreamOptions

MAP_UPDATE_SLOT = timedelta(seconds=30)

SIGHTINGS = build_schema(
    aircraft=StringType(),
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
    messages=LongType(),
)

# `position` and `velocity` are each null until the corresponding message arrives.
MAP_UPDATES = build_schema(
    aircraft=StringType(),
    slot_start=TimestampNTZType(),
    position=build_schema(
        parsed_time=TimestampNTZType(), lat=DoubleType(), lon=DoubleType()
    ),
    velocity=build_schema(
        parsed_time=TimestampNTZType(), ground_speed=FloatType(), track=FloatType()
    ),
)


def sightings(warehouse: Warehouse) -> Table:
    """Return the sessions table, partitioned by end date. Negative `messages` marks a retraction."""
    return warehouse.table(
        "sightings", SIGHTINGS, partition_by_day("session_end"), _sum_sighting_deltas
    )


def map_updates(warehouse: Warehouse) -> Table:
    """Return the table of each aircraft's latest position and velocity per 30-second bucket."""
    return warehouse.table(
        "map_updates",
        MAP_UPDATES,
        partition_by_day("slot_start"),
        _get_latest_position_and_velocity,
    )


def get_complete_map_updates(warehouse: Warehouse) -> DataFrame:
    """Return the map updates that have both a position and a velocity."""
    complete_updates = (
        map_updates(warehouse).read().dropna(subset=["position", "velocity"])
    )
    value_cols = (
        "position.lat",
        "position.lon",
        "velocity.ground_speed",
        "velocity.track",
    )
    return complete_updates.select("aircraft", "slot_start", *value_cols)


def maintain_sightings(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingJob:
    """Maintain one row per session in `sightings`. Late messages may extend or merge sessions."""
    table = sightings(warehouse)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> int:
        with cached(
            sessions.sessionize(batch_df, messages=sessions.row_count())
        ) as new_sessions:
            with cached(_read_merge_candidates(table, new_sessions)) as candidates:
                merged = sessions.merge_sessions(
                    candidates.unionByName(new_sessions), messages=F.sum
                )
                retractions = candidates.withColumn("messages", -col("messages"))
                return table.append(
                    _sum_sighting_deltas(merged.union(retractions)), batch, gather=True
                )

    identified = sessions.filter_identified_messages(messages).select(
        "aircraft", "parsed_time"
    )
    return StreamingJob(identified, write_batch, options)


def maintain_map_updates(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingJob:
    """Maintain each aircraft's latest position and velocity per 30 seconds in `map_updates`."""
    table = map_updates(warehouse)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> int:
        return table.append(
            _get_latest_position_and_velocity(batch_df), batch, gather=True
        )

    has_velocity = col("ground_speed").isNotNull() & col("track").isNotNull()
    updates = sessions.filter_identified_messages(
        messages.filter(fields.has_position() | has_velocity)
    ).select(
        "aircraft",
        clock.floor_time("parsed_time", MAP_UPDATE_SLOT).alias("slot_start"),
        fields.timestamped_position().alias("position"),
        when(has_velocity, struct("parsed_time", "ground_speed", "track")).alias(
            "velocity"
        ),
    )
    return StreamingJob(updates, write_batch, options)


def _get_latest_position_and_velocity(updates: DataFrame) -> DataFrame:
    agg_exprs = (F.max(name).alias(name) for name in ("position", "velocity"))
    return updates.groupBy("aircraft", "slot_start").agg(*agg_exprs)


def _sum_sighting_deltas(updates: DataFrame) -> DataFrame:
    by_session = updates.groupBy(*sessions.SESSION_KEY, "session_end")
    return by_session.agg(F.sum("messages").alias("messages")).filter(
        col("messages") != 0
    )


def _read_merge_candidates(table: Table, new_sessions: DataFrame) -> DataFrame:
    """Read stored sessions on dates within the session gap of the same aircraft's new sessions."""

    def explode_days(df: DataFrame, margin: timedelta) -> DataFrame:
        first_day = clock.day_of(col("session_start") - lit(margin))
        last_day = clock.day_of(col("session_end") + lit(margin))
        offsets = sequence(lit(0), datediff(last_day, first_day))
        return df.withColumn(
            "day", explode(transform(offsets, lambda n: first_day + n))
        )

    affected_days = explode_days(new_sessions, sessions.SESSION_GAP)
    min_day = affected_days.agg(F.min("day").cast("string")).first()[0]
    recent = table.read(col(table.partitioning.name) >= lit(min_day).cast("date"))
    candidates = explode_days(recent, timedelta(0)).join(
        affected_days, ["aircraft", "day"], "left_semi"
    )
    return candidates.select(*SIGHTINGS.names).distinct()
