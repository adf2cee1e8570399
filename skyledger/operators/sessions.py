"""Sessionize each aircraft's messages by inactivity gap.

Time is bucketed into slots as long as the session gap, so all of an aircraft's rows in one slot
belong to the same session. Rows are pre-aggregated per slot before the shuffle, and only the
slots are sorted. An aircraft has at most 96 slots per day regardless of message volume, so hot
keys do not skew the sort.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, upper, when

from skyledger.functions import clock, fields
from skyledger.functions.common import ColumnOrName
from skyledger.operators.timeline import preceding_rows_window

SESSION_GAP = timedelta(minutes=15)
SESSION_KEY = ["aircraft", "session_start"]

# An aggregate function that can also merge its own partial results, such as min, max or sum.
Combiner = Callable[[ColumnOrName], Column]
# A combiner and the column it aggregates.
Measure = tuple[Combiner, ColumnOrName]


def row_count() -> Measure:
    """Return a measure that counts rows."""
    return F.sum, lit(1)


def filter_identified_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with an address and arrival time; add the uppercased address as `aircraft`."""
    is_identified = (col("hex_ident") != "") & col("parsed_time").isNotNull()
    return messages.filter(is_identified).withColumn("aircraft", upper("hex_ident"))


def get_position_fixes(rows: DataFrame) -> DataFrame:
    """Deduplicate valid positions per aircraft and timestamp, keeping the lowest (`lat`, `lon`)."""
    return (
        rows.filter(fields.has_position())
        .groupBy("aircraft", "parsed_time")
        .agg(F.min(struct("lat", "lon")).alias("fix"))
        .select("aircraft", "parsed_time", "fix.*")
    )


def session_slot(gap: timedelta = SESSION_GAP) -> Column:
    """Return a row's slot index, used as a join key to `aggregate_session_slots`."""
    return clock.time_bucket_index("parsed_time", gap)


def aggregate_session_slots(
    rows: DataFrame, gap: timedelta = SESSION_GAP, **measures: Measure
) -> DataFrame:
    """Aggregate the measures per aircraft and `slot`, and assign each slot its session start."""
    intervals = rows.groupBy("aircraft", session_slot(gap).alias("slot")).agg(
        F.min("parsed_time").alias("session_start"),
        F.max("parsed_time").alias("session_end"),
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()),
    )
    return _assign_session_start(intervals, gap)


def sessionize(
    rows: DataFrame, gap: timedelta = SESSION_GAP, **measures: Measure
) -> DataFrame:
    """Return one row per session with `session_start`, `session_end` and the measures.

    Expects rows from `filter_identified_messages`. A session ends when the next row is more than
    `gap` later.
    """
    combiners = {name: agg_fn for name, (agg_fn, _) in measures.items()}
    return _aggregate_sessions(
        aggregate_session_slots(rows, gap, **measures), combiners
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP, **combiners: Combiner
) -> DataFrame:
    """Merge sessions from separate batches that overlap or are within `gap` of each other."""
    return _aggregate_sessions(_assign_session_start(partial_sessions, gap), combiners)


def with_session_start(subset: DataFrame, rows: DataFrame) -> DataFrame:
    """Add `session_start` to `subset`, using the sessions computed from `rows`."""
    session_starts = aggregate_session_slots(rows).select(
        "aircraft", "slot", "session_start"
    )
    return subset.withColumn("slot", session_slot()).join(
        session_starts, ["aircraft", "slot"]
    )


def _assign_session_start(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Replace each interval's start with the start of the session it belongs to."""
    window = Window.partitionBy("aircraft").orderBy("session_start")
    max_previous_end = F.max("session_end").over(preceding_rows_window(window))
    new_session_start = when(
        ~clock.within(max_previous_end, "session_start", gap), col("session_start")
    )
    return (
        intervals.withColumn("_opening", new_session_start)
        .withColumn("session_start", F.max("_opening").over(window))
        .drop("_opening")
    )


def _aggregate_sessions(
    intervals: DataFrame, combiners: Mapping[str, Combiner]
) -> DataFrame:
    return intervals.groupBy(*SESSION_KEY).agg(
        F.max("session_end").alias("session_end"),
        *(agg_fn(name).alias(name) for name, agg_fn in combiners.items()),
    )
