"""Match the watchlist against received messages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from skyledger.functions import clock, fields
from skyledger.operators import views
from skyledger.operators.enrichment import with_tail_number
from skyledger.operators.timeline import with_running_max


def status(plane_tracker: DataFrame, messages: DataFrame) -> DataFrame:
    """Return counts, last-seen time and position per entry, including inactive and unseen ones."""
    daily_stats = (
        messages.filter(col("parsed_time").isNotNull())
        .groupBy("hex_ident", fields.date_seen())
        .agg(
            count("*").alias("messages"),
            F.max("parsed_time").alias("last_seen"),
            F.max(fields.timestamped_position()).alias("position"),
        )
    )
    tail_stats = (
        with_tail_number(daily_stats, name="n_num_tracked")
        .groupBy("n_num_tracked")
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("date_seen").alias("days_seen"),
            *(F.max(name).alias(name) for name in ("last_seen", "position")),
        )
    )
    return (
        plane_tracker.join(tail_stats, "n_num_tracked", "left")
        .fillna({"messages": 0, "days_seen": 0})
        .select(
            "n_num_tracked",
            "active",
            "messages",
            "days_seen",
            "last_seen",
            col("position.parsed_time").alias("position_time"),
            "position.lat",
            "position.lon",
        )
    )


def watched_on_arrival(
    messages: DataFrame, plane_tracker: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the enriched messages whose aircraft was active on the watchlist when they arrived.

    `plane_tracker` is the initial snapshot, before any `changes`. `change_id` identifies the change
    in effect, or is null if the snapshot applies. The as-of join unions arrivals and changes into
    one timeline, so each tail number and timestamp is resolved once, regardless of the number of
    messages or changes.
    """
    join_keys = ["n_num", "parsed_time"]
    timestamp = col("parsed_time")
    change_events = changes.select(
        col("n_num_tracked").alias("n_num"),
        col("changed_at").alias("parsed_time"),
        "change_id",
        (col("active") & ~col("removed")).alias("watched"),
    )
    initial_snapshot = views.get_watched_tails(plane_tracker).withColumns(
        {"parsed_time": clock.timestamp_literal(datetime.min), "watched": lit(True)}
    )
    history = change_events.dropna(subset="n_num").unionByName(
        initial_snapshot, allowMissingColumns=True
    )

    candidates = views.filter_by_tail_numbers(
        messages.filter(timestamp.isNotNull()), history.filter("watched")
    )
    arrivals = (
        candidates.select(*join_keys).distinct().withColumn("is_arrival", lit(True))
    )
    watch_state = when(
        col("is_arrival").isNull(), struct(timestamp, "change_id", "watched")
    )
    events = arrivals.unionByName(history, allowMissingColumns=True)
    watched_arrivals = (
        with_running_max(
            events, ["n_num"], ["parsed_time"], inclusive=True, decision=watch_state
        )
        .filter(col("is_arrival") & col("decision.watched"))
        .select(*join_keys, "decision.change_id")
    )
    output_columns = ("hex_ident", *join_keys, "altitude", "lat", "lon", "change_id")
    return candidates.join(watched_arrivals, join_keys).select(*output_columns)
