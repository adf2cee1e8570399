"""Append-only streams: recordings, alerts and the deduplicated feed."""

from collections.abc import Callable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    current_timestamp,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from skyledger.functions import fields
from skyledger.functions.geo import Receiver
from skyledger.operators import parsing, views
from skyledger.operators.enrichment import with_tail_number
from skyledger.operators.sessions import filter_identified_messages
from skyledger.schemas import SQUITTERS, build_schema
from skyledger.scratch import cached
from skyledger.sources.merge import insert_if_absent
from skyledger.sources.table import BatchId, Table
from skyledger.sources.warehouse import (
    Warehouse,
    partition_by_arrival_day,
    partition_by_day,
)
from skyledger.streaming.runner import StreamingJob, StreamOptions, aggregation_job

# Loads the current watch list or flight log. Called per micro-batch, so edits apply immediately.
ListLoader = Callable[[], DataFrame]

RECORDING = StructType([SQUITTERS[name] for name in views.RECORDED_COLUMNS])

FLIGHT_RECORDING = build_schema(
    build_schema(log_id=LongType(), line_id=LongType(), pilot_name=StringType()),
    RECORDING,
)

ALERTS = build_schema(
    aircraft=StringType(),
    date_seen=DateType(),
    alert_kind=StringType(),
    trigger_time=TimestampNTZType(),
)
ALERT_KEY = ["aircraft", "date_seen", "alert_kind"]

DISTINCT_LINES = build_schema(
    line_text=StringType(), line_id=LongType(), arrival=TimestampNTZType()
)


def tracked_recordings(warehouse: Warehouse) -> Table:
    """Return the table of messages received while their aircraft was active on the watch list."""
    return warehouse.table("tracked_recordings", RECORDING, partition_by_arrival_day())


def flight_recordings(warehouse: Warehouse) -> Table:
    """Return the table of messages per logged flight."""
    return warehouse.table(
        "flight_recordings", FLIGHT_RECORDING, partition_by_arrival_day()
    )


def alerts(warehouse: Warehouse) -> Table:
    """Return the table of raised alerts."""
    return warehouse.table("alerts", ALERTS, partition_by_day("date_seen"))


def distinct_lines(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated feed lines."""
    return warehouse.table(
        "distinct_lines", DISTINCT_LINES, partition_by_day("arrival")
    )


def record_tracked(
    lines: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    receiver: Receiver,
    at: str | None = None,
    plane_tracker: ListLoader | None = None,
) -> StreamingJob:
    """Append the messages of active watch-list aircraft to `tracked_recordings`."""
    table, plane_tracker = (
        tracked_recordings(warehouse),
        plane_tracker or warehouse.plane_tracker,
    )

    def write_batch(messages: DataFrame, batch: BatchId) -> int:
        return table.append(
            views.filter_by_tail_numbers(
                messages, views.get_watched_tails(plane_tracker())
            ),
            batch,
        )

    messages = parsing.ingest(lines, receiver, at).select(*RECORDING.names)
    return StreamingJob(messages, write_batch, options)


def record_flights(
    lines: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    receiver: Receiver,
    at: str | None = None,
    flight_log: ListLoader | None = None,
) -> StreamingJob:
    """Join each message to every matching logged flight and append to `flight_recordings`."""
    table, flight_log = flight_recordings(warehouse), flight_log or warehouse.flight_log

    def write_batch(messages: DataFrame, batch: BatchId) -> int:
        with cached(messages):
            return table.append(
                views.join_logged_flights(messages, flight_log()), batch, gather=True
            )

    messages = parsing.ingest(lines, receiver, at).select("line_id", *RECORDING.names)
    return StreamingJob(messages, write_batch, options)


def get_triggered_alerts(messages: DataFrame, plane_tracker: DataFrame) -> DataFrame:
    """Return the earliest trigger per aircraft, day and kind (watch list or emergency squawk)."""
    kind_by_squawk = create_map(*map(lit, chain(*fields.EMERGENCY_SQUAWKS.items())))
    first_seen = (
        filter_identified_messages(messages)
        .groupBy(
            "aircraft",
            fields.date_seen(),
            kind_by_squawk[col("squawk")].alias("declared"),
        )
        .agg(F.min("parsed_time").alias("trigger_time"))
    )
    watched_tails = views.get_watched_tails(plane_tracker)
    alert_kinds = array_compact(array("declared", when(col("watched"), "watched")))
    return (
        views.with_listed_flag(
            with_tail_number(first_seen, "aircraft"), watched_tails, "watched"
        )
        .withColumn("alert_kind", explode(alert_kinds))
        .groupBy(*ALERT_KEY)
        .agg(F.min("trigger_time").alias("trigger_time"))
    )


def raise_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    plane_tracker: ListLoader | None = None,
) -> StreamingJob:
    """Append each alert from `get_triggered_alerts` to `alerts` once, when it first triggers.

    Alerts are deduplicated against the table itself; a micro-batch reads only its own dates.
    """
    table, plane_tracker = alerts(warehouse), plane_tracker or warehouse.plane_tracker

    def write_batch(batch_df: DataFrame, batch: BatchId) -> int:
        return insert_if_absent(
            table, get_triggered_alerts(batch_df, plane_tracker()), ALERT_KEY, batch
        )

    return StreamingJob(
        messages.select("hex_ident", "parsed_time", "squawk"), write_batch, options
    )


def drop_repeated_lines(
    lines: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingJob:
    """Deduplicate lines, ignoring CRs, and append each first occurrence to `distinct_lines`.

    Duplicates can arrive at any time, so the state holds every line and should use RocksDB. Unlike
    `dropDuplicates`, an aggregation combines duplicates map-side, before the shuffle. A line is new
    if all its occurrences so far are in one micro-batch, which must then be the current one.
    """
    table = distinct_lines(warehouse)
    new_lines = (
        lines.filter(parsing.has_content())
        .withColumn("batch_time", current_timestamp())
        .groupBy(parsing.line_text().alias("line_text"))
        .agg(
            F.min(struct("arrival", "line_id")).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("line_text", "first.*")
    )
    return aggregation_job(
        new_lines, table, partial(table.append, gather=True), options
    )
