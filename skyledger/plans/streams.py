"""Plans that replay a full input table through a streaming job, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.state import LAST_KNOWN_FIELDS
from skyledger.plans.inputs import load_archive, get_receiver, replay_as_stream
from skyledger.sources.dataset import load
from skyledger.streaming import dashboards, history, recording


def stream_tracked_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record live feed messages from aircraft that are active on the watchlist."""
    warehouse = replay_as_stream(
        load(spark, data_dir, "feed_lines"),
        "arrival",
        recording.record_tracked,
        receiver=get_receiver(spark),
        at="arrival",
        plane_tracker=partial(load, spark, data_dir, "plane_tracker"),
    )
    return recording.tracked_recordings(warehouse).read()


def stream_flight_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record live feed messages with their matching logged flights."""
    warehouse = replay_as_stream(
        load(spark, data_dir, "feed_lines"),
        "arrival",
        recording.record_flights,
        receiver=get_receiver(spark),
        at="arrival",
        flight_log=partial(load, spark, data_dir, "flight_log"),
    )
    return recording.flight_recordings(warehouse).read()


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live feed lines that are delivered more than once."""
    lines = load(spark, data_dir, "feed_lines")
    warehouse = replay_as_stream(lines, "arrival", recording.drop_repeated_lines)
    return recording.distinct_lines(warehouse).read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per day when a watchlist aircraft appears or any aircraft squawks an emergency."""
    warehouse = replay_as_stream(
        _load_messages(spark, data_dir, "hex_ident", "squawk"),
        "parsed_time",
        recording.raise_alerts,
        plane_tracker=partial(load, spark, data_dir, "plane_tracker"),
    )
    return recording.alerts(warehouse).read()


def stream_most_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ranking of most-seen tail numbers as messages arrive."""
    messages = _load_messages(spark, data_dir, "hex_ident", "generated_date")
    warehouse = replay_as_stream(messages, "parsed_time", dashboards.maintain_ranking)
    return dashboards.ranking(warehouse).read()


def stream_aircraft_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each aircraft's latest position and other state fields for a live map."""
    messages = _load_messages(
        spark, data_dir, "hex_ident", "lat", "lon", *LAST_KNOWN_FIELDS
    )
    warehouse = replay_as_stream(
        messages, "parsed_time", dashboards.maintain_aircraft_state
    )
    return dashboards.aircraft_state(warehouse).read()


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message rates in sliding windows, using the receiver clock as event time."""
    columns = ("generated_date", "generated_time", "lat", "lon", "altitude")
    messages = _load_messages(spark, data_dir, *columns)
    warehouse = replay_as_stream(
        messages, "parsed_time", dashboards.maintain_traffic_windows
    )
    return dashboards.traffic_windows(warehouse).read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize live messages into an automatic flight log, extending and merging sightings."""
    messages = _load_messages(spark, data_dir, "hex_ident")
    warehouse = replay_as_stream(messages, "parsed_time", history.maintain_sightings)
    return history.sightings(warehouse).read()


def stream_position_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine live position and velocity messages into one map update per 30 seconds."""
    messages = _load_messages(
        spark, data_dir, "hex_ident", "lat", "lon", "ground_speed", "track"
    )
    return history.get_complete_map_updates(
        replay_as_stream(messages, "parsed_time", history.maintain_map_updates)
    )


def _load_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load only `parsed_time` and `columns`, so less data is copied to the job's input folder."""
    return load_archive(spark, data_dir).select("parsed_time", *columns)
