"""Maintenance plans for the flight log, watchlist, summary tables and archive."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import archive as archive_jobs
from skyledger.jobs import exports, flight_log, ingest, summaries, watchlist
from skyledger.operators import parsing
from skyledger.plans.inputs import (
    load_archive,
    load_enriched_archive,
    create_scratch_warehouse,
    get_receiver,
)
from skyledger.schemas import ARCHIVE
from skyledger.scratch import new_scratch_path
from skyledger.sources.dataset import load
from skyledger.streaming.replay import in_time_order


def flight_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new flights with the next available IDs and return the stored flight log."""
    warehouse = create_scratch_warehouse(spark)
    flight_log.import_flights(load(spark, data_dir, "flight_log"), warehouse)
    flight_log.add_flights(load(spark, data_dir, "flight_entries"), warehouse)
    return warehouse.flight_log()


def flight_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each flight's latest correction and return the stored flight log."""
    warehouse = create_scratch_warehouse(spark)
    flight_log.import_flights(load(spark, data_dir, "flight_log"), warehouse)
    flight_log.correct_flights(load(spark, data_dir, "flight_entries"), warehouse)
    return warehouse.flight_log("entry_id")


def watchlist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert uploads that satisfy the key constraint and return the stored watchlist."""
    warehouse = create_scratch_warehouse(spark)
    watchlist.import_watchlist(load(spark, data_dir, "plane_tracker"), warehouse)
    watchlist.add_uploads(load(spark, data_dir, "tracker_uploads"), warehouse)
    return warehouse.plane_tracker("upload_id")


def watchlist_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates and deletes in batches and return the stored watchlist."""
    warehouse = create_scratch_warehouse(spark)
    watchlist.import_watchlist(load(spark, data_dir, "plane_tracker"), warehouse)
    for changes in in_time_order(
        load(spark, data_dir, "tracker_changes"), "changed_at"
    ):
        watchlist.apply_changes(changes, warehouse)
    return warehouse.plane_tracker("changed_at")


def callsigns_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the callsign summary from the archive, merge in the captured feed and return it."""
    warehouse = create_scratch_warehouse(spark)
    summaries.refresh_callsigns(
        load_enriched_archive(spark, data_dir), warehouse, load=1
    )
    feed = parsing.ingest(
        load(spark, data_dir, "feed_lines"), get_receiver(spark), "arrival"
    )
    return summaries.refresh_callsigns(feed, warehouse, load=2)


def archive_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the archive."""
    path = new_scratch_path(spark, "distinct-messages")
    table, _ = archive_jobs.deduplicate(load_archive(spark, data_dir), path)
    return table.read()


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archive, expire old messages that are unwatched and unlogged, and return the rest."""
    warehouse = create_scratch_warehouse(spark)
    ingest.backfill(
        load_archive(spark, data_dir), warehouse, get_receiver(spark), "archive"
    )
    reference_dfs = (
        load(spark, data_dir, name) for name in ("flight_log", "plane_tracker")
    )
    archive_jobs.expire(warehouse.messages, *reference_dfs)
    return warehouse.squitters().select(*ARCHIVE.names)


def archive_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as feed text files and return the lines written."""
    return exports.export_feed(
        load_archive(spark, data_dir), new_scratch_path(spark, "feed-export")
    )
