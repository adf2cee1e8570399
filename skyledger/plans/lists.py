"""Plans that cross-reference the flight log, watchlist and fleet list with received messages."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import identity, logbook, watchlist
from skyledger.plans.inputs import load_archive, load_enriched_archive
from skyledger.sources.dataset import load


def logged_flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reception times, altitude, speed and distance for each logged flight."""
    flight_log = load(spark, data_dir, "flight_log")
    return logbook.flight_summaries(flight_log, load_enriched_archive(spark, data_dir))


def pilot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly logbook totals per pilot, counting overlapping entries once."""
    return logbook.pilot_hours(load(spark, data_dir, "flight_log"))


def flight_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log entries that cause missing or duplicate messages in `log_view`, with reasons."""
    return logbook.audit(
        load(spark, data_dir, "flight_log"), load_enriched_archive(spark, data_dir)
    )


def flight_log_tail_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely tail number for each log entry with no matching messages."""
    flight_log = load(spark, data_dir, "flight_log")
    return logbook.proposed_tails(flight_log, load_enriched_archive(spark, data_dir))


def unlogged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings of aircraft that appear in the flight log but have no entry for that time."""
    flight_log = load(spark, data_dir, "flight_log")
    return logbook.unlogged_sightings(
        flight_log, load_enriched_archive(spark, data_dir)
    )


def open_flight_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer an end time for each open flight from when its aircraft's messages stopped."""
    return logbook.proposed_ends(
        load(spark, data_dir, "flight_log"), load_archive(spark, data_dir)
    )


def watchlist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each watchlist entry was seen, and its last seen time and position."""
    plane_tracker = load(spark, data_dir, "plane_tracker")
    return watchlist.status(plane_tracker, load_enriched_archive(spark, data_dir))


def tracked_planes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose aircraft was active on the watchlist as of their arrival time."""
    watchlist_dfs = (
        load(spark, data_dir, name) for name in ("plane_tracker", "tracker_changes")
    )
    return watchlist.watched_on_arrival(
        load_enriched_archive(spark, data_dir), *watchlist_dfs
    )


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of aircraft seen and their observed duration per owner."""
    return identity.fleet_utilization(
        load(spark, data_dir, "fleet"), load_archive(spark, data_dir)
    )


def tail_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-US addresses that decode to a tail number, and the aircraft they collide with."""
    reference_dfs = (
        load(spark, data_dir, name) for name in ("plane_tracker", "flight_log")
    )
    return identity.tail_number_collisions(
        load_archive(spark, data_dir), *reference_dfs
    )


def callsign_tail_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft whose callsign is a tail number other than their own."""
    return identity.callsign_tail_mismatches(load_archive(spark, data_dir))


def callsign_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer fleets by grouping aircraft connected through shared callsigns."""
    return identity.callsign_sharing_groups(load_archive(spark, data_dir))
