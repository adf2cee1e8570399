"""Plans for monitoring receiver health and traffic volume."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import receiver, sketches, traffic
from skyledger.jobs.summaries import refresh_aircraft_sketches
from skyledger.plans.inputs import load_archive, create_scratch_warehouse, get_receiver
from skyledger.sources.dataset import load


def receiver_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reception range by compass sector and altitude band."""
    return receiver.range_by_sector(load_archive(spark, data_dir), get_receiver(spark))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which no messages arrived from the receiver."""
    return receiver.outages(load_archive(spark, data_dir))


def connection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each receiver connection with its disconnect reason and time to reconnect."""
    return receiver.connections(load(spark, data_dir, "feed_reads"))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly offset between the receiver clock and the ingest clock."""
    return receiver.clock_offsets(load_archive(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the populated fields and their value ranges for each transmission type."""
    return receiver.field_profile(load_archive(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and aircraft per hour, including hours with no traffic."""
    return traffic.hourly_traffic(load_archive(spark, data_dir))


def peak_aircraft_in_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrently visible aircraft and when it occurred."""
    return traffic.peak_aircraft_in_view(load_archive(spark, data_dir))


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest operators per day."""
    return traffic.top_operators(load_archive(spark, data_dir))


def new_and_returning_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new and returning aircraft per day."""
    return traffic.new_and_returning_aircraft(load_archive(spark, data_dir))


def visit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest streak of consecutive days on which each tail number was seen."""
    return traffic.visit_streaks(load_archive(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct aircraft from stored daily sketches."""
    return refresh_aircraft_sketches(
        load_archive(spark, data_dir), create_scratch_warehouse(spark), load=1
    )


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the reception distance."""
    return sketches.range_quantiles(load_archive(spark, data_dir), get_receiver(spark))


def approx_heavy_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter aircraft by message volume, using bounded memory."""
    return sketches.heavy_aircraft(load_archive(spark, data_dir))
