"""Plans for cleaning tracks and preparing them for maps."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import filters, shared_addresses, simplification, tracks
from skyledger.jobs import exports
from skyledger.plans.inputs import load_archive, get_receiver
from skyledger.scratch import new_scratch_path


def map_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a heat map of position reports as web map tiles at several zoom levels."""
    return exports.export_density_tiles(
        load_archive(spark, data_dir), new_scratch_path(spark, "tiles")
    )


def map_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sighting's track as a GeoJSON line."""
    return exports.export_tracks(
        load_archive(spark, data_dir), new_scratch_path(spark, "tracks")
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all aircraft tracks to aligned 30-second intervals for traffic replay."""
    return tracks.resample(load_archive(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each sighting's track with a tolerance of 0.1 nautical miles."""
    return simplification.simplify(load_archive(spark, data_dir), get_receiver(spark))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible jumps between an aircraft's consecutive positions."""
    return tracks.position_jumps(load_archive(spark, data_dir))


def track_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each position fix as accepted or rejected by comparing it to the last accepted fix."""
    return filters.flag_outliers(load_archive(spark, data_dir))


def altitude_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed altitudes and climb rates, flagging and skipping spikes."""
    return filters.smooth_altitudes(load_archive(spark, data_dir))


def shared_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each address's positions into physically plausible tracks."""
    return shared_addresses.split_tracks(load_archive(spark, data_dir))
