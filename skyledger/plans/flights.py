"""Plans that derive each aircraft's flight activity from its messages alone."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import encounters, movements, sightings, state
from skyledger.plans.inputs import load_archive, get_receiver
from skyledger.sources.dataset import load


def sighting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the automatic flight log, with one row per continuous sighting of an aircraft."""
    return sightings.sighting_sessions(load_archive(spark, data_dir))


def aircraft_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known value of every field for each aircraft."""
    return state.last_state(load_archive(spark, data_dir))


def state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position report with the last reported speed, heading, squawk and callsign."""
    return state.state_vectors(load_archive(spark, data_dir))


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings and match them to airfields."""
    airfields = load(spark, data_dir, "airfields")
    return movements.takeoffs_and_landings(load_archive(spark, data_dir), airfields)


def airfield_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the flights between each pair of airfields and their typical duration."""
    return movements.airfield_routes(
        load_archive(spark, data_dir), load(spark, data_dir, "airfields")
    )


def ground_site_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields and airstrips from dense clusters of on-ground reports."""
    return movements.ground_sites(load_archive(spark, data_dir))


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each aircraft's time in view into climbs, level flight and descents."""
    return sightings.flight_phases(load_archive(spark, data_dir))


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emergency squawks and flags into episodes per aircraft."""
    return sightings.emergency_episodes(load_archive(spark, data_dir))


def circling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings in which an aircraft circled or flew a holding pattern."""
    return sightings.circling_sessions(load_archive(spark, data_dir))


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft that came close to each other, per day."""
    return encounters.close_approaches(load_archive(spark, data_dir))


def low_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest point of approach of each flight that passed low over the receiver."""
    return sightings.low_overflights(load_archive(spark, data_dir), get_receiver(spark))
