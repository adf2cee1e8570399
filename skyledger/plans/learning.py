"""Plans that train models on the archive and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    anomalies,
    category,
    corridors,
    flows,
    forecast,
    time_in_view,
)
from skyledger.plans.inputs import load_archive, get_receiver
from skyledger.sources.dataset import load


def aircraft_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each aircraft's category from its flight behaviour."""
    fleet = load(spark, data_dir, "fleet")
    return category.classify_aircraft(load_archive(spark, data_dir), fleet).predictions


def traffic_flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sightings into twelve flows by where they enter and leave coverage."""
    return flows.cluster_flows(load_archive(spark, data_dir), get_receiver(spark))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly aircraft counts from the preceding weeks."""
    return forecast.forecast_traffic(load_archive(spark, data_dir)).predictions


def time_in_view_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sighting's remaining duration from its first five minutes."""
    messages = load_archive(spark, data_dir)
    return time_in_view.predict_time_in_view(messages, get_receiver(spark)).predictions


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify airways, arrival and departure corridors, and the flights that follow them."""
    return corridors.learn_corridors(load_archive(spark, data_dir), get_receiver(spark))


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each sighting from its path, altitude, speed and hour."""
    return anomalies.score_sightings(load_archive(spark, data_dir), get_receiver(spark))
