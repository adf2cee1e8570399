"""Load input tables from a folder containing one `<name>.parquet` per table listed below.

The folder may also be a warehouse, in which case its message, flight log and watchlist tables are
read instead of the corresponding Parquet files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources.files import HadoopFolder
from skyledger.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    "squitters": schemas.ARCHIVE,
    "feed_lines": schemas.FEED_LINES,
    "feed_reads": schemas.FEED_READS,
    "flight_log": schemas.FLIGHT_LOG,
    "flight_entries": schemas.FLIGHT_ENTRIES,
    "plane_tracker": schemas.PLANE_TRACKER,
    "tracker_uploads": schemas.TRACKER_UPLOADS,
    "tracker_changes": schemas.TRACKER_CHANGES,
    "fleet": schemas.FLEET,
    "airfields": schemas.AIRFIELDS,
}

# Session config keys that filter a warehouse's messages to a range of arrival dates.
DATE_RANGE_SETTINGS = ("spark.skyledger.firstDay", "spark.skyledger.lastDay")


def stored_messages(warehouse: Warehouse) -> DataFrame:
    """Read `dated_squitters` for the date range set by the session's `DATE_RANGE_SETTINGS`."""
    bounds = (warehouse.spark.conf.get(key, "") for key in DATE_RANGE_SETTINGS)
    return warehouse.dated_squitters(
        *(date.fromisoformat(day) if day else None for day in bounds)
    )


WAREHOUSE_READERS = {
    "squitters": stored_messages,
    "flight_log": Warehouse.flight_log,
    "plane_tracker": Warehouse.plane_tracker,
}


def has_warehouse_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether `data_dir` is a warehouse containing the named table."""
    return name in WAREHOUSE_READERS and HadoopFolder(spark, data_dir).exists(name)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    if has_warehouse_table(spark, data_dir, name):
        return WAREHOUSE_READERS[name](Warehouse(spark, data_dir)).select(
            *INPUT_SCHEMAS[name].names
        )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
