"""Input and setup helpers shared by the predefined plans."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.geo import Receiver
from skyledger.operators.enrichment import enrich
from skyledger.scratch import new_scratch_path
from skyledger.sources.dataset import has_warehouse_table, load, stored_messages
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.replay import Replay, in_time_order
from skyledger.streaming.runner import StreamingJob

RECEIVER_SETTING = "spark.skyledger.receiver"
DEFAULT_RECEIVER = "40.0,-105.0"


def get_receiver(spark: SparkSession) -> Receiver:
    """Read the receiver position from the Spark session config, given as 'latitude,longitude'."""
    return Receiver(
        *map(float, spark.conf.get(RECEIVER_SETTING, DEFAULT_RECEIVER).split(","))
    )


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed messages as stored in the input directory."""
    return load(spark, data_dir, "squitters")


def load_enriched_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages with tail numbers and distances, reusing warehouse values when available."""
    if has_warehouse_table(spark, data_dir, "squitters"):
        return stored_messages(Warehouse(spark, data_dir))
    return enrich(load_archive(spark, data_dir), get_receiver(spark))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def replay_as_stream(
    df: DataFrame, time_col: str, job: Callable[..., StreamingJob], **job_kwargs
) -> Warehouse:
    """Replay `df` through `job` into a new warehouse, restarting the job between batches."""
    warehouse = create_scratch_warehouse(df.sparkSession)
    Replay(warehouse, partial(job, **job_kwargs)).deliver_all(
        in_time_order(df, time_col)
    )
    return warehouse
