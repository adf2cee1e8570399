"""Readers for the receiver feed files written by a capture process."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skyledger.schemas import FEED_LINES


def read_feed(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read text files as one `value` per line. Only LF ends a line; a lone CR does not."""
    return _create_reader(spark, streaming, max_files_per_trigger).text(
        path, lineSep="\n"
    )


def read_capture(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    schema: StructType = FEED_LINES,
) -> DataFrame:
    """Read captured Parquet files with `schema`, by default feed lines with their `arrival`."""
    return (
        _create_reader(spark, streaming, max_files_per_trigger)
        .schema(schema)
        .parquet(path)
    )


def ensure_min_parallelism(lines: DataFrame) -> DataFrame:
    """Rebalance a batch only if it has too few partitions to use the available cores.

    A micro-batch is often a single file, and parsing a line costs far more than shuffling it.
    """
    spark = lines.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return (
        lines.hint("rebalance")
        if lines.rdd.getNumPartitions() < 0.75 * parallelism
        else lines
    )


def _create_reader(
    spark: SparkSession, streaming: bool, max_files_per_trigger: int | None
) -> DataFrameReader | DataStreamReader:
    """Create a batch or streaming reader, optionally limiting the files per micro-batch."""
    if not streaming:
        return spark.read
    if max_files_per_trigger is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
