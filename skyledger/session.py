"""SparkSession creation and default configuration for skyledger jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be in place before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch can need more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration and `spark-submit` can override.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk instead of the heap, and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to `spark-submit`."""
    config = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("skyledger").config(map=config).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if key not in config and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
