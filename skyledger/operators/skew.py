"""Helpers that let Spark handle data skew in sorts and joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id


def sort_salt() -> Column:
    """Return a trailing sort key that lets Spark spread many tied or identical rows across tasks.

    The salt is the input partition ID, so a retried task partitions its rows the same way.
    Catalyst will not push downstream filters below it.
    """
    return spark_partition_id()


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to potentially skewed data.

    Spark splits a skewed join key only if both join inputs come directly from a shuffle, and it
    would not otherwise shuffle an input that is already partitioned by the join key.
    """
    return aggregated.hint("rebalance")
