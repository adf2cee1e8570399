"""Shared model utilities for the train/test split, reproducible training and evaluation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, substring, when

from skyledger.functions.common import ColumnOrName, as_column, is_finite

SEED = 7

# Training makes many short passes over the data, so smaller partitions would only add overhead.
ROWS_PER_PARTITION = 25_000


class EvaluationResult(NamedTuple):
    """A model's predictions and held-out scores. Scores are None if there is no held-out data."""

    predictions: DataFrame
    scores: dict[str, float | None]


def is_held_out() -> Column:
    """Flag a deterministic 25% of aircraft as held out, by the last hex digit of the address."""
    return substring("aircraft", -1, 1).isin("0", "4", "8", "C")


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col), as_column(col))


def feature_vector(cols: Sequence[ColumnOrName], fill_value: float = -1e6) -> Column:
    """Build a feature vector, filling missing values with a sentinel that tree models can split on."""
    filled = (
        coalesce(finite_or_null(col).cast("double"), lit(fill_value)) for col in cols
    )
    return array_to_vector(array(*filled))


def repartition_deterministically(
    df: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort for reproducible seeded fits, as Spark ML samples by partition and row order."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(1 + row_count // ROWS_PER_PARTITION, max_partitions)
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
