"""Running totals and exact order statistics over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from skyledger.functions.common import ColumnOrName, as_column, with_pushdown_barrier

# Block size in bits of the integer sort key: about a million values, or one second in microseconds.
BLOCK_BITS = 20


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amount: ColumnOrName,
    output_col: str,
    block_bits: Sequence[int] = (BLOCK_BITS,),
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over rows with the same key and a smaller `order_col`.

    `order_col` must be an integer that is unique per key, and keys must not be null. Rows are
    summed in blocks of `2 ** block_bits[0]` consecutive `order_col` values, and the block totals
    are summed recursively using the remaining `block_bits`.
    """
    amount = as_column(amount)
    if not block_bits:
        running_total = F.sum(amount).over(Window.partitionBy(*keys).orderBy(order_col))
        return df.withColumn(output_col, running_total - amount)

    block_col = f"_block{len(block_bits)}"
    bucketed = df.withColumn(block_col, shiftright(order_col, block_bits[0]))
    block_totals = bucketed.groupBy(*keys, block_col).agg(F.sum(amount).alias("_total"))
    offsets = with_exclusive_prefix_sum(
        block_totals, keys, block_col, "_total", output_col, block_bits[1:]
    )
    return (
        with_exclusive_prefix_sum(
            bucketed, [*keys, block_col], order_col, amount, output_col, ()
        )
        .join(
            offsets.select(*keys, block_col, col(output_col).alias("_base")),
            [*keys, block_col],
        )
        .select(*df.columns, (col("_base") + col(output_col)).alias(output_col))
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each `value_col` value per key, as `copies`."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))


def compute_exact_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `lower_median` and `upper_median` from an integer column's `value_counts`.

    A block histogram locates the one or two blocks containing the median; only those are sorted.
    """
    bucketed = counts.withColumn(
        "_block", with_pushdown_barrier(shiftright(value_col, BLOCK_BITS))
    )
    count = col("copies")
    cumulative_count = col("_through")
    total = col("_total")
    # Ranks are doubled to avoid division; a group of `count` rows ends at rank `cumulative_count`.
    contains_median = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - count) <= total
    )

    key_window = Window.partitionBy(*keys)
    median_blocks = (
        bucketed.groupBy(*keys, "_block")
        .agg(F.sum(count).alias("copies"))
        .withColumn("_through", F.sum(count).over(key_window.orderBy("_block")))
        .withColumn("_total", F.sum(count).over(key_window))
        .filter(contains_median)
        .select(*keys, "_block", total, (cumulative_count - count).alias("_base"))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    return (
        bucketed.join(median_blocks, [*keys, "_block"])
        .withColumn("_through", col("_base") + F.sum(count).over(block_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(
            F.min(value_col).alias("lower_median"),
            F.max(value_col).alias("upper_median"),
        )
    )
