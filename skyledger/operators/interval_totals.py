"""Aggregate points by time interval without joining every point to every interval containing it.

Points are pre-aggregated into hierarchical time blocks. Each interval is then decomposed into a
few blocks per level next to its two bounds, so its cost is independent of its length and of how
many other intervals overlap it. See the `intervals` module for the point and interval schemas.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from skyledger.functions import clock
from skyledger.functions.common import as_column
from skyledger.operators.sessions import Measure

# Block sizes of 2 ** n microseconds: 1 microsecond, 17 seconds, 18 minutes, 19 hours and unbounded.
BLOCK_BITS = (0, 24, 30, 36, 63)
LEVELS = list(pairwise(BLOCK_BITS))

SIBLING_KEY = ["n_num", "_bits", "_parent"]


def aggregate_by_interval(
    points: DataFrame, intervals: DataFrame, id_col: str, /, **measures: Measure
) -> DataFrame:
    """Return one row per non-empty interval, with its ID and the measures over its points."""
    agg_exprs = [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]
    values = [as_column(value).alias(name) for name, (_, value) in measures.items()]
    leaves = points.select(
        "n_num", *values, _explode_blocks([_to_micros("parsed_time")], LEVELS[:1])
    )
    block_aggregates = (
        leaves.groupBy("n_num", shiftleft("_parent", BLOCK_BITS[1]).alias("_start"))
        .agg(*agg_exprs)
        .select("n_num", *measures, _explode_blocks([col("_start")], LEVELS[1:]))
        .groupBy(*SIBLING_KEY, "_block")
        .agg(*agg_exprs)
    )
    return (
        leaves.unionByName(block_aggregates)
        .join(_decompose_intervals(intervals, id_col), SIBLING_KEY)
        .filter((col("_after") < col("_block")) & (col("_block") < col("_before")))
        .groupBy(id_col)
        .agg(*agg_exprs)
    )


def _decompose_intervals(intervals: DataFrame, id_col: str) -> DataFrame:
    """For each level and bound, return the range of sibling blocks strictly inside the interval."""
    bounds = {"_after": _to_micros("start_time"), "_before": _to_micros("end_time")}
    block_bounds = {name: expr(f"shiftright({name}, _bits)") for name in bounds}
    return (
        intervals.withColumns(bounds)
        .select(
            id_col,
            "n_num",
            *bounds,
            _explode_blocks([col(name) for name in bounds], LEVELS),
        )
        .withColumns(block_bounds)
        .filter(col("_before") - col("_after") > 1)
        .drop("_block")
        .distinct()
    )


def _to_micros(time_col: str) -> Column:
    return clock.time_bucket_index(time_col, clock.MICROSECOND)


def _explode_blocks(timestamps: list[Column], levels: list[tuple[int, int]]) -> Column:
    """Generate one row per timestamp and level, with the block and its parent."""
    block_structs = (
        struct(
            lit(bits).alias("_bits"),
            shiftright(timestamp, parent_bits).alias("_parent"),
            shiftright(timestamp, bits).alias("_block"),
        )
        for timestamp in timestamps
        for bits, parent_bits in levels
    )
    return inline(array(*block_structs))
