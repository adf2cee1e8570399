"""Time-ordered window operations that avoid sorting all rows of a key in one task.

A window partitioned by aircraft sends all rows of the busiest aircraft to a single task. These
operators partition by key and time slice instead, and supply each slice with the context it
needs from other slices.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    last,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from skyledger.functions import clock

SLICE_DURATION = timedelta(minutes=15)

# A column name and an offset counted in non-null values: positive for lead, negative for lag.
# Zero forward-fills, using the row's own value or else the last non-null value before it.
NeighbourSpec = tuple[str, int]


def preceding_rows_window(order: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current row."""
    return order.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_daily_window(day: str) -> WindowSpec:
    """Return an unpartitioned cumulative window, which is safe for data with one row per day."""
    return Window.orderBy(unix_date(day))


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    inclusive: bool,
    slice_length: timedelta = SLICE_DURATION,
    **values: Column,
) -> DataFrame:
    """Add the running maximum of each named value per key, with unbounded lookback.

    `order` must start with a non-null time column. If `inclusive`, the frame includes the current
    row and its ties; otherwise `order` must be unique within a key. Each slice is seeded with one
    extra row holding the maximum over all preceding slices, so the only window over an entire
    key processes one row per slice.
    """
    time_col = order[0]
    sliced = rows.withColumns(
        {"_slice": clock.time_bucket_index(time_col, slice_length), **values}
    )
    preceding_slices = preceding_rows_window(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    seeds = sliced.groupBy(*keys, "_slice").agg(
        *(F.max(F.max(name)).over(preceding_slices).alias(name) for name in values)
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        *map(asc_nulls_first, order)
    )
    frame = slice_window if inclusive else preceding_rows_window(slice_window)
    return (
        sliced.unionByName(seeds, allowMissingColumns=True)
        .withColumns({name: F.max(name).over(frame) for name in values})
        .filter(col(time_col).isNotNull())
        .drop("_slice")
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the `order` columns from the key's preceding row, or null."""
    return with_running_max(rows, keys, order, inclusive=False, previous=struct(*order))


class BoundedTimeWindow:
    """A time-sliced window with bounded lookback (`back`) and lookahead (`ahead`).

    Rows near a slice boundary are replicated into the adjacent slice. This adds 25% more rows
    but, unlike `with_running_max`, needs no second pass. Define window expressions over `order`
    and pass them to `with_columns`. The expressions must themselves ignore out-of-bounds rows.
    """

    def __init__(
        self, key: str, time_col: str, back: timedelta, ahead: timedelta = timedelta(0)
    ):
        slice_length = 4 * (back + ahead)
        self._home = clock.time_bucket_index(time_col, slice_length)
        self._slices = sequence(
            clock.time_bucket_index(col(time_col) - lit(ahead), slice_length),
            clock.time_bucket_index(col(time_col) + lit(back), slice_length),
        )
        self.order = Window.partitionBy(key, "_slice").orderBy(time_col)

    def with_columns(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Add the named window columns to `rows`."""
        replicated = rows.withColumn("_slice", explode(self._slices))
        return (
            replicated.withColumns(columns)
            .filter(col("_slice") == self._home)
            .drop("_slice")
        )


def filter_by_neighbours(
    rows: DataFrame,
    key: str,
    time_col: str,
    condition: Column,
    *,
    back: timedelta,
    ahead: timedelta = timedelta(0),
    **neighbours: NeighbourSpec,
) -> DataFrame:
    """Add the named lag/lead columns and filter on `condition`. `time_col` must be unique per key.

    Use this when the bounds are so wide that `BoundedTimeWindow` would split a hot key into only
    a few slices. Each minute is first evaluated independently. Only its boundary rows, and matches
    still missing a neighbour, are then evaluated across minutes.

    `condition` may use a column's neighbours only for rows where that column is non-null.
    Neighbours beyond `back` and `ahead` may or may not be found.
    """
    minute_window = Window.partitionBy(key, "_minute").orderBy(time_col)
    boundary_checks = (
        col(column).isNotNull()
        & _lag_or_lead((column, direction * (offset or 1)), minute_window).isNull()
        for column, offset in neighbours.values()
        for direction in (-1, 1)
    )
    local_neighbours = {
        name: _lag_or_lead(spec, minute_window) for name, spec in neighbours.items()
    }
    needs_wide_window = reduce(or_, map(isnull, neighbours), col("_at_edge"))
    candidates = (
        rows.withColumn("_minute", clock.time_bucket_index(time_col, clock.MINUTE))
        .withColumns({"_at_edge": reduce(or_, boundary_checks), **local_neighbours})
        .filter(col("_at_edge") | condition)
        .withColumn("_lane", struct(key, when(~needs_wide_window, col("_minute"))))
    )
    wide_window = BoundedTimeWindow("_lane", time_col, back, ahead)
    resolved = {
        name: coalesce(name, _lag_or_lead(neighbours[name], wide_window.order))
        for name in local_neighbours
    }
    matches = wide_window.with_columns(candidates, **resolved).filter(condition)
    return matches.drop("_minute", "_at_edge", "_lane")


def _lag_or_lead(spec: NeighbourSpec, order: WindowSpec) -> Column:
    column, offset = spec
    if offset == 0:
        return last(column, ignorenulls=True).over(order)
    function = "lead" if offset > 0 else "lag"
    return expr(f"{function}(`{column}`, {abs(offset)}) IGNORE NULLS").over(order)
