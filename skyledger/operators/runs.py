"""Group each aircraft's consecutive readings with the same state into runs (gaps and islands).

Runs are first computed within each session slot. Only a slot's first and last runs can cross a
slot boundary, so only those two are then sorted and merged across the aircraft's slots.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from skyledger.functions import clock
from skyledger.functions.common import as_column
from skyledger.operators.sessions import SESSION_GAP, Measure, session_slot


def find_state_runs(
    readings: DataFrame, state_col: str, /, **measures: Measure
) -> DataFrame:
    """Return one row per maximal run with `aircraft`, state, `run_start`, `run_end` and measures.

    `readings` must have one row per aircraft and `parsed_time`. A gap longer than `SESSION_GAP`
    also ends a run.
    """
    time = col("parsed_time")
    start = col("run_start")
    values = {name: as_column(value) for name, (_, value) in measures.items()}
    single_row_runs = readings.withColumns(
        {
            "_lane": session_slot(),
            "_origin": time,
            "run_start": time,
            "run_end": time,
            **values,
        }
    )
    # Interior runs stay partitioned by slot and share an `_origin`, so they are not merged again.
    # Boundary runs get a null `_lane`, which puts them in one window partition per aircraft.
    slot_window = Window.partitionBy("aircraft", "_lane")
    is_interior = (start > F.min(start).over(slot_window)) & (
        start < F.max(start).over(slot_window)
    )
    slot_runs = _merge_adjacent_runs(single_row_runs, state_col, measures).withColumns(
        {"_origin": col("_lane"), "_lane": when(is_interior, col("_lane"))}
    )
    return _merge_adjacent_runs(slot_runs, state_col, measures).drop("_lane")


def _merge_adjacent_runs(
    runs: DataFrame, state_col: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge consecutive runs in a `_lane` that have the same state and are within `SESSION_GAP`.

    Adjacent runs with the same `_origin` are already known to be separate and are not merged.
    """
    window = Window.partitionBy("aircraft", "_lane").orderBy("run_start")
    is_continuation = (
        clock.within(lag("run_end").over(window), "run_start", SESSION_GAP)
        & lag(state_col).over(window).eqNullSafe(col(state_col))
        & (lag("_origin").over(window) != col("_origin"))
    )
    return (
        runs.withColumn("_opening", when(~is_continuation, col("run_start")))
        .withColumn("run_start", F.max("_opening").over(window))
        .groupBy("aircraft", "_lane", "run_start", state_col)
        .agg(
            F.max("run_end").alias("run_end"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
        )
    )
