"""Stateful sequential processing of sessions in bounded-size chunks.

A filter that carries state between points cannot be expressed as a window function, and a
continuously transmitting transponder produces an unbounded session. Sessions are therefore split
into chunks that fit in memory, stored as one array per row, and processed in parallel.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    exists,
    inline,
    lead,
    least,
    lit,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StructType

from skyledger.functions import clock
from skyledger.functions.common import integer_divide
from skyledger.operators.sessions import (
    SESSION_KEY,
    session_slot,
    aggregate_session_slots,
)
from skyledger.schemas import build_schema
from skyledger.scratch import materialize
from skyledger.shipping import ship_package

# Prime, so that chunks do not all start at the same phase of a periodic filter.
MAX_CHUNK_POINTS = 49_999
CHUNK_KEY = [*SESSION_KEY, "piece"]

State = Sequence[float] | None
STATE_TYPE = ArrayType(DoubleType())

# Runs from different initial states can differ by floating-point error indefinitely, so states
# are compared within these tolerances.
ABSOLUTE_TOLERANCE = 1e-9
RELATIVE_TOLERANCE = 1e-14

# Takes a chunk's points and its entry state, which is None at the start of a session.
# Returns one result per point and the exit state.
StepFn = Callable[[Iterable[tuple], State], tuple[list[tuple], State]]


def split_into_chunks(
    rows: DataFrame, is_point: Column, points: DataFrame, size: int = MAX_CHUNK_POINTS
) -> DataFrame:
    """Group `points` into chunk rows of (aircraft, session_start, is_cut, piece, points).

    Sessions are derived from `rows`. `points` must have at most one row for each row of `rows`
    that satisfies `is_point`. Each array holds up to `size` structs in time order, containing
    `micros` since the session start followed by the point's other columns. If `is_cut` is false,
    the chunk covers its entire session.
    """
    value_columns = [
        name for name in points.columns if name not in ("aircraft", "parsed_time")
    ]
    session_window = Window.partitionBy(*SESSION_KEY)
    capacity = col("room")
    slots = aggregate_session_slots(
        rows, room=(F.sum, is_point.eqNullSafe(True).cast("long"))
    ).select(
        *SESSION_KEY,
        "slot",
        (F.sum(capacity).over(session_window.orderBy("slot")) - capacity).alias(
            "before"
        ),
        (F.sum(capacity).over(session_window) > size).alias("is_cut"),
    )
    chunk_index = integer_divide(col("before") + col("place"), size).alias("piece")
    slot_window = Window.partitionBy("aircraft", "slot").orderBy(
        "parsed_time", *value_columns
    )
    point = struct(
        clock.micros_between("session_start", "parsed_time").alias("micros"),
        *value_columns,
    )
    return (
        points.withColumn("slot", session_slot())
        .withColumn("place", F.row_number().over(slot_window) - 1)
        .join(slots, ["aircraft", "slot"])
        .groupBy(*SESSION_KEY, "is_cut", chunk_index)
        .agg(sort_array(collect_list(point)).alias("points"))
    )


def explode_chunks(pieces: DataFrame, *array_columns: str) -> DataFrame:
    """Explode parallel `array_columns` to one row per point with their fields and `parsed_time`."""
    time = col("session_start") + lit(clock.MICROSECOND) * col("micros")
    return (
        pieces.select(*CHUNK_KEY, inline(arrays_zip(*array_columns)))
        .select(*CHUNK_KEY, *(f"{name}.*" for name in array_columns))
        .withColumn("parsed_time", time)
    )


def make_arrow_udf(
    function: Callable[..., pa.Array], return_type: DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that also runs on executors where this package is not installed."""
    ship_package()
    return arrow_udf(function, return_type)


def scan(pieces: DataFrame, step_fn: StepFn, result_schema: StructType) -> DataFrame:
    """Add `results` to each chunk, as if `step_fn` had run sequentially over the whole session."""
    step_udf = _make_step_udf(step_fn, result_schema)
    pieces = materialize(pieces)
    single_chunk = pieces.filter(~col("is_cut"))
    multi_chunk = pieces.filter("is_cut")
    if multi_chunk.isEmpty():
        seeded = single_chunk.withColumn("entry", _null_state())
    else:
        entry_states = _resolve_entry_states(
            _compute_transitions(multi_chunk, step_udf)
        )
        seeded = multi_chunk.join(entry_states, CHUNK_KEY, "left").unionByName(
            single_chunk, allowMissingColumns=True
        )
    return seeded.withColumn("results", step_udf("points", "entry")["results"]).drop(
        "entry"
    )


def _null_state() -> Column:
    return lit(None).cast(STATE_TYPE)


def _is_same_state(left: Column, right: Column) -> Column:
    def is_close(x: Column, y: Column) -> Column:
        tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * least(F.abs(x), F.abs(y))
        return ((x == y) | (F.abs(x - y) <= tolerance)).eqNullSafe(True)

    return ~array_contains(zip_with(left, right, is_close), False)


def _compute_transitions(pieces: DataFrame, run: Callable[..., Column]) -> DataFrame:
    """Compute each non-final chunk's `exit` state for every candidate `entry` state.

    This is a fixed-point iteration. Chunks first run from a null state, as at the start of a
    session, then from the previous chunk's exit states until no new state appears. A filter with
    fading memory converges in two passes. One with a small finite state space needs a few more
    to enumerate its states.
    """
    window = Window.partitionBy(*SESSION_KEY).orderBy("piece")
    successors = pieces.select(
        *CHUNK_KEY, lead("piece").over(window).alias("next_piece")
    )
    successors = materialize(successors.dropna(subset="next_piece"))
    pending = successors.withColumn("entry", _null_state())
    transitions = None
    while transitions is None or not pending.isEmpty():
        exit_state = run("points", "entry")["state"].alias("exit")
        new_transitions = materialize(
            pieces.join(pending, CHUNK_KEY).select(*pending.columns, exit_state)
        )
        transitions = (
            new_transitions
            if transitions is None
            else transitions.unionByName(new_transitions)
        )
        pending = materialize(
            new_transitions.select(*SESSION_KEY, "next_piece", "exit")
            .toDF(*CHUNK_KEY, "entry")
            .distinct()
            .join(
                transitions.groupBy(*CHUNK_KEY).agg(
                    collect_list("entry").alias("known")
                ),
                CHUNK_KEY,
            )
            .filter(~exists("known", lambda state: _is_same_state(state, col("entry"))))
            .drop("known")
            .join(successors, CHUNK_KEY)
        )
    return transitions


def _resolve_entry_states(transitions: DataFrame) -> DataFrame:
    """Resolve the actual `entry` state of every chunk after the first in its session.

    Each of a chunk's transitions is numbered and linked to a transition of the next chunk. Only
    these numbers, a few per chunk, are collected to trace the path from the start of the session.
    """
    row_number = F.row_number().over(Window.partitionBy(*CHUNK_KEY).orderBy("entry"))
    candidates = materialize(transitions.withColumn("number", row_number))
    entry_states = candidates.groupBy(
        *SESSION_KEY, col("piece").alias("next_piece")
    ).agg(collect_list(struct("number", "entry")).alias("entries"))
    matches = F.filter("entries", lambda x: _is_same_state(x["entry"], col("exit")))
    edge_struct = struct(
        "piece", "number", array_min(matches["number"]).alias("next_number")
    )
    path_type = ArrayType(build_schema(piece=LongType(), number=LongType()))
    arrow_path_type = to_arrow_type(path_type)

    def trace_paths(sessions: pa.Array) -> pa.Array:
        paths = []
        for edges in sessions.to_pylist():
            successors = {
                (edge["piece"], edge["number"]): edge["next_number"] for edge in edges
            }
            path, transition_id = [], 1
            for chunk_index in sorted({chunk_index for chunk_index, _ in successors}):
                path.append((chunk_index, transition_id))
                transition_id = successors[chunk_index, transition_id]
            paths.append(path)
        return pa.array(paths, arrow_path_type)

    selected = (
        candidates.join(entry_states, [*SESSION_KEY, "next_piece"], "left")
        .groupBy(*SESSION_KEY)
        .agg(collect_list(edge_struct).alias("steps"))
        .select(*SESSION_KEY, inline(make_arrow_udf(trace_paths, path_type)("steps")))
    )
    exit_states = candidates.join(selected, [*CHUNK_KEY, "number"]).select(
        *SESSION_KEY, "next_piece", "exit"
    )
    return exit_states.toDF(*CHUNK_KEY, "entry")


def _make_step_udf(step_fn: StepFn, result_schema: StructType) -> Callable[..., Column]:
    output_schema = build_schema(results=ArrayType(result_schema), state=STATE_TYPE)
    arrow_output_type = to_arrow_type(output_schema)

    def process_chunks(points: pa.Array, entry_states: pa.Array) -> pa.Array:
        columns = [
            field.to_numpy(zero_copy_only=False) for field in points.values.flatten()
        ]
        offsets = points.offsets.to_pylist()
        outputs = [
            step_fn(zip(*(column[start:end].tolist() for column in columns)), state)
            for start, end, state in zip(offsets, offsets[1:], entry_states.to_pylist())
        ]
        return pa.array(outputs, arrow_output_type)

    return make_arrow_udf(process_chunks, output_schema)
