"""Streaming aggregations for live dashboards.

They are keyed by aircraft, tail number or five-minute window, so state does not grow with message
volume and Spark's state store can retain all of it without a watermark. Each micro-batch appends
only the changed rows to a table. Every row has a monotonically increasing count, so the highest
count marks a key's current version: readers see only that version, and compaction drops the rest.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    max_by,
    size,
    struct,
    window,
)
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from skyledger.analytics import state
from skyledger.functions import fields
from skyledger.operators.enrichment import with_tail_number
from skyledger.schemas import SQUITTERS, build_schema
from skyledger.sources.table import CombineFn, Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamingJob, StreamOptions, aggregation_job

AIRCRAFT_STATE = build_schema(
    build_schema(
        aircraft=StringType(), messages=LongType(), last_seen=TimestampNTZType()
    ),
    StructType([SQUITTERS[name] for name in (*state.LAST_KNOWN_FIELDS, "lat", "lon")]),
)

RANKING = build_schema(n_num=StringType(), count=LongType())

TRAFFIC_WINDOWS = build_schema(
    window_start=TimestampNTZType(),
    messages=LongType(),
    positions=LongType(),
    max_altitude=IntegerType(),
)


def aircraft_state(warehouse: Warehouse) -> Table:
    """Return the table of each aircraft's last known state."""
    return warehouse.table(
        "aircraft_state", AIRCRAFT_STATE, combine=_make_max_count_combiner("messages")
    )


def ranking(warehouse: Warehouse) -> Table:
    """Return the table that counts the distinct days each tail number was seen."""
    return warehouse.table(
        "most_seen", RANKING, combine=_make_max_count_combiner("count")
    )


def traffic_windows(warehouse: Warehouse) -> Table:
    """Return the table of traffic aggregates per sliding window."""
    return warehouse.table(
        "traffic_windows", TRAFFIC_WINDOWS, combine=_make_max_count_combiner("messages")
    )


def maintain_aircraft_state(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingJob:
    """Maintain each aircraft's latest values in `aircraft_state`; late rows never overwrite them."""
    return _build_aggregation_job(
        state.last_state(messages), aircraft_state(warehouse), options
    )


def maintain_ranking(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingJob:
    """Materialize the `most_seen` view in `ranking`. The state is a set of dates per tail number."""
    days_seen = size(collect_set("generated_date")).alias("count")
    counts = with_tail_number(messages).groupBy("n_num").agg(days_seen)
    return _build_aggregation_job(counts, ranking(warehouse), options)


def maintain_traffic_windows(
    messages: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    length: str = "10 minutes",
    step: str = "5 minutes",
) -> StreamingJob:
    """Maintain message rates in `traffic_windows`, using sliding windows over receiver time."""
    aggregates = (
        messages.withColumn("generated_at", fields.generated_at())
        .groupBy(window("generated_at", length, step))
        .agg(
            count("*").alias("messages"),
            count_if(fields.has_position()).alias("positions"),
            F.max("altitude").alias("max_altitude"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    return _build_aggregation_job(aggregates, traffic_windows(warehouse), options)


def _make_max_count_combiner(count_col: str) -> CombineFn:
    """Build a combiner that keeps the row with the highest `count_col` per key (first column)."""

    def combine(updates: DataFrame) -> DataFrame:
        key_col, *value_cols = updates.columns
        current = max_by(struct(*value_cols), count_col).alias("current")
        return updates.groupBy(key_col).agg(current).select(key_col, "current.*")

    return combine


def _build_aggregation_job(
    aggregates: DataFrame, table: Table, options: StreamOptions
) -> StreamingJob:
    return aggregation_job(
        aggregates, table, partial(table.append, gather=True), options
    )
