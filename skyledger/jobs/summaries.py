"""Summary tables that are updated incrementally to avoid rescanning old messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    BinaryType,
    DateType,
    LongType,
    StringType,
    TimestampNTZType,
)

from skyledger.analytics import sketches
from skyledger.operators.views import callsigns
from skyledger.schemas import build_schema
from skyledger.sources.merge import merge_into
from skyledger.sources.table import BatchId, Table
from skyledger.sources.warehouse import Warehouse, partition_by_day

# The `callsigns` view, with the first and the last load that contributed to each row.
CALLSIGN_SUMMARY_SCHEMA = build_schema(
    callsign=StringType(),
    hex_ident=StringType(),
    n_num=StringType(),
    date_seen=DateType(),
    last_seen=TimestampNTZType(),
    first_seen=TimestampNTZType(),
    first_load=LongType(),
    last_load=LongType(),
)

AIRCRAFT_SKETCHES_SCHEMA = build_schema(
    date_seen=DateType(), messages=LongType(), sketch=BinaryType()
)


def callsign_summary(warehouse: Warehouse) -> Table:
    """Return the table maintained by `refresh_callsigns`."""
    return warehouse.table(
        "callsign_summary", CALLSIGN_SUMMARY_SCHEMA, partition_by_day("date_seen")
    )


def aircraft_sketches(warehouse: Warehouse) -> Table:
    """Return the table maintained by `refresh_aircraft_sketches`, with one row per day."""
    return warehouse.table("aircraft_sketches", AIRCRAFT_SKETCHES_SCHEMA)


def refresh_callsigns(
    messages: DataFrame, warehouse: Warehouse, load: int
) -> DataFrame:
    """Merge enriched messages from any date range into the callsign summary and return it.

    `load` must increase with each new load; rerunning a load is idempotent. `merge_action`
    indicates whether this load 'inserted', 'updated' or 'kept' a row.
    """

    def aggregate_callsigns(df: DataFrame) -> DataFrame:
        return df.groupBy("callsign", "hex_ident", "n_num", "date_seen").agg(
            *(F.min(name).alias(name) for name in ("first_seen", "first_load")),
            *(F.max(name).alias(name) for name in ("last_seen", "last_load")),
        )

    summary = callsign_summary(warehouse)
    updates = callsigns(messages).withColumns(
        {"first_load": lit(load), "last_load": lit(load)}
    )
    merge_into(summary, updates, aggregate_callsigns)
    action = (
        when(col("first_load") == load, "inserted")
        .when(col("last_load") == load, "updated")
        .otherwise("kept")
    )
    return (
        summary.read()
        .withColumn("merge_action", action)
        .drop("first_load", "last_load")
    )


def refresh_aircraft_sketches(
    messages: DataFrame, warehouse: Warehouse, load: int
) -> DataFrame:
    """Merge messages into the daily sketches and return the updated distinct aircraft estimates.

    `load` must increase with each new load; rerunning a load is idempotent.
    """
    table = aircraft_sketches(warehouse)
    merge_into(
        table,
        sketches.daily_sketches(messages),
        sketches.merge_days,
        BatchId("load", load),
    )
    return sketches.distinct_aircraft(table.read())
