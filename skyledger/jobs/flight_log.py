"""Load and correct the flight log, enforcing a unique `log_id` since Parquet has no constraints."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skyledger import schemas
from skyledger.jobs.keys import append_with_unique_key
from skyledger.operators.ranking import with_exclusive_prefix_sum
from skyledger.sources.merge import insert_if_absent
from skyledger.sources.table import BatchId
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Two block levels keep each prefix-sum step small for any distribution of 64-bit entry ids.
ENTRY_BLOCK_BITS = (21, 21)


def assign_log_ids(entries: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return entries lacking a `log_id`, with ids above the current maximum in `entry_id` order."""
    max_log_id = None if existing is None else existing.agg(F.max("log_id")).first()[0]
    new_entries = entries.filter(col("log_id").isNull())
    ranked = with_exclusive_prefix_sum(
        new_entries, [], "entry_id", lit(1), "place", ENTRY_BLOCK_BITS
    )
    log_id = col("place") + 1 + (max_log_id or 0)
    return ranked.select(log_id.alias("log_id"), *schemas.FLIGHT.names)


def load_flight_log(entries: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return the union of the existing log and the new flights in `entries`."""
    new_flights = assign_log_ids(entries, existing)
    return (
        new_flights
        if existing is None
        else existing.unionByName(new_flights, allowMissingColumns=True)
    )


def import_flights(flight_log: DataFrame, warehouse: Warehouse) -> int:
    """Append flights that already have ids; raises `KeyViolation` on a null or duplicate id."""
    edit = warehouse.flights.edit()
    return append_with_unique_key(edit, edit.rows, flight_log, "log_id")


def add_flights(
    entries: DataFrame, warehouse: Warehouse, batch_id: BatchId | None = None
) -> int:
    """Append the new flights in `entries` to the stored log and return the number of rows added."""
    edit = warehouse.flights.edit()
    new_flights = assign_log_ids(entries, edit.rows)
    rows_added = append_with_unique_key(
        edit, edit.rows, new_flights, "log_id", batch_id
    )
    log.info("%d flights added to %s", rows_added, warehouse.flights.path)
    return rows_added


def correct_flights(entries: DataFrame, warehouse: Warehouse) -> int:
    """Apply entries with a `log_id` as corrections and return the number newly quarantined.

    The latest submission for each flight replaces the whole row, regardless of which run loads it.
    Corrections with no matching flight are quarantined in the `unknown_corrections` table.
    """
    edit = warehouse.flights.edit()
    corrections = entries.filter(col("log_id").isNotNull())
    unmatched = corrections.join(edit.rows, "log_id", "left_anti")
    quarantine = warehouse.table("unknown_corrections", schemas.FLIGHT_ENTRIES)
    rows_quarantined = insert_if_absent(quarantine, unmatched, ["entry_id"])

    flight_version = struct("submitted_at", "entry_id", *schemas.FLIGHT.names)
    edit.replace(
        edit.rows.withColumn("logged", lit(True))
        .unionByName(corrections.withColumn("logged", lit(False)))
        .groupBy("log_id")
        .agg(F.max(flight_version).alias("latest"), F.max("logged").alias("logged"))
        .filter("logged")
        .select("log_id", "latest.*")
    )
    log.info("%d corrections set aside in %s", rows_quarantined, quarantine.path)
    return rows_quarantined
