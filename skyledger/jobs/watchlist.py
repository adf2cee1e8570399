"""Load and update the watch list, which is keyed by the tail number exactly as entered."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import LongType, StringType

from skyledger import schemas
from skyledger.jobs.keys import append_with_unique_key, bad_keys, require_unique_key
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.scratch import materialize
from skyledger.sources.merge import insert_if_absent
from skyledger.sources.warehouse import Warehouse, drop_tombstones

log = logging.getLogger(__name__)

KEY_COLUMN = "n_num_tracked"

KEY_VIOLATIONS_SCHEMA = schemas.build_schema(
    upload_id=LongType(), n_num_tracked=StringType()
)


def load_watchlist(
    new_entries: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Union `existing` with `new_entries`; raises `KeyViolation` on a null or duplicate key."""
    combined = (
        new_entries
        if existing is None
        else existing.unionByName(new_entries, allowMissingColumns=True)
    )
    require_unique_key(combined, KEY_COLUMN)
    return combined


def import_watchlist(plane_tracker: DataFrame, warehouse: Warehouse) -> int:
    """Append entries in a single load; raises `KeyViolation` on a null or duplicate key."""
    edit = warehouse.watchlist.edit()
    return append_with_unique_key(
        edit, drop_tombstones(edit.rows), plane_tracker, KEY_COLUMN
    )


def find_key_violations(uploads: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the (upload_id, key) pairs whose key is null, duplicated or already in `existing`."""
    all_keys = existing.select(KEY_COLUMN).union(uploads.select(KEY_COLUMN))
    invalid_keys = prepare_for_skew_join(bad_keys(all_keys, KEY_COLUMN)).toDF(
        "offending"
    )
    violations = uploads.join(
        invalid_keys, col(KEY_COLUMN).eqNullSafe(col("offending")), "left_semi"
    )
    return violations.select(*KEY_VIOLATIONS_SCHEMA.names).distinct()


def add_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append uploads to the watch list, rejecting an entire upload if it has a key violation.

    Returns the result of `find_key_violations`, also appended to the `refused_uploads` table.
    """
    edit = warehouse.watchlist.edit()
    violations = materialize(find_key_violations(uploads, drop_tombstones(edit.rows)))
    violations_table = warehouse.table("refused_uploads", KEY_VIOLATIONS_SCHEMA)
    violation_count = violations_table.append(violations)
    log.info(
        "%d offending keys of refused uploads listed in %s",
        violation_count,
        violations_table.path,
    )
    rejected_ids = prepare_for_skew_join(violations.select("upload_id").distinct())
    accepted = uploads.join(rejected_ids, "upload_id", "left_anti")
    rows_added = edit.append(
        edit.rows.limit(0).unionByName(accepted, allowMissingColumns=True)
    )
    log.info("%d entries added to %s", rows_added, warehouse.watchlist.path)
    return violations


def apply_changes(changes: DataFrame, warehouse: Warehouse) -> int:
    """Apply upserts and deletes, and return the number of newly quarantined changes.

    A change is applied only if it is newer than the last one applied to its key, so batches are
    idempotent and may arrive out of order. Changes without a tail number are quarantined in the
    `unusable_changes` table.
    """
    quarantine = warehouse.table("unusable_changes", schemas.TRACKER_CHANGES)
    rows_quarantined = insert_if_absent(
        quarantine, changes.filter(col(KEY_COLUMN).isNull()).distinct(), ["change_id"]
    )

    edit = warehouse.watchlist.edit()
    order_cols = ("changed_at", "change_id")
    latest_changes = (
        changes.filter(col(KEY_COLUMN).isNotNull())
        .groupBy(KEY_COLUMN)
        .agg(F.max(struct(*order_cols, "active", "removed")).alias("latest"))
        .select(KEY_COLUMN, "latest.*")
    )
    applied_versions = edit.rows.select(
        col(KEY_COLUMN).alias("entry"), struct(*order_cols).alias("applied")
    )
    is_stale = (col(KEY_COLUMN) == col("entry")) & (
        struct(*order_cols) <= col("applied")
    )
    changes_to_apply = latest_changes.join(applied_versions, is_stale, "left_anti")
    unchanged = edit.rows.join(changes_to_apply, KEY_COLUMN, "left_anti")
    edit.replace(unchanged.unionByName(changes_to_apply, allowMissingColumns=True))
    log.info("%d changes set aside in %s", rows_quarantined, quarantine.path)
    return rows_quarantined
