"""Merge and insert operations that read only the table partitions affected by the source rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.scratch import cached
from skyledger.sources.table import BatchId, Table


def merge_into(
    table: Table,
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: BatchId | None = None,
) -> int:
    """Overwrite affected partitions with `merge_fn` applied to their rows plus `source_df`."""
    with cached(source_df):
        edit = table.edit(table.partitions_of(source_df))
        return edit.replace(merge_fn(edit.rows.unionByName(source_df)), batch_id)


def insert_if_absent(
    table: Table,
    source_df: DataFrame,
    key_cols: Sequence[str],
    batch_id: BatchId | None = None,
) -> int:
    """Append rows with new keys. Keys must be unique, non-null and determine the partition."""
    with cached(source_df):
        edit = table.edit(table.partitions_of(source_df))
        existing_keys = edit.rows.select(*key_cols).join(
            source_df, list(key_cols), "left_semi"
        )
        return edit.append(
            source_df.join(existing_keys, list(key_cols), "left_anti"), batch_id
        )
