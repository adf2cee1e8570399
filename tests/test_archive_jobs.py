"""Tests for archive jobs: compaction, expiry, deduplication and materialized summaries."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from skyledger.jobs import summaries
from skyledger.operators.enrichment import enrich
from skyledger.sources.table import Table
from tests.support import RECEIVER, at, make_df, make_message, collect_sorted_tuples


def make_enriched_df(spark, rows):
    return enrich(make_df(spark, rows).coalesce(1), RECEIVER)


def count_files_per_partition(table):
    return Counter(file.parent.name for file in Path(table.path).rglob("*.parquet"))


def get_table_size_bytes(table):
    return sum(
        file.stat().st_size for file in Path(table.path).rglob("*") if file.is_file()
    )


@pytest.fixture
def fragmented(spark, warehouse):
    rows = [
        make_message("A00001", time, callsign="")
        for time in (at(), at(), at(days=1), None)
    ]
    for batch in (rows, rows, rows + [make_message(None, at(days=2))]):
        warehouse.messages.append(make_enriched_df(spark, batch))
    return warehouse.messages


def test_refresh_callsigns_merges_late_messages_and_is_idempotent(spark, warehouse):
    def make_batch(*times):
        return make_enriched_df(
            spark, [make_message("A00001", time, callsign="X") for time in times]
        )

    summaries.refresh_callsigns(make_batch(at(30), at(days=1), None), warehouse, load=1)
    for _ in range(2):
        summary_df = summaries.refresh_callsigns(
            make_batch(at(), at(days=2), None), warehouse, load=2
        )
        assert collect_sorted_tuples(
            summary_df, "first_seen", "last_seen", "merge_action"
        ) == [
            (None, None, "updated"),
            (at(), at(30), "updated"),
            (at(days=1), at(days=1), "kept"),
            (at(days=2), at(days=2), "inserted"),
        ]
