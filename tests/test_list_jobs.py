"""Tests for the jobs that load and update the flight log and watchlist."""

import pytest

from skyledger import schemas
from skyledger.jobs import flight_log, watchlist
from tests.support import at, make_df, collect_sorted_tuples


def make_flight_entries_df(spark, *rows):
    columns = ("entry_id", "log_id", "pilot_name", "submitted_at")
    return make_df(
        spark, [dict(zip(columns, row)) for row in rows], schemas.FLIGHT_ENTRIES
    )


def make_tracker_changes_df(spark, *rows):
    return make_df(spark, rows, schemas.TRACKER_CHANGES)


def test_new_flights_get_sequential_ids_in_entry_order(spark):
    entries_df = make_flight_entries_df(
        spark, (2**40, None, "second"), (5, 1, "correction"), (-3, None, "first")
    )
    existing_df = make_df(spark, [(7, None, "old")], schemas.FLIGHT_LOG)
    actual = collect_sorted_tuples(
        flight_log.load_flight_log(entries_df, existing_df), "log_id", "pilot_name"
    )
    assert actual == [(7, "old"), (8, "first"), (9, "second")]
    assert collect_sorted_tuples(flight_log.load_flight_log(entries_df), "log_id") == [
        (1,),
        (2,),
    ]


def test_stale_correction_does_not_overwrite_newer_one(spark, warehouse):
    flight_log.import_flights(
        make_df(spark, [(1, "N1", "typo")], schemas.FLIGHT_LOG), warehouse
    )
    newer_df = make_flight_entries_df(
        spark, (1, 1, "newer", at(9)), (2, 404, "unknown", at())
    )
    older_df = make_flight_entries_df(spark, (3, 1, "older", at()))
    quarantined_counts = [
        flight_log.correct_flights(df, warehouse)
        for df in (newer_df, newer_df, older_df)
    ]
    assert quarantined_counts == [1, 0, 0]
    assert collect_sorted_tuples(warehouse.flight_log("entry_id")) == [
        (1, None, "newer", None, None, 1)
    ]
    quarantined_df = warehouse.table(
        "unknown_corrections", schemas.FLIGHT_ENTRIES
    ).read()
    assert collect_sorted_tuples(quarantined_df, "log_id") == [(404,)]


def test_rejected_uploads_are_returned_and_not_added_to_watchlist(spark, warehouse):
    watchlist.import_watchlist(
        make_df(spark, [("N1", True)], schemas.PLANE_TRACKER), warehouse
    )
    uploads = [(1, "N1"), (1, "N2"), (2, None), (3, "N3"), (4, "N3"), (5, "N5")]
    rejected_df = watchlist.add_uploads(
        make_df(spark, uploads, schemas.TRACKER_UPLOADS), warehouse
    )
    assert collect_sorted_tuples(rejected_df) == [
        (1, "N1"),
        (2, None),
        (3, "N3"),
        (4, "N3"),
    ]
    assert collect_sorted_tuples(warehouse.plane_tracker()) == [
        ("N1", True),
        ("N5", None),
    ]


def test_late_change_does_not_restore_deleted_entry_or_overwrite_reupload(
    spark, warehouse
):
    delete_df = make_tracker_changes_df(
        spark, (2, "N1", None, True, at(9)), (3, None, True, False, at())
    )
    late_df = make_tracker_changes_df(spark, (1, "N1", False, False, at()))
    assert [watchlist.apply_changes(df, warehouse) for df in (delete_df, late_df)] == [
        1,
        0,
    ]
    assert collect_sorted_tuples(warehouse.plane_tracker()) == []

    watchlist.add_uploads(
        make_df(spark, [(1, "N1", True)], schemas.TRACKER_UPLOADS), warehouse
    )
    assert watchlist.apply_changes(delete_df.union(late_df), warehouse) == 0
    assert collect_sorted_tuples(warehouse.plane_tracker()) == [("N1", True)]
