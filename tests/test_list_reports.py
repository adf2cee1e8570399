"""Tests for list reports, with hand-computed expected rows. A00001 is N1, A00002 is N1A and A0025A is N10."""

from datetime import date, datetime

from pytest import approx

from skyledger.plans import lists, views
from tests.support import NM_PER_DEGREE, ONE_MICROSECOND, at, make_message


def make_flight_entry(log_id, tail, start, end, pilot=None):
    return log_id, tail, pilot, start, end


def test_flight_summary_excludes_boundary_messages_and_implausible_legs(report):
    lon_by_minute = {0: 179.8, 1: 179.9, 2: -180.0, 3: -179.9, 4: 0.0, 10: -179.8}
    messages = [
        make_message("A00001", at(n), lat=0.0, lon=lon, altitude=n)
        for n, lon in lon_by_minute.items()
    ]
    actual = report(
        lists.logged_flight_summary,
        "log_id messages first_seen last_seen max_altitude flown_nm",
        squitters=[*messages, messages[1]],
        flight_log=[
            make_flight_entry(1, "N1", at(), at(10)),
            make_flight_entry(2, "n1", at(), at(10)),
        ],
    )
    assert actual == [
        (1, 5, at(1), at(4), 4, approx(0.2 * NM_PER_DEGREE)),
        (2, 0, *[None] * 3, 0),
    ]


def test_log_view_joins_message_once_per_flight_regardless_of_duration(report):
    half_durations = [0.1, 12, 13, 384, 385, 12_288, 12_289]
    entries = [
        make_flight_entry(n, "N1", at(hours=-hours), at(hours=hours))
        for n, hours in enumerate(half_durations)
    ]
    entries += [
        make_flight_entry(8, "N1", datetime.min, datetime.max),
        make_flight_entry(9, "N1", at(), datetime.max),
    ]
    actual = report(
        views.log_view,
        "n_num",
        squitters=[make_message("A00001", at())],
        flight_log=entries,
    )
    assert len(actual) == 8


def test_pilot_hours_splits_by_month_and_merges_overlaps(report):
    def offset_from_april_start(hours):
        return at(days=23, hours=2 + hours)

    entries = [
        make_flight_entry(
            1, "N1", offset_from_april_start(-2), offset_from_april_start(1), " Kim"
        ),
        make_flight_entry(
            2, "N2", offset_from_april_start(-3), offset_from_april_start(0), "KIM "
        ),
        make_flight_entry(
            3, None, offset_from_april_start(-3), offset_from_april_start(0), "kim"
        ),
        make_flight_entry(
            4, "N3", offset_from_april_start(5), offset_from_april_start(5), "kim"
        ),
        make_flight_entry(
            5, "N4", offset_from_april_start(1), offset_from_april_start(2), " "
        ),
    ]
    columns = "pilot month_start flights tail_numbers hours"
    actual = report(lists.pilot_hours, columns, flight_log=entries)
    assert actual == [
        ("kim", date(2025, 3, 1), 3, 2, 3.0),
        ("kim", date(2025, 4, 1), 1, 1, 1.0),
    ]


def test_audit_distinguishes_adjacent_from_overlapping_entries(report):
    entries = [
        make_flight_entry(1, "N1", at(), at(10)),
        make_flight_entry(2, "N1", at(10), at(20)),
        make_flight_entry(3, "N1", at(20) - ONE_MICROSECOND, at(30)),
        make_flight_entry(4, "N1 ", at(5), at(5)),
        make_flight_entry(5, None, None, None),
    ]
    messages = [make_message("A00001", at(minute)) for minute in (5, 10, 20)]
    assert report(
        lists.flight_log_audit, "log_id problem", flight_log=entries, squitters=messages
    ) == [
        (2, "overlap"),
        (2, "unheard"),
        (3, "overlap"),
        (4, "bad_tail"),
        (4, "no_duration"),
        (5, "bad_tail"),
        (5, "no_start"),
        (5, "open"),
    ]


def test_tail_repair_ranks_by_edit_distance_then_times_heard(report):
    logged_tails = ["n-1", "N1B", "N1", "N100", "1N", None]
    messages = [make_message("A00001", at(1))] * 3 + [
        make_message("a00002", at(n)) for n in (1, 2, 9)
    ]
    actual = report(
        lists.flight_log_tail_repair,
        "log_id candidates proposed_tail edits times_heard",
        flight_log=[
            make_flight_entry(n, tail, at(), at(9))
            for n, tail in enumerate(logged_tails)
        ],
        squitters=[*messages, make_message("ADF7C8", at(1))],
    )
    no_match = (0, None, None, None)
    assert actual == [
        (0, 2, "N1", 0, 1),
        (1, 2, "N1A", 1, 2),
        (3, *no_match),
        (4, *no_match),
    ]


def test_unlogged_flights_excludes_sessions_with_any_logged_message(report):
    messages = [make_message("A00001", at(minute)) for minute in (0, 15, 40, 40, 50)]
    entries = [
        make_flight_entry(1, "N1", at(14), at(40)),
        make_flight_entry(2, "N1", at(45), None),
    ]
    actual = report(
        lists.unlogged_flights,
        "aircraft session_start session_end n_num messages",
        squitters=[*messages, make_message("A00002", at())],
        flight_log=entries,
    )
    assert actual == [("A00001", at(40), at(50), "N1", 3)]


def test_open_flight_matches_session_within_one_hour_inclusive(report):
    start_times = [at() - ONE_MICROSECOND, at(), at(65), at(70), at(100), None]
    actual = report(
        lists.open_flight_closure,
        "log_id proposed_end",
        squitters=[make_message("A00001", at(minute)) for minute in (60, 70, 100)],
        flight_log=[
            make_flight_entry(n, "N1", start, None)
            for n, start in enumerate(start_times)
        ],
    )
    assert actual == [(0, None), (1, at(70)), (2, at(70)), (3, at(100)), (4, None)]


def test_watchlist_status_reports_latest_valid_position(report):
    positions = [(119, 1.0, 9.0), (119, 2.0, 3.0), (120, 91.0, 0.0)]
    messages = [
        make_message("A00001", at(minute), lat=lat, lon=lon)
        for minute, lat, lon in positions
    ]
    actual = report(
        lists.watchlist_status,
        "active messages days_seen last_seen position_time lat lon",
        squitters=[*messages, make_message("A00001", None)],
        plane_tracker=[("N1", False), ("n1", True)],
    )
    assert actual == [
        (False, 3, 2, at(120), at(119), 2.0, 3.0),
        (True, 0, 0, *[None] * 4),
    ]


def test_watchlist_change_takes_effect_at_its_timestamp(report):
    changes = [(1, "N1", True, True, at(10)), (3, "N1", True, False, at(20))]
    changes += [
        (2, "N1", False, False, at(20)),
        (4, "N1", None, False, at(30)),
        changes[1],
    ]
    times = [at(10) - ONE_MICROSECOND, at(10), at(20), at(30) - ONE_MICROSECOND, at(30)]
    actual = report(
        lists.tracked_planes_as_of,
        "parsed_time change_id",
        squitters=[make_message("A00001", time) for time in times],
        plane_tracker=[("N1", True)],
        tracker_changes=changes,
    )
    assert actual == [(times[0], None), (times[2], 3), (times[3], 3)]


def test_fleet_utilization_counts_distinct_tails_per_owner(report):
    fleet = [("N1", "a"), ("N1", "a"), ("N10", "a"), ("N1", None), (None, "b")]
    messages = [
        *(make_message("a00001", at(n)) for n in (0, 15, 31)),
        make_message("ADF7C8", at()),
    ]
    columns = "owner_name tail_numbers heard sessions hours_in_view"
    actual = report(lists.fleet_utilization, columns, fleet=fleet, squitters=messages)
    assert actual == [(None, 1, 1, 2, 0.25), ("a", 2, 1, 2, 0.25), ("b", 0, 0, 0, 0.0)]


def test_tail_collisions_include_only_addresses_just_outside_us_range(report):
    addresses = ["A00000", "ADF7C7", "ADF7C8", "adf7c8", "a0025a", "B00000"]
    actual = report(
        lists.tail_number_collisions,
        "aircraft n_num messages true_address true_messages watched logged",
        squitters=[make_message(address, None) for address in addresses],
        plane_tracker=[("N10", True), ("N", None)],
        flight_log=[make_flight_entry(1, "N", None, None)],
    )
    assert actual == [
        ("A00000", "N", 1, None, 0, False, True),
        ("ADF7C8", "N10", 2, "A0025A", 1, True, False),
    ]


def test_callsign_mismatch_flags_only_other_valid_tail_numbers(report):
    callsign_pairs = [
        ("A00001", callsign) for callsign in (" n1 ", "N2", "n2  ", "N0", "UAL1")
    ] + [("ADF7C8", "N10")]
    actual = report(
        lists.callsign_tail_mismatch,
        "callsign n_num_strict messages first_seen last_seen",
        squitters=[
            make_message(aircraft, at(n), callsign=callsign)
            for n, (aircraft, callsign) in enumerate(callsign_pairs)
        ],
    )
    assert actual == [("N10", None, 1, at(5), at(5)), ("N2", "N1", 2, at(1), at(2))]


def test_aircraft_are_grouped_transitively_by_shared_valid_callsigns(report):
    callsigns = {
        "C": ["X1"],
        "b": ["x1 ", "Y2"],
        "A": ["Y2", "1Z", "Q"],
        "D": ["1Z", "Q", "ABCDEFGH"],
    }
    messages = [
        make_message(aircraft, at(), callsign=callsign)
        for aircraft in callsigns
        for callsign in callsigns[aircraft]
    ]
    actual = report(
        lists.callsign_sharing_groups,
        "aircraft group_id group_size callsigns",
        squitters=[*messages, make_message("E", at(), callsign="ABCDEFGHI")],
    )
    assert actual == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 1),
    ]
