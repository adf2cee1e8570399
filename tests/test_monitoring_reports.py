"""Tests for receiver and traffic reports, using synthetic messages and hand-computed results."""

import math
from datetime import date

from pytest import approx

from skyledger.plans import monitoring
from tests.support import NM_PER_DEGREE, ONE_MICROSECOND, at, make_message


def date_at(day_offset):
    return at(days=day_offset).date()


def test_receiver_range_groups_by_floored_sector_and_altitude_band(report):
    positions = [
        (41, 0),
        (41, 9999),
        (44, 5),
        (39, -1),
        (39, 10_000),
        (40, 0),
        (45, 0),
        (41, None),
    ]
    messages = [
        make_message(None, None, lat=lat, lon=-105.0, altitude=altitude)
        for lat, altitude in positions
    ]
    messages.append(make_message(None, None, lat=41.0, lon=-105.000001, altitude=0))
    one_degree, two_degrees, four_degrees = (
        approx(degrees * NM_PER_DEGREE) for degrees in (1, 2, 4)
    )
    columns = "sector altitude_band positions max_nm mean_nm"
    assert report(monitoring.receiver_range, columns, squitters=messages) == [
        (0, 0, 3, four_degrees, two_degrees),
        (180, -10_000, 1, one_degree, one_degree),
        (180, 10_000, 1, one_degree, one_degree),
        (350, 0, 1, one_degree, one_degree),
    ]


def test_feed_outages_returns_one_row_per_gap_over_five_minutes(report):
    times = [
        at(),
        at(5),
        at(5),
        at(10) + ONE_MICROSECOND,
        at(10, days=3) + ONE_MICROSECOND,
        None,
    ]
    messages = [make_message(None, time) for time in times]
    columns = "silent_from silent_until silent_seconds"
    actual = report(monitoring.feed_outages, columns, squitters=messages)
    assert actual == [(*times[2:4], 300.000001), (*times[3:5], 259_200.0)]


def test_offline_time_is_measured_from_latest_end_of_earlier_connections(report):
    reads = [(1, 1, b"ab", at()), (2, 1, b"c\n", at(8)), (3, 1, b"", at(9))]
    reads += [reads[0], (4, 2, b"d\n", at(1)), (5, 3, b"e", at(10))]
    columns = "connection_id reads bytes cut_reads closed_by_receiver seconds_offline"
    assert report(monitoring.connection_log, columns, feed_reads=reads) == [
        (1, 3, 4, 1, True, None),
        (2, 1, 2, 0, False, 0.0),
        (3, 1, 1, 1, False, 60.0),
    ]


def test_message_is_late_when_offset_exceeds_lower_median_by_over_a_minute(report):
    generated_times = [
        "22:30:00.500000",
        "22:29:50.000000",
        "22:28:50.000000",
        "22:28:49.999999",
    ]
    messages = [
        make_message(None, at(30), generated_date=date_at(0), generated_time=time)
        for time in [*generated_times, "24:00:00.000000", "22:30:00", None]
    ]
    columns = "hour_start messages median_offset min_offset max_offset late_messages"
    actual = report(monitoring.clock_offsets, columns, squitters=messages)
    assert actual == [(at(), 4, 10.0, -0.5, 70.000001, 1)]


def test_field_profile_covers_all_fields_and_treats_nan_as_missing(report):
    messages = [
        make_message(None, None, lat=lat) for lat in (99.0, 99.0, -1.0, math.nan, None)
    ]
    columns = "filled field_name transmission_type messages distinct_values min_value max_value"
    *empty_profiles, lat_profile = report(
        monitoring.field_profile, columns, squitters=messages
    )
    assert lat_profile == (3, "lat", None, 5, 2, -1.0, 99.0)
    assert [row[2:] for row in empty_profiles] == [(None, 5, 0, None, None)] * 10


def test_hourly_traffic_includes_every_hour_of_days_with_traffic(report):
    addresses = ["A00000", "A00001", "a00001", "ADF7C7", "ADF7C8", "A0001", "", None]
    messages = [
        make_message(address, at(60) - ONE_MICROSECOND, lat=90.0, lon=0.0)
        for address in addresses
    ]
    messages += [
        make_message("A", at(60, days=2), lat=90.1, lon=0.0),
        make_message("A", None),
    ]
    columns = "hour_start messages positions aircraft_count us_aircraft_count"
    actual = report(monitoring.hourly_traffic, columns, squitters=messages)
    assert [row[0] for row in actual] == [
        at(days=d, hours=h) for d in (0, 2) for h in range(-22, 2)
    ]
    nonzero_hours = [row for row in actual if row[1:] != (0, 0, 0, 0)]
    assert nonzero_hours == [(at(), 8, 8, 5, 2), (at(60, days=2), 1, 0, 1, 0)]


def test_peak_can_be_instantaneous_or_start_at_midnight(report):
    minutes = {"A": [110, 125], "B": [115, 121], "C": [105, 115], "D": [130]}
    messages = [
        make_message(aircraft, at(n)) for aircraft in minutes for n in minutes[aircraft]
    ]
    columns = "date_seen peak_aircraft peak_time"
    actual = report(monitoring.peak_aircraft_in_view, columns, squitters=messages)
    assert actual == [(date_at(0), 3, at(115)), (date_at(1), 2, at(120))]


def test_top_operators_returns_top_ten_and_breaks_ties_by_code(report):
    callsigns = [f"{letter * 3}1" for letter in "ABCDEFGHIJK"] + [
        " kkk2",
        "KKK2",
        "AA1",
        "AAAA1",
    ]
    messages = [make_message("A", at(), callsign=callsign) for callsign in callsigns]
    columns = "place operator_code flights aircraft_count"
    actual = report(monitoring.top_operators, columns, squitters=messages)
    assert actual == [
        (1, "KKK", 2, 1),
        *((n, x * 3, 1, 1) for n, x in enumerate("ABCDEFGHI", 2)),
    ]


def test_back_after_week_requires_gap_of_at_least_seven_days(report):
    days = {"A": [0, 7], "a": [7], "B": [1, 7], "C": [7]}
    messages = [
        make_message(aircraft, at(days=n)) for aircraft in days for n in days[aircraft]
    ]
    columns = "date_seen new_aircraft returning_aircraft back_after_week total_aircraft"
    actual = report(monitoring.new_and_returning_aircraft, columns, squitters=messages)
    assert actual == [
        (date_at(0), 1, 0, 0, 1),
        (date_at(1), 1, 0, 0, 2),
        (date_at(7), 1, 2, 1, 3),
    ]


def test_longest_streak_ties_are_broken_by_earliest_start(report):
    days = [
        date(1970, 1, 1),
        date_at(23),
        date_at(24),
        date_at(24),
        date_at(26),
        date_at(27),
        None,
    ]
    messages = [make_message("A00001", None, generated_date=day) for day in days]
    columns = "n_num days_seen streaks longest_streak streak_start"
    assert report(monitoring.visit_streaks, columns, squitters=messages) == [
        ("N1", 5, 3, 2, date_at(23))
    ]
