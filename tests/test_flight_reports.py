"""Tests for flight and track reports, with hand-computed expected rows. Minute 120 is midnight."""

from pytest import approx

from skyledger.plans import flights, tracks
from tests.support import NM_PER_DEGREE, ONE_MICROSECOND, at, make_message

AIRFIELDS = [(2, "twin", 0.0, 0.0), (1, "home", 0.0, 0.0), (3, "away", 0.0, 1.0)]


def make_state_readings(aircraft, minute, states, lon):
    """Build readings one minute apart ('g' = ground, 'a' = airborne), with the third at `minute`."""
    return [
        make_message(
            aircraft,
            at(minute + offset),
            is_on_ground=-(state == "g"),
            lat=0.0,
            lon=lon,
        )
        for offset, state in enumerate(states, -2)
    ]


def test_session_continues_across_midnight_and_exact_fifteen_minute_gap(report):
    messages = [
        make_message("a00001", at(110), callsign=" b ", altitude=9),
        make_message("A00001", at(110), callsign="Z"),
        make_message("A00001", at(125), callsign="  ", altitude=-1),
        make_message("A00001", at(140) + ONE_MICROSECOND),
        make_message("", at()),
    ]
    columns = (
        "session_start session_end n_num messages callsign min_altitude max_altitude"
    )
    assert report(flights.sighting_sessions, columns, squitters=messages) == [
        (at(110), at(125), "N1", 3, "b", -1, 9),
        (
            at(140) + ONE_MICROSECOND,
            at(140) + ONE_MICROSECOND,
            "N1",
            1,
            None,
            None,
            None,
        ),
    ]


def test_last_state_uses_latest_valid_value_per_field(report):
    messages = [
        make_message("A", at(), squawk=7, altitude=99, lat=1.0, lon=9.0, callsign="x "),
        make_message("A", at(), lat=2.0, lon=3.0),
        make_message("a", at(days=9), altitude=1, lat=5.0, lon=181.0, callsign=" "),
        make_message("A", at(days=9), altitude=2),
    ]
    columns = "messages last_seen callsign altitude squawk track lat lon"
    actual = report(flights.aircraft_last_state, columns, squitters=messages)
    assert actual == [(4, at(days=9), "x", 2, 7, None, 2.0, 3.0)]


def test_state_vector_lookback_is_five_minutes_inclusive(report):
    times = [at() - ONE_MICROSECOND, at(), at(5), at(5), at(5) + ONE_MICROSECOND]
    messages = [make_message("A", time, lat=1.0, lon=1.0) for time in times]
    messages += [make_message("A", at(), squawk=code, altitude=9) for code in (2, 1)]
    actual = report(
        flights.state_vectors, "parsed_time squawk altitude", squitters=messages
    )
    assert actual == list(zip(times, [None, 2, 2, 2, None], [None] * 5))


def test_movements_require_two_readings_per_state_and_match_airfields_within_five_nm(
    report,
):
    messages = make_state_readings("A", 0, "ggaa", 0.083) + make_state_readings(
        "B", 0, "aagg", 0.084
    )
    messages += (
        make_state_readings("C", 0, "ggagg", 0.0)
        + make_state_readings("D", 0, "gg", 0.0)
        + make_state_readings("D", 17, "aa", 0.0)
    )
    messages += make_state_readings("E", 0, "gg", 1.0) + make_state_readings(
        "E", 16, "aa", 1.0
    )
    columns = "aircraft event_time movement airfield_id"
    assert report(
        flights.takeoffs_and_landings, columns, squitters=messages, airfields=AIRFIELDS
    ) == [
        ("A", at(), "takeoff", 1),
        ("B", at(), "landing", None),
        ("E", at(14), "takeoff", 3),
    ]


def test_routes_include_flights_up_to_three_hours(report):
    messages = []
    for aircraft, minutes, lon in [
        ("A", 31, 1.0),
        ("B", 180, 1.0),
        ("C", 181, 1.0),
        ("D", 9, 5.0),
    ]:
        messages += make_state_readings(aircraft, 0, "ggaa", 0.0) + make_state_readings(
            aircraft, minutes, "aagg", lon
        )
    columns = "origin_id destination_id flights aircraft_count median_minutes"
    actual = report(
        flights.airfield_routes, columns, squitters=messages, airfields=AIRFIELDS
    )
    assert actual == [(1, 3, 2, 2, 105.5)]


def test_dense_cells_cluster_diagonally_but_not_across_antimeridian(report):
    cell_counts = {
        (-1, -1): 5,
        (0, 0): 5,
        (1, 1): 4,
        (2, 2): 5,
        (0, 23039): 5,
        (0, -23040): 5,
    }
    messages = [
        make_message("AB"[n % 2], at(n), lat=y / 128, lon=x / 128, is_on_ground=1)
        for (y, x), count in cell_counts.items()
        for n in range(count)
    ]
    columns = "cell_y cell_x cells reports aircraft_count lat"
    assert report(flights.ground_site_discovery, columns, squitters=messages * 2) == [
        (-1, -1, 2, 10, 2, -1 / 256),
        (0, -23040, 1, 5, 2, 0.0),
        (0, 23039, 1, 5, 2, 0.0),
        (2, 2, 1, 5, 2, 1 / 64),
    ]


def test_phases_split_on_300_fpm_threshold_or_time_gap(report):
    rates = [
        (0, 300),
        (15, -300),
        (16, 301),
        (16, -999),
        (17, 401),
        (33, 500),
        (34, -301),
    ]
    messages = [
        make_message("A", at(minute), vertical_rate=rate) for minute, rate in rates
    ]
    columns = "phase_start phase_end phase readings mean_rate"
    assert report(flights.flight_phases, columns, squitters=messages) == [
        (at(), at(15), "level", 2, 0.0),
        (at(16), at(17), "climb", 2, 351.0),
        (at(33), at(33), "climb", 1, 500.0),
        (at(34), at(34), "descent", 1, -301.0),
    ]


def test_non_emergency_messages_do_not_end_or_extend_episode(report):
    squawks = [(0, 7700), (0, 7700), (5, 1200), (10, 7500), (15, 1200)]
    messages = [
        make_message("A00001", at(minute), squawk=code, emergency=0)
        for minute, code in squawks
    ]
    messages.append(make_message("A00001", at(20) + ONE_MICROSECOND, emergency=-1))
    columns = "episode_start episode_end n_num messages codes"
    assert report(flights.emergency_episodes, columns, squitters=messages) == [
        (at(), at(10), "N1", 3, "7500,7700"),
        (at(20) + ONE_MICROSECOND, at(20) + ONE_MICROSECOND, "N1", 1, ""),
    ]


def test_circling_requires_720_degree_sweep_and_treats_reversal_as_left_turn(report):
    headings = {
        "BACK": [0, 120, 240, 0, 120, 240, 360, 300],
        "FLIP": [0, 180, 0, 180, 0, 999],
        "SHORT": [0, 120, 240, 0, 120, 240, 359],
    }
    messages = [
        make_message(a, at(n), track=t)
        for a in headings
        for n, t in enumerate(headings[a])
    ]
    columns = "aircraft headings sweep_degrees net_degrees"
    actual = report(flights.circling_sessions, columns, squitters=messages)
    assert actual == [("BACK", 8, 720.0, 660.0), ("FLIP", 5, 720.0, -720.0)]


def test_close_approach_thresholds_are_inclusive_across_midnight_and_antimeridian(
    report,
):
    before = at(120, seconds=-4)
    after = at(120, seconds=6)
    messages = [
        make_message("B", before, lat=0.0, lon=179.995, altitude=1000),
        make_message("a", after, lat=0.0, lon=-179.995, altitude=1500),
        make_message(
            "LATE", after + ONE_MICROSECOND, lat=0.0, lon=179.995, altitude=999
        ),
        make_message("LOW", before, lat=0.0, lon=179.995, altitude=499),
        make_message("FAR", before, lat=0.0, lon=179.978, altitude=1000),
        make_message(
            "PARKED", before, lat=0.0, lon=179.995, altitude=1000, is_on_ground=1
        ),
    ]
    columns = "aircraft_a aircraft_b date_seen first_time last_time min_distance_nm"
    actual = report(flights.close_approaches, columns, squitters=messages)
    assert actual == [
        ("A", "B", before.date(), before, before, approx(NM_PER_DEGREE / 100))
    ]


def test_low_overflight_reports_closest_position_with_earliest_as_tiebreak(report):
    positions = [
        (1, 40.0, 8000),
        (2, 40.04, 1),
        (3, 40.02, 7999),
        (4, 40.02, 5),
        (30, 40.05, 5),
    ]
    messages = [
        make_message("A", at(n), lat=lat, lon=-105.0, altitude=altitude)
        for n, lat, altitude in positions
    ]
    messages.append(
        make_message("A", at(), lat=40.0, lon=-105.0, altitude=0, is_on_ground=-1)
    )
    columns = "session_start closest_time distance_nm altitude"
    actual = report(flights.low_overflights, columns, squitters=messages)
    assert actual == [(at(), at(3), approx(NM_PER_DEGREE / 50), 7999)]


def test_resampling_interpolates_gaps_up_to_five_minutes(report):
    fixes = [
        (at(0.25), 0.0),
        (at(0.25), 7.0),
        (at(5.25), 20.0),
        (at(10.25) + ONE_MICROSECOND, 0.0),
    ]
    messages = [
        make_message("A", time, lat=lat, lon=-lat)
        for time, lat in [*fixes, (at(20), 3.0)]
    ]
    actual = report(tracks.track_resample, "tick lat lon", squitters=messages)
    interpolated = [
        (at(n / 2), approx(2 * n - 1), approx(1 - 2 * n)) for n in range(1, 11)
    ]
    assert actual == [*interpolated, (at(20), 3.0, -3.0)]


def test_position_jumps_flags_both_legs_of_outlier_but_not_antimeridian_crossing(
    report,
):
    # The maximum plausible distance in three minutes is 51 nm, between 0.84 and 0.86 degrees.
    lons = [179.6, -179.56, -178.7, -179.56]
    messages = [
        make_message("A", at(3 * n), lat=0.0, lon=lon) for n, lon in enumerate(lons)
    ]
    actual = report(
        tracks.position_jumps,
        "parsed_time previous_time jump_nm",
        squitters=messages * 2,
    )
    jump_nm = approx(0.86 * NM_PER_DEGREE)
    assert actual == [(at(6), at(3), jump_nm), (at(9), at(6), jump_nm)]
