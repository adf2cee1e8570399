"""Test the sequential track algorithms against unchunked reference implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.analytics import filters, simplification, tracker
from skyledger.analytics.shared_addresses import split_tracks
from skyledger.operators import pieces
from tests.support import (
    RECEIVER,
    at,
    make_df,
    haversine_nm,
    make_message,
    sample_data,
    collect_sorted_tuples,
)

SINGLE_CHUNK_SIZE = 100_000


@pytest.fixture(scope="module")
def rows():
    """Return sample data plus a synthetic flight with outliers, time ties, duplicates and gaps."""
    rng, minute, messages = random.Random(0), 0.0, []
    for step in range(400):
        minute += rng.choice([0, 0.05, 0.1, 0.5]) + {150: 14.5, 300: 16}.get(step, 0)
        is_corrupt = rng.random() < 0.15 or 200 <= step < 206
        true_lat = 40 + math.sin(minute / 5) / 9
        lat = rng.choice([10.0, 45.0, 91.0, None, math.nan]) if is_corrupt else true_lat
        altitude = (
            rng.choice([None, 90_000, -(2**31)])
            if is_corrupt
            else int(7000 + 90 * minute)
        )
        messages.append(
            make_message(
                "a00001", at(minute), lat=lat, lon=minute / 99, altitude=altitude
            )
        )
    messages += messages[::7] + [
        make_message(None, at(), lat=1.0, lon=1.0),
        make_message("B", None, altitude=1),
    ]
    return (
        messages
        + pq.read_table(f"{sample_data('sf0.001')}/squitters.parquet").to_pylist()
    )


def compute_expected_sessions(rows, value_fn):
    """Map (aircraft, session_start) to the minimum non-null value per timestamp, in time order."""
    values_by_aircraft = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row["hex_ident"] and row["parsed_time"]:
            values_by_aircraft[row["hex_ident"].upper()][row["parsed_time"]].append(
                value_fn(row)
            )
    sessions = defaultdict(list)
    for aircraft, values_by_time in values_by_aircraft.items():
        prev_time = None
        for time, values in sorted(values_by_time.items()):
            if prev_time is None or time - prev_time > timedelta(minutes=15):
                start = time
            prev_time = time
            if non_null_values := [value for value in values if value is not None]:
                sessions[aircraft, start].append((time, min(non_null_values)))
    return sessions


def position(row):
    lat, lon = row.get("lat"), row.get("lon")
    return (
        (lat, lon)
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180
        else None
    )


def is_flyable(earlier, later):
    hours = (later[0] - earlier[0]) / timedelta(hours=1)
    return haversine_nm(*earlier[1], *later[1]) <= 1 + 1000 * hours


@pytest.mark.parametrize("piece_points", [SINGLE_CHUNK_SIZE, 7])
def test_outlier_filter(spark, rows, piece_points):
    expected = []
    for (aircraft, start), fixes in compute_expected_sessions(rows, position).items():
        kept_flags, last_kept = [], None
        for fix in fixes:
            is_kept = (
                not kept_flags
                or kept_flags[-3:] == [False] * 3
                or is_flyable(last_kept, fix)
            )
            last_kept = fix if is_kept else last_kept
            kept_flags.append(is_kept)
            expected.append((aircraft, fix[0], start, *fix[1], is_kept))
    assert collect_sorted_tuples(
        filters.flag_outliers(make_df(spark, rows), piece_points)
    ) == sorted(expected)


def test_non_converging_filter_checkpoint_count_is_independent_of_session_length(
    spark, monkeypatch
):
    materialize = pieces.materialize

    def count_checkpoints(num_points):
        monkeypatch.setattr(pieces, "materialize", Mock(wraps=materialize))
        scattered_rows = [
            make_message("A", at(seconds=n), lat=0.0, lon=n % 90)
            for n in range(num_points)
        ]
        # The duplicate row shortens one chunk, which shifts all later chunks.
        flagged_df = filters.flag_outliers(
            make_df(spark, scattered_rows + scattered_rows[:1]), 7
        )
        expected = [(at(seconds=n), n % 4 == 0) for n in range(num_points)]
        assert collect_sorted_tuples(flagged_df, "parsed_time", "kept") == expected
        return pieces.materialize.call_count

    assert count_checkpoints(1_000) == count_checkpoints(10_000)


def test_session_of_duplicates_fits_in_one_chunk(spark):
    duplicates_df = make_df(spark, [make_message("A", at(), lat=1.0, lon=1.0)] * 50)
    assert collect_sorted_tuples(filters.flag_outliers(duplicates_df, 7), "kept") == [
        (True,)
    ]


@pytest.mark.parametrize("piece_points", [SINGLE_CHUNK_SIZE, 60])
def test_altitude_smoothing(spark, rows, piece_points):
    expected = []
    readings = [row for row in rows if row.get("altitude") is not None]
    for (aircraft, _), series in compute_expected_sessions(
        readings, lambda row: row["altitude"]
    ).items():
        state = np.array([series[0][1], 0.0])
        covariance = np.diag([625.0, 2500.0])
        expected.append((aircraft, *series[0], state[0], 0, False))
        for (prev_time, _), (time, measurement) in pairwise(series):
            dt = (time - prev_time).total_seconds()
            transition = np.array([[1, dt], [0, 1]])
            process_noise = 4 * np.array([[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]])
            state = transition @ state
            covariance = transition @ covariance @ transition.T + process_noise
            innovation = measurement - state[0]
            variance = covariance[0, 0] + 625
            is_spike = abs(innovation) > 10 * math.sqrt(variance)
            if not is_spike:
                gain = covariance[:, 0] / variance
                state = state + gain * innovation
                covariance = covariance - np.outer(gain, covariance[0])
            expected.append(
                (aircraft, time, measurement, state[0], round(60 * state[1]), is_spike)
            )

    actual = collect_sorted_tuples(
        filters.smooth_altitudes(make_df(spark, rows), piece_points)
    )
    assert any(row[-1] for row in actual)
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-9), *row[4:])
        for row in sorted(expected)
    ]


def test_dense_readings_checkpoint_count_is_independent_of_session_length(
    spark, monkeypatch
):
    materialize = pieces.materialize
    piece_points = 15_000

    def count_checkpoints(num_chunks):
        readings_df = spark.range(num_chunks * piece_points).selectExpr(
            "'A' AS hex_ident",
            "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 MILLISECOND AS parsed_time",
            "int(7000 + id / 100 + hash(id) % 50) AS altitude",
        )
        monkeypatch.setattr(pieces, "materialize", Mock(wraps=materialize))
        chunked = (
            filters.smooth_altitudes(readings_df, piece_points)
            .toArrow()
            .sort_by("parsed_time")
        )
        checkpoint_count = pieces.materialize.call_count
        unchunked = (
            filters.smooth_altitudes(readings_df, 10**6)
            .toArrow()
            .sort_by("parsed_time")
        )
        np.testing.assert_allclose(
            chunked["smoothed"], unchunked["smoothed"], rtol=1e-12
        )
        return checkpoint_count

    assert count_checkpoints(8) == count_checkpoints(32) <= 9


def distance_to_segment(point, start, end):
    point, start, end = (
        np.array([46 * lon, 60 * lat]) for _, (lat, lon) in (point, start, end)
    )
    chord = end - start
    fraction = (
        np.clip((point - start) @ chord / (chord @ chord), 0, 1) if chord.any() else 0
    )
    return np.linalg.norm(point - start - fraction * chord)


def count_retained_inner_points(fixes):
    distances = [distance_to_segment(fix, fixes[0], fixes[-1]) for fix in fixes]
    split_index = int(np.argmax(distances))
    if distances[split_index] <= 0.1:
        return 0
    return (
        1
        + count_retained_inner_points(fixes[: split_index + 1])
        + count_retained_inner_points(fixes[split_index:])
    )


@pytest.mark.parametrize(
    ("piece_points", "allowance"), [(SINGLE_CHUNK_SIZE, 1), (100, 1.25)]
)
def test_simplification_stays_within_tolerance_and_point_limit(
    spark, rows, piece_points, allowance
):
    loop_rows = [
        make_message("LOOP", at(n), lat=lat, lon=0.0)
        for n, lat in enumerate([0.0, 0.0, 1.0, 0.0])
    ]
    messages_df = make_df(spark, rows + loop_rows)
    retained = set(
        collect_sorted_tuples(
            simplification.simplify(messages_df, RECEIVER, piece_points=piece_points)
        )
    )
    reference_count = matched_count = 0
    for (aircraft, start), fixes in compute_expected_sessions(
        rows + loop_rows, position
    ).items():
        retained_indices = [
            n
            for n, (time, fix) in enumerate(fixes)
            if (aircraft, time, start, *fix) in retained
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(fixes) - 1)
        for first, last in pairwise(retained_indices):
            segment = fixes[first], fixes[last]
            assert all(
                distance_to_segment(fix, *segment) <= 0.1 for fix in fixes[first:last]
            )
        reference_count += min(len(fixes), 2) + count_retained_inner_points(fixes)
        matched_count += len(retained_indices)
    assert matched_count == len(retained) <= allowance * reference_count


def test_simplification_drops_redundant_chunk_boundary_points(spark):
    long_sessions_df = spark.range(35_000).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 SECOND AS parsed_time",
        "id / 1e4 AS lon",
        "stack(2, 'STRAIGHT', 0D, 'BENT', abs(id - 12345) / 1e4) AS (hex_ident, lat)",
    )
    retained = collect_sorted_tuples(
        simplification.simplify(long_sessions_df, RECEIVER), "aircraft", "lon"
    )
    assert [lon for _, lon in retained] == [0, 1.2345, 3.4999, 0, 3.4999]


def test_simplification_checkpoint_count_is_bounded_for_worst_case_zigzag(
    spark, monkeypatch
):
    monkeypatch.setattr(
        simplification, "materialize", Mock(wraps=simplification.materialize)
    )
    zigzag_rows = [
        make_message("A", at(seconds=n), lat=(-1) ** n * n / 99, lon=n / 9)
        for n in range(400)
    ]
    simplified_df = simplification.simplify(
        make_df(spark, zigzag_rows), RECEIVER, piece_points=200
    )
    assert simplified_df.count() == 400 and simplification.materialize.call_count < 15


@pytest.mark.parametrize("piece_points", [SINGLE_CHUNK_SIZE, 16])
@pytest.mark.parametrize("altitudes", [(10_000, 30_000), (None, None)])
def test_crossing_aircraft_with_shared_address_get_separate_tracks(
    spark, altitudes, piece_points
):
    def make_flight(delay, lat_step, lon_step, altitude):
        return [
            make_message(
                "A",
                at(n / 6, seconds=delay),
                lat=lat_step * n,
                lon=lon_step * n,
                altitude=altitude,
            )
            for n in range(-20, 21)
        ]

    flights = make_flight(0, 0.0, 1 / 60, altitudes[0]), make_flight(
        3, 1 / 60, 0.0, altitudes[1]
    )
    times_by_track = defaultdict(list)
    for row in sorted(
        split_tracks(make_df(spark, flights[0] + flights[1]), piece_points).collect()
    ):
        times_by_track[row.track_id].append(row.parsed_time)
    assert sorted(times_by_track.values()) == [
        [row["parsed_time"] for row in flight] for flight in flights
    ]


def test_circling_aircraft_track_excludes_outlier():
    orbit = [
        (n * 30_000_000, math.sin(n / 2) / 30, math.cos(n / 2) / 30, 0.0)
        for n in range(12)
    ]
    outlier = (62_000_000, *orbit[8][1:])
    anchors, _ = tracker.follow_tracks(sorted([*orbit, outlier]), None)
    assert sorted(map(anchors.count, set(anchors))) == [1, 12]


def test_track_comparisons_scale_linearly_for_scattered_fixes(monkeypatch):
    rng = random.Random(0)
    original_misfit = tracker.Track.misfit
    comparisons = []
    monkeypatch.setattr(
        tracker.Track,
        "misfit",
        lambda *args: comparisons.append(1) or original_misfit(*args),
    )
    for num_fixes in (2_000, 8_000):
        comparisons.clear()
        fixes = [
            (n * 1000, rng.uniform(35, 45), rng.uniform(0, 10), 0.0)
            for n in range(num_fixes)
        ]
        anchors, _ = tracker.follow_tracks(fixes, None)
        assert len(set(anchors)) > 0.8 * num_fixes and len(comparisons) < 4 * num_fixes


@pytest.mark.parametrize("piece_points", [SINGLE_CHUNK_SIZE, 16])
def test_shared_address_tracks_are_split_and_classified(spark, piece_points):
    eastbound = [
        make_message("A1", at(seconds=10 * n), lat=40.0, lon=-105 + n / 50)
        for n in range(40)
    ]
    westbound = [
        make_message("a1", at(seconds=15 * n), lat=40.2, lon=-104.2 - n / 40)
        for n in range(30)
    ]
    outlier = [make_message("A1", at(seconds=101), lat=-33.0, lon=0.0)]
    other_aircraft = [make_message("B2", at(n), lat=40.0, lon=-105.0) for n in range(6)]
    groups = [
        (eastbound, "shared"),
        (westbound, "shared"),
        (outlier, "stray"),
        (other_aircraft, "sole"),
    ]
    invalid_rows = [
        make_message("A1", at(), lat=99.0, lon=0.0),
        make_message("A1", None, lat=1.0, lon=1.0),
    ]
    messages_df = make_df(
        spark, [row for group, _ in groups for row in group] * 2 + invalid_rows
    )

    fixes_by_track = defaultdict(list)
    for row in sorted(split_tracks(messages_df, piece_points).collect()):
        track_key = row.track_id, row.track_points, row.track_kind
        fixes_by_track[track_key].append((row.parsed_time, row.lat, row.lon))
    assert sorted(
        (fixes, num_points, kind)
        for (_, num_points, kind), fixes in fixes_by_track.items()
    ) == sorted(
        (
            [(row["parsed_time"], row["lat"], row["lon"]) for row in group],
            len(group),
            kind,
        )
        for group, kind in groups
    )


def test_every_valid_position_is_assigned_to_a_flyable_track(spark, rows):
    fixes_by_track = defaultdict(list)
    for row in sorted(split_tracks(make_df(spark, rows)).collect()):
        fixes_by_track[row.track_id].append(
            (row.parsed_time, (row.lat, row.lon), row.aircraft)
        )
    assert all(
        is_flyable(*leg) for fixes in fixes_by_track.values() for leg in pairwise(fixes)
    )
    reports = {
        (r["parsed_time"], position(r), (r["hex_ident"] or "").upper()) for r in rows
    }
    assert sorted(fix for fixes in fixes_by_track.values() for fix in fixes) == sorted(
        filter(all, reports)
    )
