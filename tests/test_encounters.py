"""Tests for close approach detection on high-frequency reports, against a brute-force baseline."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from skyledger.analytics.encounters import (
    SeparationThreshold,
    close_approaches,
    find_first_last_nearest_pairs,
)
from skyledger.operators.box_search import Boxes
from skyledger.schemas import ARCHIVE
from tests.support import (
    make_arrow_table,
    at,
    make_df,
    haversine_nm,
    make_message,
    collect_sorted_tuples,
)

# Trajectories of the second aircraft: fraction of time elapsed -> (lat, lon, altitude in feet).
PATHS = {
    "abreast": lambda t, rng: (0.008 + t / 20, t / 20, 100),
    "crossing": lambda t, rng: (0.05 - t / 20, t / 20, int(1500 - 2000 * t)),
    "erratic": lambda t, rng: (
        rng.gauss(0, 0.03),
        rng.gauss(0, 0.03),
        rng.randint(0, 2000),
    ),
    "hovering": lambda t, rng: (0.02, 0.02, 500),
}


def make_reports_around_midnight(path, count):
    rng = random.Random(0)

    def make_reports(aircraft, trajectory):
        fractions = sorted(rng.random() for _ in range(count))
        positions = (
            dict(zip(("lat", "lon", "altitude"), trajectory(t, rng))) for t in fractions
        )
        return [
            make_message(aircraft, at(119.75 + t / 2), **position)
            for t, position in zip(fractions, positions)
        ]

    return make_reports("A", lambda t, rng: (t / 20, t / 20, 0)), make_reports(
        "B", PATHS[path]
    )


@pytest.mark.parametrize("path", PATHS)
def test_close_approaches_matches_brute_force(spark, path):
    reports_a, reports_b = make_reports_around_midnight(path, 500)
    matches_by_day = defaultdict(list)
    for a, b in product(reports_a, reports_b):
        earlier, later = sorted((a["parsed_time"], b["parsed_time"]))
        if (
            later - earlier <= timedelta(seconds=10)
            and abs(a["altitude"] - b["altitude"]) <= 500
        ):
            if (distance := haversine_nm(a["lat"], a["lon"], b["lat"], b["lon"])) <= 1:
                matches_by_day[earlier.date()].append((earlier, distance))
    assert matches_by_day
    assert collect_sorted_tuples(
        close_approaches(make_df(spark, reports_a + reports_b))
    ) == [
        (
            "A",
            "B",
            day,
            min(matches)[0],
            max(matches)[0],
            pytest.approx(min(d for _, d in matches)),
        )
        for day, matches in sorted(matches_by_day.items())
    ]


@pytest.mark.parametrize("path", PATHS)
def test_comparison_count_scales_linearly(monkeypatch, path):
    original_gaps, batch_sizes = Boxes.gaps, []
    monkeypatch.setattr(
        Boxes,
        "gaps",
        lambda a, b: batch_sizes.append(len(a.low[0])) or original_gaps(a, b),
    )

    def count_comparisons(count):
        batch_sizes.clear()
        tables = (
            make_arrow_table(rows, ARCHIVE)
            for rows in make_reports_around_midnight(path, count)
        )
        tracks = (
            table.select(["parsed_time", "lat", "lon", "altitude"]) for table in tables
        )
        find_first_last_nearest_pairs(
            *(track.to_struct_array().combine_chunks() for track in tracks),
            SeparationThreshold(),
        )
        return sum(batch_sizes)

    assert all(
        count_comparisons(count) < 50 * count for count in (2_000, 4_000, 8_000, 16_000)
    )
