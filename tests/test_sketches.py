"""Tests comparing sketch estimates with exact results."""

import math
import random
from datetime import timedelta

from skyledger.analytics import sketches
from skyledger.jobs.summaries import aircraft_sketches, refresh_aircraft_sketches
from tests.support import (
    RECEIVER,
    at,
    make_df,
    haversine_nm,
    make_message,
    collect_sorted_tuples,
)


def test_estimates_distinct_aircraft_from_sketches_merged_across_loads(
    spark, warehouse
):
    rng = random.Random(0)
    daily_counts = {0: 1, 1: 30_000, 2: 40, 7: 9_000, 8: 3, 20: 500}
    aircraft_by_time = {
        at(days=day): set(rng.sample(range(60_000), size))
        for day, size in daily_counts.items()
    }
    rows = [
        make_message(f"{address:06x}", time)
        for time in aircraft_by_time
        for address in aircraft_by_time[time]
    ]
    uppercase_rows = [
        make_message(row["hex_ident"].upper(), row["parsed_time"]) for row in rows
    ]
    invalid_rows = [
        make_message("", at()),
        make_message(None, at()),
        make_message("A", None),
    ]

    for load_id, messages in (
        (1, rows + invalid_rows),
        (2, uppercase_rows),
        (2, uppercase_rows),
    ):
        estimates = refresh_aircraft_sketches(
            make_df(spark, messages), warehouse, load_id
        )

    for time, (day, count, *window_estimates) in zip(
        aircraft_by_time, collect_sorted_tuples(estimates), strict=True
    ):
        assert (day, count) == (time.date(), 2 * len(aircraft_by_time[time]))
        for window_days, estimate in zip((1, 7, 99), window_estimates):
            daily_sets = [
                aircraft_by_time[seen_at]
                for seen_at in aircraft_by_time
                if time - timedelta(window_days) < seen_at <= time
            ]
            exact = len(set().union(*daily_sets))
            assert abs(estimate - exact) <= 0.03 * exact
    assert all(
        len(row.sketch) < 40_000
        for row in aircraft_sketches(warehouse).read().collect()
    )


def test_range_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(0)
    lats = {at(): [40 + rng.expovariate(1) for _ in range(20_000)], at(days=1): [41.0]}
    rows = [
        make_message(None, time, lat=lat, lon=-105.0)
        for time in lats
        for lat in lats[time]
    ]
    rows += [
        make_message("A", at(), lat=91.0, lon=0.0),
        make_message("A", None, lat=1.0, lon=0.0),
    ]
    actual = collect_sorted_tuples(
        sketches.range_quantiles(make_df(spark, rows).repartition(5), RECEIVER)
    )

    for time, (day, count, *estimates) in zip(lats, actual, strict=True):
        distances = sorted(haversine_nm(*RECEIVER, lat, -105) for lat in lats[time])
        assert (day, count) == (time.date(), len(distances))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low, high = (
                distances[math.floor((quantile + rank_error) * count)]
                for rank_error in (-0.005, 0.005)
            )
            assert low - 1e-6 <= estimate <= high + 1e-6


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    heavy_hitters = {"HOT": 16_000, "EDGE": 100}
    addresses = [
        address
        for address, count in (heavy_hitters | {"UNDER": 99}).items()
        for _ in range(count)
    ]
    addresses += [f"{i:06X}" for i in range(50_000 - len(addresses))]
    messages = make_df(
        spark, [make_message(address, None) for address in [*addresses, "", None]]
    )
    expected = [
        (address, count, 50_000) for address, count in sorted(heavy_hitters.items())
    ]
    assert collect_sorted_tuples(sketches.heavy_aircraft(messages)) == expected
