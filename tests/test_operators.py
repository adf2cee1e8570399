"""Tests comparing the core operators with brute-force results."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, product

from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType

from skyledger.operators import ranking, views
from skyledger.operators.components import with_connected_component
from skyledger.operators.interval_totals import BLOCK_BITS, aggregate_by_interval
from skyledger.operators.sessions import row_count
from skyledger.operators.timeline import filter_by_neighbours, with_previous
from skyledger.schemas import FLIGHT_LOG, SQUITTERS, build_schema
from tests.support import at, make_df, make_message, collect_sorted_tuples


def integers(spark, rows, *columns):
    return make_df(spark, rows, build_schema(**dict.fromkeys(columns, LongType())))


def test_connected_components_of_long_chain_star_ring_and_isolated_node(spark):
    chain = [(node, node + 1) for node in range(299)]
    star = [(499, leaf) for leaf in range(300, 499)]
    ring = [(500, 502), (502, 501), (501, 500), (500, 502)]
    edges = integers(spark, chain + star + ring + [(503, 503)], "a", "b")
    members = defaultdict(list)
    for node, component in collect_sorted_tuples(
        with_connected_component(spark.range(505), "id", edges)
    ):
        members[component].append(node)
    bounds = [(0, 300), (300, 500), (500, 503), (503, 504), (504, 505)]
    assert sorted(members.values()) == [list(range(*span)) for span in bounds]


def test_exclusive_prefix_sum_across_blocks(spark):
    rng = random.Random(0)
    positions = sorted(rng.sample(range(-500, 500), 200))
    amounts = [rng.randint(-3, 9) for _ in positions]
    rows = [(key, *pair) for key in (1, 2) for pair in zip(positions, amounts)]
    df = integers(spark, rows, "key", "place", "amount")
    prefix_sums = ranking.with_exclusive_prefix_sum(
        df, ["key"], "place", "amount", "before", (3, 2)
    )
    assert [row[-1] for row in collect_sorted_tuples(prefix_sums)] == [
        0,
        *accumulate(amounts[:-1]),
    ] * 2


def test_exact_medians(spark):
    rng = random.Random(0)
    values = [-(2**40), -1, 0, 1, 2, 2**20 - 1, 2**20, 2**21]
    groups = {key: rng.choices(values, k=1 + key % 12) for key in range(150)}
    pairs = [(key, value) for key in groups for value in groups[key]]
    df = integers(spark, pairs, "key", "value")
    medians = ranking.compute_exact_medians(
        ranking.value_counts(df, ["key"], "value"), ["key"], "value"
    )
    assert collect_sorted_tuples(medians) == [
        (key, statistics.median_low(group), statistics.median_high(group))
        for key, group in groups.items()
    ]


def test_with_previous_finds_previous_row_across_any_time_gap(spark):
    times = [at(), at(1), at(15), at(days=400), at(1, days=400)]
    df = make_df(
        spark,
        [make_message(address, time) for address in ("A", None) for time in times],
    )
    result = with_previous(df, ["hex_ident"], ["parsed_time"])
    pairs = collect_sorted_tuples(
        result, "hex_ident", "previous.parsed_time", "parsed_time"
    )
    assert pairs == [
        (address, *pair)
        for address in (None, "A")
        for pair in zip([None, *times], times)
    ]


def test_aggregate_by_interval_at_and_around_block_boundaries(spark):
    origin = datetime.min + timedelta(microseconds=900_000 << BLOCK_BITS[-2])
    block_boundaries = {
        count << bits for bits in BLOCK_BITS[:-1] for count in (0, 1, 3)
    }
    offsets_us = sorted(
        {boundary + delta for boundary in block_boundaries for delta in (-1, 0, 1)}
    )
    times = [origin + timedelta(microseconds=offset) for offset in offsets_us]
    bounds = list(product([datetime.min, *times, datetime.max], repeat=2))

    messages = [
        {"n_num": tail, "parsed_time": time} for tail in ("N1", None) for time in times
    ]
    points = make_df(spark, [*messages, *messages, {"n_num": "N1"}], SQUITTERS)
    log_rows = [(log_id, "N1", None, *span) for log_id, span in enumerate(bounds)]
    incomplete_rows = [
        (-1, None, None, datetime.min, datetime.max),
        (-2, "N1", None, datetime.min, None),
    ]
    intervals = views.flights(make_df(spark, log_rows + incomplete_rows, FLIGHT_LOG))

    measures = {"points": row_count(), "last": (F.max, "parsed_time")}
    totals = aggregate_by_interval(points, intervals, "log_id", **measures)
    times_by_interval = [
        [time for time in times if start < time < end] for start, end in bounds
    ]
    assert collect_sorted_tuples(totals) == [
        (n, 2 * len(matches), matches[-1])
        for n, matches in enumerate(times_by_interval)
        if matches
    ]


def test_filter_by_neighbours_across_dense_sparse_and_empty_minutes(spark):
    rng, seconds, rows = random.Random(3), 0, []
    for _ in range(4000):
        seconds += rng.choices([1, 20, 60, 200], [30, 2, 1, 1])[0]
        altitude = rng.randrange(4) if rng.random() < 0.6 else None
        squawk = rng.randrange(7000) if rng.random() < 0.15 else None
        rows.append(
            make_message("A", at(seconds=seconds), altitude=altitude, squawk=squawk)
        )

    altitudes, squawks = (
        [row[column] for row in rows] for column in ("altitude", "squawk")
    )

    def first_two_non_null(values):
        non_null = (value for value in values if value is not None)
        return next(non_null, None), next(non_null, None)

    expected = [
        (
            row["parsed_time"],
            first_two_non_null(squawks[i::-1])[0],
            first_two_non_null(squawks[i + 1 :])[0],
        )
        for i, row in enumerate(rows)
        if row["altitude"] is not None
        and first_two_non_null(reversed(altitudes[:i]))[1] == row["altitude"]
        and first_two_non_null(altitudes[i + 1 :])[0] not in (None, row["altitude"])
    ]
    matches = filter_by_neighbours(
        make_df(
            spark,
            rows + [make_message("B", row["parsed_time"], altitude=1) for row in rows],
        ),
        "hex_ident",
        "parsed_time",
        expr("two_back = altitude AND one_ahead != altitude"),
        back=timedelta(hours=1),
        ahead=timedelta(hours=1),
        two_back=("altitude", -2),
        one_ahead=("altitude", 1),
        latest=("squawk", 0),
        coming=("squawk", 1),
    )
    assert len(expected) > 300
    assert collect_sorted_tuples(matches, "parsed_time", "latest", "coming") == expected
