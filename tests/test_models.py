"""Tests for model quality on held-out data, data leakage and detection of synthetic patterns."""

import json
import random
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, desc, substring_index, upper, when

from skyledger.models import (
    anomalies,
    category,
    corridors,
    flows,
    forecast,
    time_in_view,
)
from skyledger.models.training import is_held_out
from skyledger.operators.enrichment import with_icao_address
from skyledger.schemas import FLEET
from skyledger.sources.dataset import load
from tests.support import (
    RECEIVER,
    at,
    make_df,
    make_message,
    sample_data,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def traffic(spark):
    return load(spark, sample_data("sf0.1"), "squitters")


def make_flight(
    aircraft,
    start_time,
    origin,
    destination,
    altitudes=(30_000, 30_000),
    speed=400.0,
    steps=30,
):
    """Build a straight flight with one message per minute; coordinates are miles east and north."""
    rows = []
    for step in range(steps):
        endpoints = zip((*origin, altitudes[0]), (*destination, altitudes[1]))
        x, y, altitude = (
            first + (last - first) * step / (steps - 1) for first, last in endpoints
        )
        position = {"lat": 40 + y / 60, "lon": -105 + x / 46, "altitude": int(altitude)}
        rows.append(
            make_message(
                aircraft,
                start_time + timedelta(minutes=step),
                ground_speed=speed,
                **position,
            )
        )
    return rows


def test_classifier_is_accurate_without_leaking_held_out_labels(spark, traffic):
    fleet = load(spark, sample_data("sf0.1"), "fleet")
    predictions, scores = category.classify_aircraft(traffic, fleet)
    labelled = predictions.dropna().toPandas()
    accuracy = (labelled.label == labelled.predicted).groupby(labelled.held_out).mean()
    assert accuracy.min() >= 0.7
    assert scores["accuracy"] == pytest.approx(accuracy[True])

    fleet_with_address = with_icao_address(fleet, "tail_number")
    corrupted_label = when(is_held_out(), "balloon").otherwise(col("category"))
    corrupted_fleet = fleet_with_address.withColumn(
        "aircraft", upper("icao_address")
    ).withColumn("category", corrupted_label)
    new_predictions, _ = category.classify_aircraft(traffic, corrupted_fleet)
    assert collect_sorted_tuples(
        new_predictions, "aircraft", "predicted"
    ) == collect_sorted_tuples(predictions, "aircraft", "predicted")


def test_only_unambiguous_categories_are_used_as_labels(spark):
    addresses = ["A00001", "A00002", "A00004", "ADF7C8"]
    rows = [
        make_message(address, at(), altitude=1, ground_speed=float("nan"))
        for address in addresses
    ]
    tail_categories = [
        ("N1", "piston"),
        ("N1", None),
        ("N1A", "piston"),
        ("N1A", "jet"),
        ("N1AB", "jet"),
    ]
    fleet = make_df(
        spark,
        [(tail, None, label) for tail, label in [*tail_categories, ("N10", "jet")]],
        FLEET,
    )
    rows.append(make_message("NO SPEED", at(), altitude=1))
    result = category.classify_aircraft(make_df(spark, rows), fleet)
    assert collect_sorted_tuples(result.predictions) == [
        ("A00001", "piston", False, "piston"),
        ("A00002", None, False, "piston"),
        ("A00004", "jet", True, "piston"),
        ("ADF7C8", None, True, "piston"),
    ]


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def converged_kmeans_cost(points, rng):
    centroids = [rng.choice(points)]
    while len(centroids) < 12:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = [
            points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
    return squared_distances(points, centroids).min(axis=1).sum()


def test_flow_clustering_cost_is_close_to_best_kmeans_restart(traffic):
    result = flows.cluster_flows(traffic, RECEIVER).toPandas()
    points = result[list(flows.ENDPOINT_COLUMNS)].to_numpy()
    assert set(result.cluster) == set(range(12))
    distances = squared_distances(
        points, result.groupby("cluster")[list(flows.ENDPOINT_COLUMNS)].mean()
    )
    best_cost = min(
        converged_kmeans_cost(points, np.random.default_rng(seed)) for seed in range(20)
    )
    assert distances[np.arange(len(result)), result.cluster].sum() <= 1.25 * best_cost
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.98


def test_crossing_requires_in_range_positions_at_two_distinct_timestamps(spark):
    positions = [
        (0, 10, -105),
        (1, 41, -105),
        (1, 40.5, -104),
        (2, 45, -110),
        (3, None, 0),
    ]
    rows = [
        make_message("A", at(minute), lat=lat, lon=lon)
        for minute, lat, lon in positions
    ]
    rows += [make_message("B", at(), lat=lat, lon=-105.0) for lat in (40.0, 41.0)]
    result = flows.cluster_flows(make_df(spark, rows), RECEIVER)
    assert collect_sorted_tuples(result) == [("A", at(), 46, 30, -230, 300, 0)]


def test_forecast_beats_constant_baseline(traffic):
    predictions, scores = forecast.forecast_traffic(traffic)
    assert predictions.count() == 7 * 24
    assert scores["error"] <= 0.75 * scores["constant_error"]


def test_forecast_trains_only_on_complete_days_before_test_week(spark):
    def make_traffic(day, aircraft_count):
        return [make_message(f"A{i}", at(days=day)) for i in range(aircraft_count)] * 2

    rows = (
        make_traffic(0, 50)
        + make_traffic(1, 2)
        + make_traffic(2, 4)
        + make_traffic(3, 30)
        + make_traffic(7, 1)
        + make_traffic(10, 9)
    )
    rows.append(make_message("", at(days=5)))
    predictions = collect_sorted_tuples(
        forecast.forecast_traffic(make_df(spark, rows)).predictions
    )
    assert len(predictions) == 48
    nonzero_hours = [row for row in predictions if row[1] or row[2]]
    assert nonzero_hours == [(at(days=3), 30, 3.0), (at(days=7), 1, 3.0)]

    untrained = forecast.forecast_traffic(
        make_df(spark, make_traffic(0, 1) + make_traffic(1, 1) + make_traffic(2, 1))
    )
    assert collect_sorted_tuples(untrained.predictions, "forecast") == [(0.0,)] * 24


def test_time_in_view_beats_training_mean_baseline(traffic):
    predictions, scores = time_in_view.predict_time_in_view(traffic, RECEIVER)
    result = predictions.toPandas()
    held_out = result[result.held_out]
    training_mean = result[~result.held_out].actual_minutes.mean()
    error = (held_out.actual_minutes - held_out.predicted_minutes).abs().mean()
    constant_error = (held_out.actual_minutes - training_mean).abs().mean()
    assert scores == pytest.approx({"error": error, "constant_error": constant_error})
    assert error <= 0.9 * constant_error
    assert result.predicted_minutes.min() >= 0


def test_time_in_view_does_not_leak_held_out_data_after_feature_window(spark):
    flights = (
        make_flight(f"{n}1", at(), (-9 * n, 0), (9 * n, 0), steps=6 + n)
        for n in range(20)
    )
    training_rows = [row for rows in flights for row in rows]
    held_out_rows = make_flight("A0", at(), (-90, 0), (90, 0))

    def predict(rows):
        result = time_in_view.predict_time_in_view(
            make_df(spark, rows), RECEIVER
        ).predictions
        return {row.aircraft: row[-2:] for row in result.collect()}

    truncated = predict(training_rows + held_out_rows[:7])
    full = predict(training_rows + held_out_rows)
    assert "01" not in truncated
    assert truncated["A0"][0] == 1
    assert full == truncated | {"A0": (24, truncated["A0"][1])}
    assert predict(held_out_rows) == {"A0": (24, 0)}


def test_detects_synthetic_corridors_and_assigns_their_flights(spark):
    rng = random.Random(0)
    routes = {
        "E": ("airway", (-150, 60), (150, 60), (35_000, 35_000)),
        "W": ("airway", (150, 60), (-150, 60), (36_000, 36_000)),
        "D": ("departure", (0, 0), (140, 0), (6_000, 30_000)),
        "A": ("arrival", (-140, -50), (0, -50), (30_000, 6_000)),
    }
    position_outlier = make_message("E0", at(3.5), lat=44.0, lon=-101.0, altitude=0)
    rows = [position_outlier, *make_flight("CIRCUIT", at(), (0, 0), (1, 1))]
    for route_name, (_, (x0, y0), (x1, y1), altitudes) in routes.items():
        for i in range(40):
            offset = rng.uniform(-2, 2)
            endpoints = (x0, y0 + offset), (x1, y1 + offset)
            rows += make_flight(f"{route_name}{i}", at(i), *endpoints, altitudes)

    result = corridors.learn_corridors(make_df(spark, rows), RECEIVER).toPandas()
    assert result.status.value_counts().to_dict() == {"in_corridor": 160, "no_route": 1}
    assert result.corridor_id.nunique() == 4
    for _, members in result.groupby("corridor_id"):
        (route_name,) = set(members.aircraft.str[0])
        corridor, (kind, (_, north), _, _) = members.iloc[0], routes[route_name]
        assert (corridor.corridor_kind, corridor.flights) == (kind, 40)
        assert 2 < corridor.width_nm < 5
        lats = [lat for _, lat in json.loads(corridor.centre_line)["coordinates"]]
        assert lats == pytest.approx([40 + north / 60] * 6, abs=1 / 60)


def test_corridor_count_is_inferred_from_data(spark):
    rng = random.Random(0)
    rows = make_flight("LONE", at(), (0, -200), (0, 200), steps=12)
    for route_index, flight_index in product(range(150), range(4)):
        x = route_index % 10 * 44 - 220
        y = route_index // 10 * 35 - 250 + rng.uniform(-2, 2)
        rows += make_flight(
            f"{route_index}-{flight_index}", at(), (x, y), (x + 40, y), steps=12
        )

    result = corridors.learn_corridors(make_df(spark, rows), RECEIVER)
    route_names = collect_list(substring_index("aircraft", "-", 1))
    members = [
        names
        for _, names in collect_sorted_tuples(
            result.groupBy("corridor_id").agg(route_names)
        )
    ]
    assert members[0] == ["LONE"]
    assert sorted(members[1:]) == sorted([str(n)] * 4 for n in range(150))
    assert collect_sorted_tuples(result.filter("corridor_id IS NULL"), "status") == [
        ("rare_route",)
    ]


def test_dense_corridor_does_not_materialize_flight_pairs(spark, monkeypatch):
    rng = random.Random(0)
    rows = []
    row_counts = []
    materialize = corridors.materialize
    for i in range(200):
        endpoints = [(x + rng.uniform(-9, 9), rng.uniform(-9, 9)) for x in (-100, 100)]
        rows += make_flight(f"A{i}", at(), *endpoints, steps=12)

    def materialize_and_count(df):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(corridors, "materialize", materialize_and_count)
    result = corridors.learn_corridors(make_df(spark, rows), RECEIVER)
    assert (
        collect_sorted_tuples(result, "status", "flights")
        == [("in_corridor", 200)] * 200
    )
    assert max(row_counts) == 200


def test_injected_anomalies_score_highest_with_correct_cause(spark):
    route = ((-100, 5), (100, 5))
    normal_flights = (
        make_flight(f"A{n}", at(days=day), *route)
        for n in range(6)
        for day in range(10)
    )
    rows = [row for messages in normal_flights for row in messages]
    rows += make_flight("A0", at(days=11), (5, -100), (5, 100))
    rows += make_flight("A1", at(days=11), *route, altitudes=(8_000, 8_000))
    rows += make_flight("A2", at(days=11), *route, speed=90.0)
    rows += make_flight("A3", at(days=11, hours=9), *route)
    rows += [make_message("QUIET", at()), make_message(None, at(), altitude=1)]

    scores = anomalies.score_sightings(make_df(spark, rows), RECEIVER)
    ranked = scores.orderBy(desc("score")).collect()
    assert len(ranked) == 65
    assert all(row.session_start >= at(days=11) for row in ranked[:4])
    causes = {row.aircraft: row.main_cause for row in ranked[:4]}
    assert causes == {"A0": "path", "A1": "altitude", "A2": "speed", "A3": "hour"}
    assert ranked[3].score > 3 * ranked[4].score
