"""Tests comparing neighbour sums and maxima with brute-force results."""

import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType, LongType

from skyledger.operators import grid, neighbours
from skyledger.schemas import build_schema
from tests.support import make_df, collect_sorted_tuples

POINTS_SCHEMA = build_schema(
    id=LongType(), place=ArrayType(DoubleType()), weight=LongType()
)
SEARCH_RADIUS = 0.5


@pytest.mark.parametrize("block_points", [100, neighbours.BLOCK_POINTS])
def test_weight_sums_and_max_weight_neighbours_at_any_block_size(
    spark, monkeypatch, block_points
):
    """A 0.1 grid spacing puts many pairwise distances within rounding error of the radius."""
    rng = random.Random(0)
    positions = [[rng.randrange(-2, 16) / 10 for _ in range(3)] for _ in range(900)]
    positions += [[0.1, 0.1, 2e6], [0.4, 0.5, 2e6], [50.0, -50.0, 0.0]]
    rows = [
        ((n - 450) * 2**53 + 1, position, rng.randrange(1, 9))
        for n, position in enumerate(positions)
    ]
    neighbours_by_id = {
        point_id: [
            (weight, neighbour_id)
            for neighbour_id, (x, y, z), weight in rows
            if (a - x) * (a - x) + (b - y) * (b - y) + (c - z) * (c - z)
            <= SEARCH_RADIUS**2
        ]
        for point_id, (a, b, c), _ in rows
    }

    monkeypatch.setattr(neighbours, "BLOCK_POINTS", block_points)
    points = make_df(spark, rows, POINTS_SCHEMA)
    axes = [
        grid.GridAxis(col("place")[dim], 4 * SEARCH_RADIUS, SEARCH_RADIUS)
        for dim in range(2)
    ]
    expected_sums = {
        point_id: sum(weight for weight, _ in matches)
        for point_id, matches in neighbours_by_id.items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                neighbours.sum_neighbour_weights(points, axes, SEARCH_RADIUS)
            )
        )
        == expected_sums
    )
    expected_max_weight_ids = {
        point_id: max(matches)[1] for point_id, matches in neighbours_by_id.items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                neighbours.find_max_weight_neighbours(points, axes, SEARCH_RADIUS)
            )
        )
        == expected_max_weight_ids
    )
