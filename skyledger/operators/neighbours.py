"""Exact sums and maxima over fixed-radius neighbours, without materializing every pair.

Points have a unique integer `id`, a `place` array of finite coordinates, and an integer `weight`.
Each point is a member of one grid cell and a candidate neighbour ("visitor" in column names) in
every cell within the radius. The members and candidates of a dense cell are hash-partitioned into
blocks of bounded size. A task compares one pair of blocks at a time and emits one row per member,
and Spark aggregates these partial results.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from skyledger.operators import grid
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.shipping import ship_package

BLOCK_POINTS = 2**15

# Members and candidates per matrix multiplication, sized to fit in the CPU cache.
TILE_MEMBERS, TILE_VISITORS = 192, 512

# Well above the relative rounding error of a squared distance.
ROUNDING_TOLERANCE = 1e-12


def sum_neighbour_weights(
    points: DataFrame, axes: Sequence[grid.GridAxis], radius: float
) -> DataFrame:
    """Return each `id` with the `total` weight of all points within `radius`, including itself.

    Any two points within `radius` must also be within `reach` of each other on all grid `axes`.
    """
    partial_sums = _apply_to_block_pairs(
        points, axes, partial(_sum_block_weights, radius), "id long, total long"
    )
    return partial_sums.groupBy("id").agg(F.sum("total").alias("total"))


def find_max_weight_neighbours(
    points: DataFrame, axes: Sequence[grid.GridAxis], radius: float
) -> DataFrame:
    """Return each `id` with its max-weight `neighbour` (possibly itself), breaking ties by highest ID."""
    schema = "id long, weight long, neighbour long"
    partial_maxima = _apply_to_block_pairs(
        points, axes, partial(_find_block_max_weight, radius), schema
    )
    max_by_weight = F.max(struct("weight", "neighbour"))
    return partial_maxima.groupBy("id").agg(
        max_by_weight["neighbour"].alias("neighbour")
    )


def _apply_to_block_pairs(
    points: DataFrame,
    axes: Sequence[grid.GridAxis],
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to every pair of member and candidate blocks within each cell."""
    exploded = grid.explode_to_cells(
        points.withColumn("home", grid.containing_cell(axes)), axes
    ).select(
        "cell", "id", "place", "weight", (col("cell") == col("home")).alias("is_member")
    )
    block_counts = exploded.groupBy("cell").agg(
        ceil(count_if("is_member") / BLOCK_POINTS).alias("member_blocks"),
        ceil(count("*") / BLOCK_POINTS).alias("visitor_blocks"),
    )
    block_counts = prepare_for_skew_join(block_counts.filter(col("member_blocks") > 0))

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("id"), count_col)

    def explode_to_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_block_pair(
        df: DataFrame, member_block: Column, candidate_block: Column
    ) -> GroupedData:
        block_key = {"member_block": member_block, "visitor_block": candidate_block}
        cols = ["cell", *block_key, "id", "place", "weight"]
        df = df.join(block_counts, "cell").withColumns(block_key).select(*cols)
        # Re-alias the columns so Spark can disambiguate the two sides of the cogroup.
        return df.toDF(*cols).groupBy("cell", *block_key)

    points_with_cell = points.withColumn("cell", grid.containing_cell(axes))
    members = group_by_block_pair(
        points_with_cell,
        hash_to_block("member_blocks"),
        explode_to_blocks("visitor_blocks"),
    )
    candidates = group_by_block_pair(
        exploded, explode_to_blocks("member_blocks"), hash_to_block("visitor_blocks")
    )
    ship_package(points.sparkSession)
    return members.cogroup(candidates).applyInArrow(compare_fn, schema)


def _sum_block_weights(
    radius: float, members: pa.Table, candidates: pa.Table
) -> pa.Table:
    weights = candidates["weight"].to_numpy().astype(float)
    totals = np.zeros(len(members))
    for member_idx, candidate_idx, in_radius in _iter_tiles(
        members, candidates, radius
    ):
        totals[member_idx] += in_radius @ weights[candidate_idx]
    return pa.table({"id": members["id"], "total": totals.astype(np.int64)})


def _find_block_max_weight(
    radius: float, members: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.sort_by([("weight", "descending"), ("id", "descending")])
    no_match = len(candidates)
    best_idx = np.full(len(members), no_match)
    for member_idx, candidate_idx, in_radius in _iter_tiles(
        members, candidates, radius
    ):
        tile_best_idx = np.where(
            in_radius.any(axis=1), candidate_idx[in_radius.argmax(axis=1)], no_match
        )
        best_idx[member_idx] = np.minimum(best_idx[member_idx], tile_best_idx)
    ids = members["id"].filter(best_idx < no_match)
    neighbours = candidates.take(best_idx[best_idx < no_match])
    return pa.table(
        {"id": ids, "weight": neighbours["weight"], "neighbour": neighbours["id"]}
    )


def _iter_tiles(
    members: pa.Table, candidates: pa.Table, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield member indices, ascending candidate indices and a mask of the pairs within `radius`.

    Members are split recursively, pruning candidates beyond `radius` of each half's bounding box.
    """
    if not (len(members) and len(candidates)):
        return
    member_coords = _to_coordinate_matrix(members)
    candidate_coords = _to_coordinate_matrix(candidates)
    stack = [(np.arange(len(member_coords)), np.arange(len(candidate_coords)))]
    while stack:
        member_idx, candidate_idx = stack.pop()
        box_members = member_coords[member_idx]
        box_candidates = candidate_coords[candidate_idx]
        low = box_members.min(axis=0)
        high = box_members.max(axis=0)
        candidate_idx = candidate_idx[
            _squared_norms(box_candidates - box_candidates.clip(low, high))
            <= (1 + ROUNDING_TOLERANCE) * radius**2
        ]
        if len(member_idx) > TILE_MEMBERS and len(candidate_idx):
            sorted_idx = member_idx[box_members[:, np.argmax(high - low)].argsort()]
            stack += [(half, candidate_idx) for half in np.array_split(sorted_idx, 2)]
            continue
        for start in range(0, len(candidate_idx), TILE_VISITORS):
            batch_idx = candidate_idx[start : start + TILE_VISITORS]
            yield member_idx, batch_idx, _are_within_radius(
                box_members, candidate_coords[batch_idx], radius
            )


def _are_within_radius(
    member_coords: np.ndarray, candidate_coords: np.ndarray, radius: float
) -> np.ndarray:
    """Test all pairs against `radius` in one matrix product, then recheck borderline pairs directly."""
    a = member_coords - member_coords[0]
    b = candidate_coords - member_coords[0]
    a_sq_norms = _squared_norms(a)
    b_sq_norms = _squared_norms(b)
    left = np.column_stack([-2 * a, a_sq_norms - radius**2, np.ones(len(a))])
    excess = left @ np.column_stack([b, np.ones(len(b)), b_sq_norms]).T
    tolerance = ROUNDING_TOLERANCE * (a_sq_norms.max() + b_sq_norms.max() + radius**2)
    in_radius = excess <= tolerance
    if (is_borderline := in_radius & (excess >= -tolerance)).any():
        i, j = is_borderline.nonzero()
        in_radius[i, j] = (
            sum(((member_coords[i] - candidate_coords[j]) ** 2).T) <= radius**2
        )
    return in_radius


def _to_coordinate_matrix(points: pa.Table) -> np.ndarray:
    return (
        points["place"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
