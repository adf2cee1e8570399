"""Grid indexing that turns a proximity join into an equi-join on cell ID."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from skyledger.functions import geo


class GridAxis(NamedTuple):
    """One grid dimension: its coordinate, cell size and search radius (`reach`)."""

    coordinate: Column
    cell_size: float
    reach: float


def build_spatial_axes(cell_size_nm: float, radius_nm: float = 0.0) -> list[GridAxis]:
    """Build three Cartesian axes from `lat` and `lon`. No axis overestimates the true distance."""
    return [
        GridAxis(coordinate, cell_size_nm, radius_nm)
        for coordinate in geo.cartesian_nm("lat", "lon")
    ]


def containing_cell(axes: Sequence[GridAxis]) -> Column:
    """Return the ID of the cell that contains the row."""
    return xxhash64(*(floor(axis.coordinate / axis.cell_size) for axis in axes))


def explode_to_cells(df: DataFrame, axes: Sequence[GridAxis]) -> DataFrame:
    """Explode each row into one row per `cell` within its search radius.

    Two rows whose search ranges overlap on all axes share at least one cell. Joining on the cell
    only yields candidate pairs, so the join must still check the exact distance.
    """
    index_cols = [f"_index{i}" for i in range(len(axes))]
    indexed = df.withColumns(
        {name: axis.coordinate / axis.cell_size for name, axis in zip(index_cols, axes)}
    )
    for name, axis in zip(index_cols, axes):
        # Pad the radius by 0.1% to allow for floating-point error at the boundary.
        radius = 1.001 * axis.reach / axis.cell_size
        cell_range = sequence(floor(col(name) - radius), floor(col(name) + radius))
        indexed = indexed.withColumn(name, explode(cell_range))
    return indexed.withColumn("cell", xxhash64(*index_cols)).drop(*index_cols)
