"""Shared helpers for building test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.geo import Receiver
from skyledger.schemas import ARCHIVE, WIRE
from skyledger.sources.dataset import INPUT_SCHEMAS

RECEIVER = Receiver(40.0, -105.0)
START = datetime(2025, 3, 8, 22)
ONE_MICROSECOND = timedelta(microseconds=1)
NM_PER_DEGREE = 60.04054


def sample_data(scale: str) -> str:
    """Return the directory of generated input tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(minutes: float = 0, **offsets: float) -> datetime:
    """Return `START` plus an offset. Minute 120 is midnight at the start of the day US DST begins."""
    return START + timedelta(minutes=minutes, **offsets)


def make_message(
    hex_ident: str | None, parsed_time: datetime | None, **columns
) -> dict:
    return {"hex_ident": hex_ident, "parsed_time": parsed_time, **columns}


def make_feed_line(**overrides: str) -> str:
    """Build a valid synthetic feed line with the given field overrides."""
    header = dict(zip(WIRE.names, "MSG,3,1,1,A061D9,1".split(",")))
    timestamps = dict(zip(WIRE.names[6:], ["2024/01/01", "03:00:00.000"] * 2))
    return ",".join(
        (header | timestamps | overrides).get(name, "") for name in WIRE.names
    )


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType = ARCHIVE
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table to `folder` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.register("source", pq.read_table(f"{data_dir}/{name}.parquet"))
            connection.execute(f"CREATE TABLE {name} AS FROM source")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    types = {field.name: field.type for field in actual.schema}
    assert types == {
        field.name: field.type for field in expected.schema
    }, expected.schema
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)

    columns = sorted(types, key=lambda name: types[name] == pa.float64())
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), (columns, left, right)


def haversine_nm(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    )
    return 2 * 6371.0088 / 1.852 * math.asin(min(half_chord, 1.0))


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _is_close(left, right) -> bool:
    if not (isinstance(left, float) and isinstance(right, float)):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
