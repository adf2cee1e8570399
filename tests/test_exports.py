"""Tests for file exports to external tools. Malformed callsigns are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from skyledger.jobs import exports
from skyledger.operators import parsing
from skyledger.schemas import WIRE
from skyledger.sources.dataset import load
from skyledger.sources.feed import read_feed
from tests.support import (
    RECEIVER,
    assert_same_rows,
    at,
    make_df,
    make_message,
    sample_data,
    collect_sorted_tuples,
)

HEADER = {
    "transmission_type": 3,
    "session_id": 1,
    "aircraft_id": 1,
    "generated_date": date(2025, 3, 8),
    "generated_time": "01:02:03.000004",
    "logged_date": date(2025, 3, 8),
    "logged_time": "1:02:03",
}


def read_lines(folder):
    files = sorted(folder.glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_feed_export_round_trips_through_ingest(spark, tmp_path):
    archive_df = load(spark, sample_data("sf0.01"), "squitters")
    exports.export_feed(archive_df, str(tmp_path))
    reingested_df = parsing.ingest(read_feed(spark, str(tmp_path / "feed")), RECEIVER)

    has_lon_if_lat = col("lat").isNull() | col("lon").isNotNull()
    expected_df = (
        archive_df.dropna(subset=list(HEADER)).filter(has_lon_if_lat).fillna("")
    )
    assert collect_sorted_tuples(reingested_df, *WIRE.names) == collect_sorted_tuples(
        expected_df, *WIRE.names
    )


def test_feed_export_writes_sorted_daily_partitions_and_quarantines_invalid_rows(
    spark, tmp_path
):
    minutes = [50, 10, 130, 40, 20]
    valid_rows = [
        make_message(f"A{minute}", at(minute), squawk=40, **HEADER)
        for minute in minutes
    ]
    invalid_fields = [
        {"callsign": "A\rB"},
        {"callsign": "A\nB"},
        {"callsign": "A,B"},
        {"track": float("nan")},
    ]
    invalid_rows = [
        make_message("B", at(), **HEADER | fields) for fields in invalid_fields
    ] + [make_message("B", at())]
    messages_df = make_df(
        spark, [*valid_rows, make_message(None, None, **HEADER), *invalid_rows]
    )

    exported_df = exports.export_feed(messages_df, str(tmp_path))
    first_day_lines = read_lines(tmp_path / "feed" / "parsed_date=2025-03-08")
    assert [line.split(",")[4] for line in first_day_lines] == [
        "A10",
        "A20",
        "A40",
        "A50",
    ]
    timestamps = "2025/03/08,01:02:03.000004,2025/03/08,1:02:03"
    assert first_day_lines[0] == f",3,1,1,A10,,{timestamps},,,,,,,,0040,,,,"
    written_df = read_feed(spark, str(tmp_path / "feed")).select("value")
    assert written_df.count() == 6
    assert_same_rows(exported_df.select("value"), written_df)
    reasons = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unexportable")), "reason"
    )
    assert (
        reasons
        == [("bad_header",), ("bad_number",), ("field_count",)] + [("line_break",)] * 2
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.export_feed(messages_df, str(tmp_path))


def test_tracks_export_as_complete_geojson_linestrings_partitioned_by_start_date(
    spark, tmp_path
):
    coordinates = [[-105 + step / 7, 1e-5 * (step % 9)] for step in range(60)]
    rows = [
        make_message('a"\\', at(7 * step), lon=lon, lat=lat)
        for step, (lon, lat) in enumerate(coordinates)
    ]
    rows += [
        make_message('A"\\', at(-15)),
        make_message('A"\\', at(7), lat=5.0, lon=-170.0),
        make_message('A"\\', at(8), lat=91.0, lon=0.0),
        make_message("LONE", at(), lat=1.0, lon=1.0),
    ]
    (row,) = exports.export_tracks(
        make_df(spark, rows[::-1] * 2), str(tmp_path / "out")
    ).collect()

    assert row[:7] == ('A"\\', at(-15), 60, 0.0, 8e-5, -105.0, coordinates[-1][0])
    assert json.loads(row.geojson) == {
        "type": "Feature",
        "properties": {"aircraft": 'A"\\'},
        "geometry": {"type": "LineString", "coordinates": coordinates},
    }
    assert read_lines(tmp_path / "out" / "day=2025-03-08") == [row.geojson]


def test_tiles_are_partitioned_by_zoom(spark, tmp_path):
    messages_df = make_df(spark, [make_message("A00001", at(), lat=40.0, lon=-105.0)])
    tiles_df = exports.export_density_tiles(messages_df, str(tmp_path / "out"))
    assert collect_sorted_tuples(tiles_df, "zoom", "tile_x", "tile_y")[::8] == [
        (4, 3, 6),
        (12, 853, 1550),
    ]
    assert len(list((tmp_path / "out").glob("zoom=*"))) == 9
