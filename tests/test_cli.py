"""End-to-end CLI tests, starting from an empty warehouse. Feed lines are synthetic."""

from io import StringIO

import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.cli import main
from tests.example import FLIGHTS, LINES, WATCHLIST
from tests.support import (
    make_arrow_table,
    at,
    make_feed_line,
    make_message,
    collect_sorted_tuples,
)

LOCATION_ARGS = ("--lat", "40", "--lon", "-105")


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args, warehouse=True):
        warehouse_args = ["--warehouse", tmp_path / "warehouse"] if warehouse else []
        main([str(arg) for arg in (*args, *warehouse_args)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def parquet(tmp_path):
    def write_parquet(name, rows, schema):
        pq.write_table(make_arrow_table(rows, schema), tmp_path / name)
        return tmp_path / name

    return write_parquet


def test_ingest_query_compact_and_expire(run, parquet, tmp_path):
    capture_path = parquet("capture", LINES, schemas.FEED_LINES)
    for _ in range(2):
        report = run("ingest", capture_path, "--format", "lines", *LOCATION_ARGS)
        assert report == "10 rows added, 6 lines rejected\n"
    run("load", "flight-log", parquet("flights", FLIGHTS, schemas.FLIGHT_LOG))
    run("load", "watchlist", parquet("watchlist", WATCHLIST, schemas.PLANE_TRACKER))
    assert "|6 " in run("sql", "SELECT count(*) FROM log_view")

    report = (
        "run",
        "tracked_planes",
        tmp_path / "warehouse",
        "--output",
        tmp_path / "result",
    )
    run(*report, *LOCATION_ARGS, warehouse=False)
    assert pq.read_table(tmp_path / "result")["n_num"].to_pylist() == ["N10"] * 4

    assert run("compact") == "3 days compacted\n"
    assert run("compact", "--table", "rejects") == "1 days compacted\n"
    assert run("unused") == ""
    expire_output = run("expire", "--keep-days", 1)
    assert expire_output == "2024-01-01: 8 rows deleted\n2024-01-02: 2 rows deleted\n"


def test_backfill_is_idempotent_and_export_filters_by_date(run, parquet, tmp_path):
    rows = [make_message("A00001", at(days=day)) for day in (0, 0, 1, 1, 2)]
    archive_path = parquet("archive", rows, schemas.ARCHIVE)
    outputs = [
        run("backfill", archive_path, "--gather", *LOCATION_ARGS) for _ in range(2)
    ]
    assert outputs == ["5 rows added\n", "0 rows added\n"]
    run("export", "distinct", tmp_path / "copy", "--first-day", at(days=1).date())
    (exported_row,) = pq.read_table(tmp_path / "copy").to_pylist()
    assert (exported_row["parsed_time"], exported_row["copies"]) == (at(days=1), 3)


@pytest.mark.parametrize("job", ["ingest", "distinct-lines", "most-seen"])
def test_stream_resumes_from_checkpoint(run, tmp_path, job):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "feed.txt").write_text(make_feed_line() + "\r\n")
    outputs = [run("stream", job, input_dir, *LOCATION_ARGS) for _ in range(2)]
    assert outputs == ["1 rows written\n", "0 rows written\n"]


def test_list_command_prints_descriptions(run):
    descriptions = dict(
        line.split(maxsplit=1) for line in run("list", warehouse=False).splitlines()
    )
    assert descriptions["most_seen"].startswith("Tail numbers ranked")


def test_load_new_flights_is_idempotent_per_run_name(run, parquet, warehouse):
    entries_path = parquet(
        "new", [(1, None, "N1", "pilot", at(), at(9), at())], schemas.FLIGHT_ENTRIES
    )
    for run_name in ("monday", "monday", "tuesday"):
        run("load", "new-flights", entries_path, "--run-name", run_name)
    assert collect_sorted_tuples(warehouse.flight_log(), "log_id") == [(1,), (2,)]


def test_interactive_sql_continues_after_query_error(run, monkeypatch):
    statements = "SELECT nonsense\n\nSELECT count(*) + 41 FROM most_seen\n"
    monkeypatch.setattr("sys.stdin", StringIO(statements))
    assert "|41 " in run("sql")
