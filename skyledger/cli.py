"""Ingest, store and analyse aircraft transponder messages on Apache Spark."""

import argparse
import inspect
import logging
import os
import signal
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from hashlib import sha256
from operator import attrgetter
from threading import Event

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger import schemas
from skyledger.functions import clock
from skyledger.functions.geo import Receiver
from skyledger.jobs import archive, exports, flight_log, ingest, migration, watchlist
from skyledger.operators import parsing
from skyledger.plans.index import all_plans
from skyledger.plans.inputs import RECEIVER_SETTING
from skyledger.session import build_session
from skyledger.sources.catalog import SqlSession
from skyledger.sources.database import Database
from skyledger.sources.dataset import DATE_RANGE_SETTINGS
from skyledger.sources.feed import read_capture, read_feed
from skyledger.sources.table import BatchId, list_unused_paths
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import dashboards, history, recording
from skyledger.streaming.ingest import ingest_stream, stream_into_database
from skyledger.streaming.runner import StreamOptions

# Database credentials are read from environment variables to keep them out of the process list.
CREDENTIAL_VARIABLES = {
    "user": "SKYLEDGER_DB_USER",
    "password": "SKYLEDGER_DB_PASSWORD",
}

RECORDERS = {"tracked": recording.record_tracked, "flights": recording.record_flights}

MESSAGE_STREAMS = {
    "alerts": recording.raise_alerts,
    "aircraft-state": dashboards.maintain_aircraft_state,
    "most-seen": dashboards.maintain_ranking,
    "traffic-windows": dashboards.maintain_traffic_windows,
    "sightings": history.maintain_sightings,
    "map-updates": history.maintain_map_updates,
}

LIST_JOBS = {
    "flight-log": (schemas.FLIGHT_LOG, flight_log.import_flights),
    "new-flights": (schemas.FLIGHT_ENTRIES, flight_log.add_flights),
    "corrections": (schemas.FLIGHT_ENTRIES, flight_log.correct_flights),
    "watchlist": (schemas.PLANE_TRACKER, watchlist.import_watchlist),
    "uploads": (schemas.TRACKER_UPLOADS, watchlist.add_uploads),
    "changes": (schemas.TRACKER_CHANGES, watchlist.apply_changes),
}

EXPORTS = {
    "feed": exports.export_feed,
    "tiles": exports.export_density_tiles,
    "tracks": exports.export_tracks,
    "distinct": archive.deduplicate,
}

APPEND_TABLES = {
    "squitters": attrgetter("messages"),
    "rejects": attrgetter("rejects"),
    "tracked_recordings": recording.tracked_recordings,
    "flight_recordings": recording.flight_recordings,
    "distinct_lines": recording.distinct_lines,
    "alerts": recording.alerts,
    "aircraft_state": dashboards.aircraft_state,
    "most_seen": dashboards.ranking,
    "traffic_windows": dashboards.traffic_windows,
    "sightings": history.sightings,
    "map_updates": history.map_updates,
}

SHARED_OPTIONS = {
    "table": {"choices": APPEND_TABLES, "default": "squitters"},
    "warehouse": {"required": True, "help": "folder that holds the tables"},
    "lat": {"type": float, "required": True, "help": "latitude of the receiver"},
    "lon": {"type": float, "required": True, "help": "longitude of the receiver"},
    "first-day": {"type": date.fromisoformat, "help": "skip earlier arrival days"},
    "last-day": {"type": date.fromisoformat, "help": "skip later arrival days"},
    "run-name": {
        "help": "a run of the same name can be repeated without adding rows twice"
    },
    "database-url": {
        "help": "JDBC URL; ingested messages go there instead of the warehouse"
    },
    "database-table": {"default": Database.table, "help": "default: %(default)s"},
    "batch-size": {
        "type": int,
        "default": Database.batch_size,
        "help": "rows per database call",
    },
    "output": {"help": "new folder for the whole result, as Parquet"},
    "rows": {"type": int, "default": 20, "help": "rows to show without --output"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.command(args)


def _ingest(args: argparse.Namespace) -> None:
    """Ingest a folder of feed files as a single batch."""
    warehouse = _build_warehouse(args)
    batch_id = BatchId(f"ingest:{args.run_name}") if args.run_name else None
    if args.format == "text":
        lines = read_feed(warehouse.spark, args.source)
        arrival_col = None
    elif args.format == "lines":
        lines = read_capture(warehouse.spark, args.source)
        arrival_col = "arrival"
    else:
        reads = read_capture(warehouse.spark, args.source, schema=schemas.FEED_READS)
        lines = ingest.lines_of_reads(reads)
        arrival_col = "arrival"
    if args.database_url:
        database = _build_database(args.database_url, args)
        database.set_up(warehouse.spark)
        report = ingest.ingest_into_database(
            lines, database, warehouse, _build_receiver(args), arrival_col, batch_id
        )
    else:
        report = ingest.ingest_lines(
            lines, warehouse, _build_receiver(args), arrival_col, batch_id
        )
    print(f"{report.rows_added} rows added, {report.rejected} lines rejected")


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that watches a folder for new feed files."""
    warehouse = _build_warehouse(args)
    receiver = _build_receiver(args)
    if args.format == "text":
        raw_lines = read_feed(warehouse.spark, args.source, True, args.batch_files)
        lines = raw_lines.withColumns(
            {"line_id": lit(None).cast("long"), "arrival": clock.utc_now()}
        )
    else:
        lines = read_capture(warehouse.spark, args.source, True, args.batch_files)
    options = StreamOptions(
        args.checkpoint or warehouse.checkpoint(args.job), args.interval
    )

    if args.job in MESSAGE_STREAMS:
        messages = parsing.ingest(lines, receiver, "arrival")
        job = MESSAGE_STREAMS[args.job](messages, warehouse, options)
    elif args.job in RECORDERS:
        job = RECORDERS[args.job](lines, warehouse, options, receiver, "arrival")
    elif args.job == "distinct-lines":
        job = recording.drop_repeated_lines(lines, warehouse, options)
    elif args.database_url:
        database = _build_database(args.database_url, args)
        job = stream_into_database(
            lines, warehouse, options, receiver, database, "arrival"
        )
    else:
        job = ingest_stream(lines, warehouse, options, receiver, "arrival")
    with _trap_stop_signals() as stop_requested:
        print(f"{job.wait(stop_requested)} rows written")


def _backfill(args: argparse.Namespace) -> None:
    """Idempotently backfill the message table with typed messages from Parquet or a JDBC URL."""
    warehouse = _build_warehouse(args)
    if args.source.startswith("jdbc:"):
        messages = _build_database(args.source, args).read(warehouse.spark)
    else:
        messages = read_capture(warehouse.spark, args.source, schema=schemas.ARCHIVE)
    source_id = f"{args.source.rstrip('/')} {args.database_table}"
    run_name = args.run_name or sha256(source_id.encode()).hexdigest()
    rows_added = ingest.backfill(
        messages, warehouse, _build_receiver(args), run_name, args.gather
    )
    print(f"{rows_added} rows added")


def _load(args: argparse.Namespace) -> None:
    """Load Parquet files or a table at a JDBC URL into the flight log or the watch list."""
    warehouse = _build_warehouse(args)
    schema, job = LIST_JOBS[args.kind]
    if args.source.startswith("jdbc:"):
        df = _build_database(args.source, args).read_list(warehouse.spark, schema)
    else:
        df = read_capture(warehouse.spark, args.source, schema=schema)
    if job is flight_log.add_flights and args.run_name:
        job(df, warehouse, BatchId(f"load:{args.run_name}"))
    else:
        job(df, warehouse)


def _deploy(args: argparse.Namespace) -> None:
    """Create the database tables and views, optionally loading the flight log and watch list."""
    database = _build_database(args.url, args)
    database.set_up(_get_spark())
    if args.lists_from:
        warehouse = Warehouse(_get_spark(), args.lists_from)
        database.load_lists(warehouse.flight_log(), warehouse.plane_tracker())


def _import(args: argparse.Namespace) -> None:
    """Copy a database's messages and lists into the warehouse; rerun to import new data."""
    rows_by_day = migration.import_database(
        _build_database(args.url, args), _build_warehouse(args)
    )
    print(f"{sum(rows_by_day.values())} rows of {len(rows_by_day)} days copied")


def _compact(args: argparse.Namespace) -> None:
    """Compact a table's fragmented daily partitions into fewer, larger files."""
    days = archive.compact(
        APPEND_TABLES[args.table](_build_warehouse(args)), args.file_mb * 2**20
    )
    print(f"{len(days)} days compacted")


def _expire(args: argparse.Namespace) -> None:
    """Delete old messages, except those of watched aircraft and logged flights."""
    warehouse = _build_warehouse(args)
    reference_tables = warehouse.flight_log(), warehouse.plane_tracker()
    for day, rows_deleted in sorted(
        archive.expire(warehouse.messages, *reference_tables, args.keep_days).items()
    ):
        print(f"{day}: {rows_deleted} rows deleted")


def _unused(args: argparse.Namespace) -> None:
    """List a table's superseded and uncommitted folders. Nothing is deleted."""
    for path in list_unused_paths(_get_spark(), f"{args.warehouse}/{args.table}"):
        print(path)


def _export(args: argparse.Namespace) -> None:
    """Export the message table as feed text, map tiles, GeoJSON or a deduplicated copy."""
    EXPORTS[args.kind](
        _build_warehouse(args).squitters(args.first_day, args.last_day), args.target
    )


def _sql(args: argparse.Namespace) -> None:
    """Query the tables and views; if no statement is given, run one per line of standard input."""
    session = SqlSession(_build_warehouse(args), args.first_day, args.last_day)
    if args.statement:
        _write_or_show(session.sql(args.statement), args)
        return
    for statement in filter(str.strip, sys.stdin):
        try:
            session.sql(statement).show(args.rows, truncate=False)
        except PySparkException as error:
            print(error, file=sys.stderr)


def _run(args: argparse.Namespace) -> None:
    """Run a report, model or job by name, on a warehouse or a folder of input files."""
    spark = _get_spark()
    spark.conf.set(RECEIVER_SETTING, f"{args.lat},{args.lon}")
    for setting, day in zip(DATE_RANGE_SETTINGS, (args.first_day, args.last_day)):
        spark.conf.set(setting, str(day or ""))
    _write_or_show(all_plans()[args.name](spark, args.data_dir), args)


def _list(args: argparse.Namespace) -> None:
    """List the reports, models and jobs available to `run`."""
    for name, plan in all_plans().items():
        print(f"{name:28} {inspect.getdoc(plan)}")


@contextmanager
def _trap_stop_signals() -> Iterator[Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    stop_requested = Event()
    signums = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_requested.set()) for signum in signums
    ]
    try:
        yield stop_requested
    finally:
        for signum, handler in zip(signums, previous_handlers):
            signal.signal(signum, handler)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark(), args.warehouse)


def _build_receiver(args: argparse.Namespace) -> Receiver:
    return Receiver(args.lat, args.lon)


def _build_database(url: str, args: argparse.Namespace) -> Database:
    credentials = {
        option: os.environ.get(env_var)
        for option, env_var in CREDENTIAL_VARIABLES.items()
    }
    properties = {
        option: value for option, value in credentials.items() if value is not None
    }
    return Database(url, args.database_table, args.batch_size, properties=properties)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *shared_options: str
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(command=handler)
        for option in shared_options:
            command.add_argument(f"--{option}", **SHARED_OPTIONS[option])
        return command

    table_options = ("database-table", "batch-size")
    feed_options = ("warehouse", "lat", "lon", "database-url", *table_options)

    command = add_command("ingest", _ingest, *feed_options, "run-name")
    command.add_argument("source")
    command.add_argument("--format", choices=["text", "lines", "reads"], default="text")

    command = add_command("stream", _stream, *feed_options)
    command.add_argument(
        "job", choices=["ingest", "distinct-lines", *RECORDERS, *MESSAGE_STREAMS]
    )
    command.add_argument("source")
    command.add_argument("--format", choices=["text", "lines"], default="text")
    command.add_argument(
        "--checkpoint", help="default: one per job, inside the warehouse"
    )
    command.add_argument("--batch-files", type=int, help="most files per micro-batch")
    command.add_argument(
        "--interval", help="such as '30 seconds'; default: catch up and end"
    )

    command = add_command(
        "backfill", _backfill, "warehouse", "lat", "lon", *table_options, "run-name"
    )
    command.add_argument("source")
    command.add_argument(
        "--gather", action="store_true", help="for files that each mix many days"
    )

    command = add_command("load", _load, "warehouse", *table_options, "run-name")
    command.add_argument("kind", choices=LIST_JOBS)
    command.add_argument("source")

    command = add_command("deploy", _deploy, *table_options)
    command.add_argument("url")
    command.add_argument("--lists-from", metavar="WAREHOUSE")

    command = add_command("import", _import, "warehouse", *table_options)
    command.add_argument("url")

    command = add_command("compact", _compact, "warehouse", "table")
    command.add_argument(
        "--file-mb", type=int, default=archive.TARGET_FILE_BYTES // 2**20
    )

    command = add_command("expire", _expire, "warehouse")
    command.add_argument("--keep-days", type=int, default=archive.KEEP_DAYS)

    command = add_command("unused", _unused, "warehouse")
    command.add_argument("--table", default="squitters")

    command = add_command("export", _export, "warehouse", "first-day", "last-day")
    command.add_argument("kind", choices=EXPORTS)
    command.add_argument("target")

    command = add_command(
        "sql", _sql, "warehouse", "first-day", "last-day", "output", "rows"
    )
    command.add_argument("statement", nargs="?")

    command = add_command(
        "run", _run, "lat", "lon", "first-day", "last-day", "output", "rows"
    )
    command.add_argument("name", choices=all_plans(), metavar="name")
    command.add_argument("data_dir")

    add_command("list", _list)
    return parser
