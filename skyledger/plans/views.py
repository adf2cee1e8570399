"""Plans for the five views and the derived columns they depend on."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_date, when

from skyledger.analytics.identity import listed_addresses
from skyledger.functions import clock, registration
from skyledger.jobs.flight_log import correct_flights, import_flights
from skyledger.jobs.ingest import backfill
from skyledger.jobs.watchlist import apply_changes, import_watchlist
from skyledger.operators import views
from skyledger.operators.enrichment import with_receiver_distance, with_tail_number
from skyledger.plans.inputs import (
    load_archive,
    load_enriched_archive,
    create_scratch_warehouse,
    get_receiver,
)
from skyledger.scratch import materialize
from skyledger.sources import catalog
from skyledger.sources.dataset import load
from skyledger.streaming.ingest import ingest_stream
from skyledger.streaming.replay import Replay, in_time_order


def callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sighting of each callsign per aircraft and arrival date."""
    return views.callsigns(load_enriched_archive(spark, data_dir))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position reports on or north of the equator, with tail number and distance."""
    return views.locations(load_enriched_archive(spark, data_dir))


def log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived during a logged flight of their aircraft, oldest first."""
    return views.log_view(
        load_enriched_archive(spark, data_dir), load(spark, data_dir, "flight_log")
    )


def most_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail numbers ranked by the number of days on which they were seen."""
    aircraft_dates = (
        load_archive(spark, data_dir).select("hex_ident", "generated_date").distinct()
    )
    return views.most_seen(with_tail_number(aircraft_dates))


def tracked_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages from aircraft currently active on the watchlist, newest first."""
    plane_tracker = load(spark, data_dir, "plane_tracker")
    return views.tracked_planes(load_enriched_archive(spark, data_dir), plane_tracker)


def tail_number_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with the lenient and strict tail numbers decoded from its address."""
    lenient_df = with_tail_number(
        load_archive(spark, data_dir).select("hex_ident", "parsed_time")
    )
    is_issued = registration.is_issued_rank(registration.address_rank("hex_ident"))
    return lenient_df.withColumn("n_num_strict", when(is_issued, col("n_num")))


def address_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fleet, watchlist and flight log row with its address and matching messages."""
    tail_cols = {
        "fleet": "tail_number",
        "plane_tracker": "n_num_tracked",
        "flight_log": "n_num_log",
    }
    reference_dfs = {
        name: load(spark, data_dir, name).select(column)
        for name, column in tail_cols.items()
    }
    return listed_addresses(reference_dfs, load_archive(spark, data_dir))


def receiver_distance_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with its distance from the receiver in nautical and statute miles."""
    positions = load_archive(spark, data_dir).select(
        "hex_ident", "parsed_time", "lat", "lon"
    )
    return with_receiver_distance(positions, *get_receiver(spark))


def catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each view's columns and row count after empty, loaded and repeated registration."""
    tables = {
        name: load(spark, data_dir, name) for name in ("flight_log", "plane_tracker")
    }
    tables["squitters"] = load_enriched_archive(spark, data_dir)
    summaries = []
    for stage, stage_tables in (
        ("empty", {}),
        ("loaded", tables),
        ("repeated", tables),
    ):
        for name in catalog.register_views(spark, **stage_tables):
            view_df = spark.sql(f"SELECT * FROM {name}")
            labels = (lit(text) for text in (stage, name, ",".join(view_df.columns)))
            summaries.append(view_df.agg(*labels, count("*")))
    return _union_all(summaries).toDF(
        "stage", "object_name", "column_names", "row_count"
    )


def live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each view by tail number before and after streaming the feed's last three days."""
    lines = load(spark, data_dir, "feed_lines")
    reference_dfs = [
        load(spark, data_dir, name) for name in ("flight_log", "plane_tracker")
    ]
    arrival_day = unix_date(clock.day_of("arrival"))
    is_before_cutoff = arrival_day < (lines.agg(F.max(arrival_day)).first()[0] or 0) - 3

    warehouse = create_scratch_warehouse(spark)
    replay = Replay(
        warehouse, partial(ingest_stream, receiver=get_receiver(spark), at="arrival")
    )
    summaries = []
    for batch_num, condition in enumerate(
        (is_before_cutoff, ~is_before_cutoff), start=1
    ):
        replay.deliver(lines.filter(condition))
        for name, view_df in catalog.live_views(warehouse, *reference_dfs).items():
            summaries.append(
                _summarize_by_tail(name, view_df).select(lit(batch_num), lit(name), "*")
            )
    return _union_all(summaries).toDF(
        "delivery", "view_name", "n_num", "amount", "latest"
    )


def sql_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one open SQL session after a backfill, a stream, and flight log and watchlist edits."""
    warehouse = create_scratch_warehouse(spark)
    receiver = get_receiver(spark)
    load_table = partial(load, spark, data_dir)
    session = catalog.SqlSession(warehouse)

    def summarize_stage(stage: int) -> DataFrame:
        summaries = (
            _summarize_by_tail(name, session.sql(f"TABLE {name}")).select(
                lit(stage), lit(name), "*"
            )
            for name in catalog.TAIL_AND_TIME
        )
        column_names = ("stage", "object_name", "n_num", "amount", "latest")
        return materialize(_union_all(list(summaries)).toDF(*column_names))

    import_flights(load_table("flight_log"), warehouse)
    import_watchlist(load_table("plane_tracker"), warehouse)
    backfill(load_table("squitters"), warehouse, receiver, "archive")
    stage_summaries = [summarize_stage(1)]
    replay = Replay(warehouse, partial(ingest_stream, receiver=receiver, at="arrival"))
    replay.deliver_all(in_time_order(load_table("feed_lines"), "arrival"))
    stage_summaries.append(summarize_stage(2))
    correct_flights(load_table("flight_entries"), warehouse)
    apply_changes(load_table("tracker_changes"), warehouse)
    return _union_all([*stage_summaries, summarize_stage(3)])


def _summarize_by_tail(name: str, rows: DataFrame) -> DataFrame:
    tail_col, time_col = catalog.TAIL_AND_TIME[name]
    count_expr = F.sum("count") if name == "most_seen" else count("*")
    return rows.groupBy(tail_col).agg(
        count_expr, F.max(time_col or lit(None).cast("timestamp_ntz"))
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
