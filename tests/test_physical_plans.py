"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from skyledger.analytics.logbook import flight_summaries
from skyledger.operators import parsing
from skyledger.plans import flights, lists, monitoring, tracks, views
from skyledger.sources.dataset import load
from tests.support import RECEIVER, sample_data

AIRCRAFT_WINDOW_QUERIES = [
    flights.sighting_sessions,
    flights.state_vectors,
    flights.flight_phases,
    flights.circling_sessions,
    flights.airfield_routes,
    tracks.position_jumps,
    tracks.track_resample,
    lists.logged_flight_summary,
    lists.unlogged_flights,
    lists.tracked_planes_as_of,
    monitoring.peak_aircraft_in_view,
]
PROXIMITY_JOIN_QUERIES = [
    views.log_view,
    lists.flight_log_audit,
    flights.close_approaches,
]


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def data_dir():
    return sample_data("sf0.001")


def test_ingest_splits_each_line_once_and_never_shuffles(spark, data_dir, explain):
    plan = explain(
        parsing.ingest(load(spark, data_dir, "feed_lines"), RECEIVER, "arrival")
    )
    assert plan.count("split(") == 1
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize("query", AIRCRAFT_WINDOW_QUERIES + PROXIMITY_JOIN_QUERIES)
def test_plan_has_no_nested_loop_join_single_partition_or_python_udf(
    spark, data_dir, explain, query
):
    plan = explain(query(spark, data_dir))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, explain):
    plan = explain(views.most_seen(spark, data_dir))
    assert "ReadSchema: struct<hex_ident:string,generated_date:date>" in plan
    assert "GreaterThanOrEqual(lat,0.0)" in explain(views.locations(spark, data_dir))


@pytest.mark.parametrize("query, table", [(views.log_view, "squitters")])
def test_large_table_is_scanned_once(spark, data_dir, explain, query, table):
    assert len(re.findall(f"Location: .*{table}", explain(query(spark, data_dir)))) == 1
