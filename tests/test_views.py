"""Test row ordering, time ranges and partition skew in the views."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from skyledger import schemas
from skyledger.operators import parsing, views
from skyledger.scratch import materialize
from tests.example import FLIGHTS, LINE_ID_BY_ARRIVAL, LINES, WATCHLIST
from tests.support import RECEIVER, make_df


@pytest.fixture(scope="module")
def tables(spark):
    lines_df = make_df(spark, LINES, schemas.FEED_LINES)
    return {
        "squitters": materialize(parsing.ingest(lines_df, RECEIVER, "arrival")),
        "flight_log": make_df(spark, FLIGHTS, schemas.FLIGHT_LOG),
        "plane_tracker": make_df(spark, WATCHLIST, schemas.PLANE_TRACKER),
    }


def get_line_numbers(df):
    return [LINE_ID_BY_ARRIVAL.get(row.parsed_time) for row in df.collect()]


def test_tracked_planes_sorts_null_timestamps_first(spark, tables):
    null_time_df = make_df(spark, [{"n_num": "N10"}], schemas.SQUITTERS)
    squitters_df = tables["squitters"].unionByName(
        null_time_df, allowMissingColumns=True
    )
    assert get_line_numbers(
        views.tracked_planes(squitters_df, tables["plane_tracker"])
    ) == [None, 8, 7]


def test_log_view_handles_flight_spanning_full_datetime_range(spark, tables):
    flight_log_df = make_df(
        spark, [(1, "N10", None, datetime.min, datetime.max)], schemas.FLIGHT_LOG
    )
    assert get_line_numbers(views.log_view(tables["squitters"], flight_log_df)) == [
        7,
        8,
    ]


def test_tracked_planes_sort_distributes_duplicates_across_partitions(spark, tables):
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in schemas.SQUITTERS
    }
    duplicates_df = spark.range(8000, numPartitions=8).withColumns(
        null_columns | {"n_num": lit("N10")}
    )
    sorted_df = views.tracked_planes(
        materialize(duplicates_df), tables["plane_tracker"]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows_per_partition = Counter(
            row[0] for row in sorted_df.select(spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_per_partition.total() == 8000
    assert max(rows_per_partition.values()) <= 3000
