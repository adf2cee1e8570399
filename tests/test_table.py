"""Tests for atomic, idempotent table writes."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_from_unix_date, lit, raise_error
from pyspark.sql.types import IntegerType, StringType

from skyledger.schemas import build_schema
from skyledger.sources import table as tables
from skyledger.sources.files import HadoopFolder
from skyledger.sources.merge import insert_if_absent
from skyledger.sources.table import (
    BatchId,
    ConflictError,
    Partitioning,
    Table,
    list_unused_paths,
)
from tests.support import make_df, collect_sorted_tuples

SCHEMA = build_schema(key=IntegerType(), text=StringType())
KEYS_UNDER_TEN_PARTITION = "1970-01-01"


@pytest.fixture
def open_table(spark, tmp_path):
    partitioning = Partitioning(
        "day", date_from_unix_date((col("key") / 10).cast("int"))
    )
    return lambda: Table(spark, str(tmp_path / "a table"), SCHEMA, partitioning)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_new_table_is_empty(open_table):
    empty_df = open_table().read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("key", "int"), ("text", "string")],
        0,
    )


def test_append_is_idempotent_per_writer_and_batch(open_table, rows):
    batches = [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
        None,
    ]
    rows_added = [open_table().append(rows((1, "x")), batch) for batch in batches]
    assert rows_added == [1, 0, 1, 1, 0, 1]
    assert open_table().read().count() == 4


def test_two_reads_in_one_query_use_separate_snapshots(open_table, rows):
    table, counts = open_table(), []
    for _ in range(2):
        table.append(rows((1, "x")))
        counts.append(table.read().groupBy("key").count())
    assert collect_sorted_tuples(counts[0].union(counts[1])) == [(1, 1), (1, 2)]


def test_failed_and_uncommitted_writes_are_invisible(open_table, rows):
    table = open_table()
    table.append(rows((1, "kept")))
    table.stage(rows((2, "never committed")))
    with pytest.raises(PySparkException):
        table.append(rows((3, "x")).withColumn("text", raise_error("text")))
    assert collect_sorted_tuples(open_table().read()) == [(1, "kept")]


def read_parquet_rows(spark, path):
    return collect_sorted_tuples(spark.read.parquet(path), *SCHEMA.names)


def test_edit_overwrites_only_selected_partitions_and_deletes_replaced_files_from_current_run(
    open_table, rows
):
    table = open_table()
    table.append(rows((1, "old"), (11, "other"), (None, "old")))
    edit = table.edit({KEYS_UNDER_TEN_PARTITION, None})
    edit.replace(edit.rows.dropna().withColumn("text", lit("new")))

    assert collect_sorted_tuples(table.read()) == [(1, "new"), (11, "other")]
    assert read_parquet_rows(table.spark, table.path) == collect_sorted_tuples(
        table.read()
    )
    assert len(list(Path(table.path).rglob("*.parquet"))) == 2


def test_replaced_files_from_earlier_runs_are_hidden_retained_and_listed_as_unused(
    spark, open_table, rows
):
    table = open_table()
    with patch.object(tables, "_written_in_this_run", set()):
        table.append(rows((1, "old"), (11, "other")))
    table.edit({KEYS_UNDER_TEN_PARTITION}).replace(rows((1, "new")))
    table.stage(rows((2, "never committed")))

    assert read_parquet_rows(spark, table.path) == [(1, "new"), (11, "other")]
    unused_rows = [
        read_parquet_rows(spark, path) for path in list_unused_paths(spark, table.path)
    ]
    assert unused_rows == [[(2, "never committed")], [(1, "old")]]


def test_crash_after_commit_leaves_no_duplicates_and_next_job_completes_cleanup(
    open_table, rows
):
    table = open_table()
    table.append(rows((1, "old"), (None, "old")))
    with patch.object(HadoopFolder, "remove", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.edit().replace(rows((1, "new")))
    assert collect_sorted_tuples(open_table().read()) == [(1, "new")]
    assert (
        collect_sorted_tuples(open_table().edit().rows)
        == read_parquet_rows(table.spark, table.path)
        == [(1, "new")]
    )


def test_commits_leave_no_metadata_and_replaced_batches_remain_committed(
    open_table, rows, tmp_path
):
    table = open_table()
    staged_path, _ = table.stage(rows((1, "x")))
    for batch_number in range(600):
        table.commit(
            str(shutil.copytree(staged_path, tmp_path / "next")),
            BatchId("stream", batch_number),
        )
    files = [path for path in Path(table.path).rglob("*") if path.is_file()]
    assert {path.suffix for path in files if path.stat().st_size} == {
        ".parquet",
        ".crc",
    }

    table.commit(staged_path, replaces=table.segments())
    assert len(list(Path(table.path).glob("write=*"))) == 2
    assert [table.includes(BatchId("stream", n)) for n in (0, 599, 600)] == [
        True,
        True,
        False,
    ]


def test_edit_raises_conflict_on_concurrent_write(open_table, rows):
    edit = open_table().edit()
    open_table().append(rows((1, "first")))
    with pytest.raises(ConflictError):
        edit.append(rows((1, "second")))
    assert collect_sorted_tuples(open_table().read()) == [(1, "first")]


def test_segment_replacement_allows_concurrent_append_but_conflicts_if_repeated(
    open_table, rows
):
    table = open_table()
    table.append(rows((1, "old")))
    old_segments = table.segments()
    staged_path, _ = table.stage(rows((1, "new")))
    open_table().append(rows((2, "appended")))
    table.commit(staged_path, replaces=old_segments)
    with pytest.raises(ConflictError):
        table.commit(staged_path, replaces=old_segments)
    assert collect_sorted_tuples(table.read()) == [(1, "new"), (2, "appended")]


def test_concurrent_commits_all_succeed(open_table, tmp_path):
    def commit(batch):
        (tmp_path / batch.writer).mkdir()
        return open_table().commit(str(tmp_path / batch.writer), batch)

    batches = [BatchId(f"writer {i}") for i in range(100)]
    with ThreadPoolExecutor(8) as pool:
        assert all(pool.map(commit, batches))
    assert all(map(open_table().includes, batches))


def test_append_rejects_rows_with_missing_column(open_table, rows):
    with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
        open_table().append(rows((1, "x")).drop("text"))


def test_insert_if_absent_appends_only_new_keys(open_table, rows):
    table = open_table()
    table.append(rows((1, "a"), (None, "a")))
    assert insert_if_absent(table, rows((1, "b"), (2, "b")), ["key"]) == 1
    assert collect_sorted_tuples(table.read()) == [(None, "a"), (1, "a"), (2, "b")]
