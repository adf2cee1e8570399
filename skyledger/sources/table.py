"""Partitioned Parquet tables with atomic, idempotent commits.

    <table>/write=<name>/<day column>=<date>/part-*.parquet

Spark stages each write in a hidden folder, and a single rename commits it. The folder is named
after its batch, so a replayed batch is detected and skipped. There is no transaction log or index:
Spark's partition discovery lists and prunes the table, and any Parquet reader can open it.

A commit that replaces folders lists them in a manifest, which scans use to exclude them until they
are cleaned up. Folders written by the current run are then deleted. Folders from other runs are
never deleted: they are moved to `_superseded`, hidden from readers, for an administrator to review.

Any number of jobs may append concurrently, alongside one job that edits, compacts or expires data.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, format_string, lit
from pyspark.sql.types import DateType, StringType, StructType

from skyledger.schemas import conform_to_schema, build_schema
from skyledger.sources.files import HadoopFolder

SUPERSEDED_FOLDER = "_superseded"
STAGING_FOLDER = "_staged"

# The folder name that Spark gives to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_OPEN_NOTE = "_replaces"
_SETTLED_NOTE = "_replaced"
_written_in_this_run: set[str] = set()

Partition = str | None
CombineFn = Callable[[DataFrame], DataFrame]


def as_stored(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. This is the default `combine` function."""
    return rows


class Partitioning(NamedTuple):
    """The name and date expression of a partition column that exists only in folder names."""

    name: str
    value: Column


class BatchId(NamedTuple):
    """The idempotency key of a write. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0

    @property
    def folder(self) -> str:
        """The folder name for this batch. A writer's folders sort by batch number."""
        label = re.sub("[^A-Za-z0-9]", "_", self.writer)[:40]
        return f"write={label}_{sha256(self.writer.encode()).hexdigest()[:16]}-{self.number:012d}"


class Segment(NamedTuple):
    """A folder of the Parquet files that one write added to one partition."""

    path: str
    partition: Partition


class ConflictError(RuntimeError):
    """A concurrent job modified the same rows first. Nothing was committed; retry the job."""


class Table:
    """A Parquet table at `path`. A table that has never been written to reads as empty.

    With `combine`, the stored rows are updates, which that function merges on read. It must not
    depend on row order or merge rows across partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        combine: CombineFn = as_stored,
    ):
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning or Partitioning("day", lit(None).cast("date"))
        self.combine = combine
        self.folder = HadoopFolder(spark, path)
        self.path = self.folder.path

    def scan(self) -> DataFrame:
        """Return the unmerged rows, including the partition column to allow partition pruning."""
        day_col = self.partitioning.name
        read_schema = build_schema(
            self.schema, **{"write": StringType(), day_col: DateType()}
        )
        if not self.folder.exists():
            return empty_dataframe(self.spark, read_schema).drop("write")
        # Without a unique option, Spark treats two listings of a folder as equal and reuses one.
        reader = self.spark.read.schema(read_schema).option("listing", uuid.uuid4().hex)
        previous_manifests = None
        manifests = self._notes()
        while manifests != previous_manifests:
            df = reader.parquet(self.path)
            previous_manifests = manifests
            manifests = self._notes()

        partition = coalesce(col(day_col).cast("string"), lit(NULL_PARTITION))
        segment_path = format_string(f"write=%s/{day_col}=%s", "write", partition)
        for manifest in manifests:
            if manifest.endswith(_OPEN_NOTE):
                df = df.filter(
                    ~segment_path.isin(json.loads(self.folder.read_text(manifest)))
                )
        return df.drop("write")

    def read(self, days: Column | None = None) -> DataFrame:
        """Read and merge the committed rows, applying the partition filter `days` if given."""
        df = self.scan() if days is None else self.scan().filter(days)
        return self.combine(df.select(*self.schema.names))

    def read_segments(self, segments: Collection[Segment]) -> DataFrame:
        """Read the unmerged rows of the given segments."""
        if not segments:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.path}/{segment.path}" for segment in segments]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def segments(
        self, partitions: Collection[Partition] | None = None
    ) -> list[Segment]:
        """Finish pending cleanup and list the segments of `partitions` (or all) for a rewrite."""
        self._settle()
        names = (
            ["*"]
            if partitions is None
            else [name or NULL_PARTITION for name in partitions]
        )
        paths = self.folder.matches(
            f"write=*/{self.partitioning.name}={{{','.join(names)}}}"
        )
        values = (path.rpartition("=")[2] for path in paths)
        return [
            Segment(p, None if v == NULL_PARTITION else v)
            for p, v in zip(paths, values)
        ]

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values of `rows`."""
        values = rows.select(self.partitioning.value).distinct().toDF("value")
        return {row[0] for row in values.select(col("value").cast("string")).collect()}

    def includes(self, batch: BatchId | None) -> bool:
        """Return whether `batch` has been committed. Always False if `batch` is None."""
        if batch is None:
            return False
        return (
            self.folder.last_match(f"{_get_writer_prefix(batch.folder)}-*") or ""
        ) >= batch.folder

    def append(
        self, rows: DataFrame, batch: BatchId | None = None, gather: bool = False
    ) -> int:
        """Append `rows` and return the row count, or 0 if `batch` was already committed."""
        if self.includes(batch):
            return 0
        staging_path, count = self.stage(rows, gather)
        return count if self.commit(staging_path, batch) else 0

    def edit(self, partitions: Collection[Partition] | None = None) -> "Edit":
        """Start a read-modify-write transaction on the given partitions (all by default)."""
        return Edit(self, partitions)

    def stage(self, rows: DataFrame, gather: bool = False) -> tuple[str, int]:
        """Write `rows` to a staging folder hidden from readers; return its path and the row count.

        After a shuffle, every task holds a few rows of every partition. `gather` rebalances them
        to avoid small files, while still splitting large partitions.
        """
        staging_path = f"{self.path}/{_new_staging_path()}"
        day_col = self.partitioning.name
        rows = conform_to_schema(rows, self.schema).withColumn(*self.partitioning)
        rows = rows.hint("rebalance", day_col) if gather else rows
        metrics = Observation()
        rows.observe(metrics, F.count("*").alias("rows")).write.partitionBy(
            day_col
        ).parquet(staging_path)
        return staging_path, metrics.get["rows"]

    def commit(
        self,
        staging_path: str,
        batch: BatchId | None = None,
        replaces: Collection[Segment] = (),
    ) -> bool:
        """Commit staged rows in place of `replaces`. Return False if `batch` is already committed."""
        if self.includes(batch):
            return False
        if not all(self.folder.exists(segment.path) for segment in replaces):
            raise ConflictError(f"{self.path} was changed by another job")
        if replaces:
            manifest = json.dumps([segment.path for segment in replaces])
            HadoopFolder(self.spark, staging_path).write(_OPEN_NOTE, manifest.encode())
        name = batch.folder if batch else f"write=run_{uuid.uuid4().hex}"
        self.folder.move(staging_path, name)
        _written_in_this_run.add(f"{self.path}/{name}")
        if replaces:
            self._settle()
        return True

    def _notes(self) -> list[str]:
        return self.folder.matches(f"write=*/{{{_OPEN_NOTE},{_SETTLED_NOTE}}}")

    def _settle(self) -> None:
        """Clean up replaced segments, including any left behind by an interrupted job."""
        for manifest in self.folder.matches(f"write=*/{_OPEN_NOTE}"):
            for path in filter(
                self.folder.exists, json.loads(self.folder.read_text(manifest))
            ):
                self._retire(path)
            # Keep each writer's latest folder, even if empty, to record its last committed batch.
            writes = self.folder.matches("write=*")
            latest = {
                _get_writer_prefix(name): name
                for name in writes
                if _get_writer_prefix(name)
            }.values()
            in_use = (
                path.partition("/")[0]
                for path in [manifest, *self.folder.matches("*=*/*=*")]
            )
            for name in set(writes).difference(latest, in_use):
                self._retire(name)
            self.folder.move(
                f"{self.path}/{manifest}",
                manifest.removesuffix(_OPEN_NOTE) + _SETTLED_NOTE,
            )

    def _retire(self, name: str) -> None:
        if f"{self.path}/{name.partition('/')[0]}" in _written_in_this_run:
            self.folder.remove(name)
        else:
            self.folder.move(
                f"{self.path}/{name}", f"{SUPERSEDED_FOLDER}/{name.replace('/', ',')}"
            )


class Edit:
    """An optimistic transaction. Writing raises `ConflictError` if the rows read have changed."""

    def __init__(self, table: Table, partitions: Collection[Partition] | None):
        self._table, self._partitions = table, partitions
        self._segments = table.segments(partitions)
        self.rows = table.combine(table.read_segments(self._segments))

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Append `rows` and return the number of rows written."""
        return self._write(rows, (), batch)

    def replace(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Replace the rows that were read with `rows` and return the number of rows written."""
        return self._write(rows, self._segments, batch)

    def _write(
        self, rows: DataFrame, replaces: Collection[Segment], batch: BatchId | None
    ) -> int:
        if self._table.includes(batch):
            return 0
        staging_path, count = self._table.stage(rows, gather=True)
        if self._table.segments(self._partitions) != self._segments:
            raise ConflictError(f"{self._table.path} was changed by another job")
        return count if self._table.commit(staging_path, batch, replaces) else 0


def append_split(
    rows: DataFrame,
    is_side_output: Column,
    main: Table,
    side: Table,
    batch: BatchId | None = None,
) -> tuple[int, int]:
    """Split `rows` between two identically partitioned tables in one write; return both counts.

    Each table's files also contain the other table's columns, which should be null there.
    """
    if main.includes(batch) and side.includes(batch):
        return 0, 0
    staging_path = _new_staging_path()
    metrics = Observation()
    day_col = main.partitioning.name
    columns = dict.fromkeys(main.schema.names + side.schema.names)
    tagged = rows.select(
        *columns, is_side_output.alias("aside"), main.partitioning.value.alias(day_col)
    )
    counts = count_if(~col("aside")).alias("false"), count_if("aside").alias("true")
    writer = tagged.observe(metrics, *counts).write.partitionBy("aside", day_col)
    writer.parquet(f"{main.path}/{staging_path}")

    def commit_split(table: Table, split: str) -> int:
        main.folder.make(f"{staging_path}/aside={split}")
        is_new = table.commit(f"{main.path}/{staging_path}/aside={split}", batch)
        return metrics.get[split] if is_new else 0

    appended_counts = commit_split(main, "false"), commit_split(side, "true")
    main.folder.remove(staging_path)
    return appended_counts


def list_unused_paths(spark: SparkSession, path: str) -> list[str]:
    """List a table's superseded and staging folders. Running jobs may still need the latter."""
    root = HadoopFolder(spark, path)
    names = root.matches(f"{{{SUPERSEDED_FOLDER},{STAGING_FOLDER}}}/*")
    return [f"{root.path}/{name}" for name in names]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer prune dependent operations."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).filter(lit(False))


def _new_staging_path() -> str:
    return f"{STAGING_FOLDER}/{uuid.uuid4().hex}"


def _get_writer_prefix(folder: str) -> str:
    return folder.rpartition("-")[0]
