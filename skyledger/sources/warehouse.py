"""The standard warehouse tables, stored under one root folder."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampNTZType

from skyledger import schemas
from skyledger.functions import clock
from skyledger.sources.table import CombineFn, Partitioning, Table, as_stored

# Each flight records the last correction applied, so an older correction cannot overwrite it.
STORED_FLIGHT_LOG = schemas.build_schema(
    schemas.FLIGHT_LOG, entry_id=LongType(), submitted_at=TimestampNTZType()
)

# For the same reason, each entry records its upload or last change, and deletes leave tombstones.
STORED_WATCHLIST = schemas.build_schema(
    schemas.PLANE_TRACKER,
    upload_id=LongType(),
    change_id=LongType(),
    changed_at=TimestampNTZType(),
    removed=BooleanType(),
)


def partition_by_day(column: str, name: str = "day") -> Partitioning:
    """Partition by the date of `column`. Rows with a null date share one partition."""
    return Partitioning(name, clock.day_of(column))


def partition_by_arrival_day() -> Partitioning:
    """Partition messages by their arrival date."""
    return partition_by_day("parsed_time", schemas.ARRIVAL_DAY)


def drop_tombstones(stored_watchlist: DataFrame) -> DataFrame:
    """Filter out watch list entries that are marked as removed."""
    return stored_watchlist.filter(~col("removed").eqNullSafe(True))


class Warehouse:
    """A catalog of the tables and stream checkpoints under `root`. Creating it writes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(
        self,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        combine: CombineFn = as_stored,
    ) -> Table:
        """Return the table called `name` in this warehouse."""
        return Table(self.spark, f"{self.root}/{name}", schema, partitioning, combine)

    def checkpoint(self, job_name: str) -> str:
        """Return the default checkpoint location for a streaming job."""
        return f"{self.root}/_checkpoints/{job_name}"

    @cached_property
    def messages(self) -> Table:
        """The backing table for `squitters`."""
        return self.table("squitters", schemas.SQUITTERS, partition_by_arrival_day())

    @cached_property
    def rejects(self) -> Table:
        """The table of rejected feed lines."""
        return self.table("rejects", schemas.REJECTS, partition_by_arrival_day())

    @cached_property
    def flights(self) -> Table:
        """The backing table for `flight_log`."""
        return self.table("flight_log", STORED_FLIGHT_LOG)

    @cached_property
    def watchlist(self) -> Table:
        """The backing table for `plane_tracker`."""
        return self.table("plane_tracker", STORED_WATCHLIST)

    def squitters(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the committed messages, optionally within an inclusive range of arrival dates."""
        return self.dated_squitters(first_day, last_day).drop(schemas.ARRIVAL_DAY)

    def dated_squitters(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read `squitters` with the partition column included, to allow partition pruning."""
        df = self.messages.scan()
        if first_day:
            df = df.filter(col(schemas.ARRIVAL_DAY) >= first_day.isoformat())
        if last_day:
            df = df.filter(col(schemas.ARRIVAL_DAY) <= last_day.isoformat())
        return df

    def flight_log(self, *metadata_cols: str) -> DataFrame:
        """Read the current flight log, with any requested metadata columns."""
        return self.flights.read().select(*schemas.FLIGHT_LOG.names, *metadata_cols)

    def plane_tracker(self, *metadata_cols: str) -> DataFrame:
        """Read the current watch list, with any requested metadata columns."""
        current_entries = drop_tombstones(self.watchlist.read())
        return current_entries.select(*schemas.PLANE_TRACKER.names, *metadata_cols)
