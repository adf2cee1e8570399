"""Health and data quality metrics for the receiver and its feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    endswith,
    floor,
    greatest,
    lit,
    max_by,
    nanvl,
    octet_length,
    when,
)

from skyledger.functions import clock, fields, geo, wire
from skyledger.functions.common import with_pushdown_barrier
from skyledger.functions.geo import Receiver
from skyledger.operators import ranking
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.operators.timeline import with_running_max

SECTOR_DEGREES = 10
BAND_FEET = 10_000

PROFILED_FIELDS = [name for name in wire.MEASUREMENTS if name != "flight_id"]


def range_by_sector(
    messages: DataFrame, receiver: Receiver, horizon_nm: float = 300
) -> DataFrame:
    """Compute reception range by compass sector and altitude band.

    Positions beyond `horizon_nm` are treated as invalid and excluded.
    """
    distance = col("distance")
    sector = (
        floor(geo.bearing(*receiver, "lat", "lon") / SECTOR_DEGREES) * SECTOR_DEGREES
    )
    band = floor(col("altitude") / BAND_FEET) * BAND_FEET
    return (
        messages.filter(fields.has_position() & col("altitude").isNotNull())
        .withColumn(
            "distance", with_pushdown_barrier(geo.distance_nm(*receiver, "lat", "lon"))
        )
        .filter((distance > 0) & (distance <= horizon_nm))
        .groupBy(sector.cast("int").alias("sector"), band.alias("altitude_band"))
        .agg(
            count("*").alias("positions"),
            F.max(distance).alias("max_nm"),
            avg(distance).alias("mean_nm"),
        )
    )


def outages(
    messages: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find gaps in the message feed longer than `max_gap`.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are needed.
    """
    buckets = (
        messages.filter(col("parsed_time").isNotNull())
        .groupBy(clock.time_bucket_index("parsed_time", max_gap).alias("slot"))
        .agg(
            F.min("parsed_time").alias("silent_until"),
            F.max("parsed_time").alias("last"),
        )
    )
    gaps = with_running_max(
        buckets,
        keys=[],
        order=["silent_until"],
        inclusive=False,
        slice_length=clock.DAY,
        silent_from=col("last"),
    )
    start = col("silent_from")
    end = col("silent_until")
    seconds = clock.elapsed(start, end, clock.SECOND).alias("silent_seconds")
    return gaps.filter(end - start > lit(max_gap)).select(start, end, seconds)


def connections(reads: DataFrame) -> DataFrame:
    """Summarize each receiver connection's time range, data volume and how it was closed.

    `cut_reads` counts reads that end mid-line. `closed_by_receiver` means the last read was empty.
    `seconds_offline` is the preceding time with no open connection; null for the first connection.
    """
    size = octet_length("payload")
    ends_mid_line = (size > 0) & ~endswith("payload", lit(b"\n"))
    summaries = (
        reads.select(
            "connection_id",
            "read_id",
            "arrival",
            size.alias("size"),
            ends_mid_line.alias("cut"),
        )
        .distinct()
        .groupBy("connection_id")
        .agg(
            F.min("arrival").alias("first_read"),
            F.max("arrival").alias("last_read"),
            count("*").alias("reads"),
            F.sum("size").alias("bytes"),
            count_if("cut").alias("cut_reads"),
            (max_by("size", "read_id") == 0).alias("closed_by_receiver"),
        )
    )
    ordered = with_running_max(
        summaries,
        [],
        ["first_read", "connection_id"],
        inclusive=False,
        online_until=col("last_read"),
    )
    reconnect_time = greatest("first_read", "online_until")
    seconds_offline = clock.elapsed("online_until", reconnect_time, clock.SECOND)
    return ordered.withColumn("seconds_offline", seconds_offline).drop("online_until")


def clock_offsets(
    messages: DataFrame, late_threshold: timedelta = clock.MINUTE
) -> DataFrame:
    """Compute hourly clock offset statistics (ingest time minus receiver time), in seconds.

    A step in the exact median indicates a time zone change, and an extreme value indicates a clock
    reset. Messages more than `late_threshold` above the median count as delayed in transit.
    """
    keys = ["hour_start"]
    offset = col("offset")
    frequency = col("copies")
    offset_micros = clock.micros_between(fields.generated_at(), "parsed_time")
    offsets = (
        messages.filter(col("parsed_time").isNotNull())
        .select(
            clock.floor_time("parsed_time", clock.HOUR).alias("hour_start"),
            with_pushdown_barrier(offset_micros).alias("offset"),
        )
        .filter(offset.isNotNull())
    )
    counts = ranking.value_counts(offsets, keys, "offset")
    is_late = offset - col("lower_median") > late_threshold // clock.MICROSECOND
    return (
        counts.join(
            prepare_for_skew_join(
                ranking.compute_exact_medians(counts, keys, "offset")
            ),
            keys,
        )
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("messages"),
            clock.micros_to(F.min("lower_median"), clock.SECOND).alias("median_offset"),
            clock.micros_to(F.min(offset), clock.SECOND).alias("min_offset"),
            clock.micros_to(F.max(offset), clock.SECOND).alias("max_offset"),
            F.sum(when(is_late, frequency).otherwise(0)).alias("late_messages"),
        )
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile each measurement field's completeness, cardinality and range by transmission type."""
    keys = ["transmission_type", "field_name"]
    value = col("value")
    unpivoted = (
        messages.withColumns(
            {name: col(name).cast("double") for name in PROFILED_FIELDS}
        )
        .unpivot("transmission_type", PROFILED_FIELDS, "field_name", "value")
        .withColumn("value", nanvl(value, lit(None)))
    )
    return (
        ranking.value_counts(unpivoted, keys, "value")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("messages"),
            F.sum(when(value.isNull(), 0).otherwise(col("copies"))).alias("filled"),
            count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
