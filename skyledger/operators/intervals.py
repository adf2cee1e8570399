"""Range joins between timestamped points and time intervals with the same tail number.

Joining on the tail number alone would send the busiest aircraft to a single task and compare each
of its messages with each of its flights. Adding an hourly bucket to the join key spreads that
aircraft across partitions and compares each message only with flights in the same hour.

Points have `n_num` and `parsed_time`. Intervals have `n_num`, `start_time` and `end_time`, and
both bounds are exclusive. Nulls never match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from skyledger.functions import clock
from skyledger.functions.registration import is_decodable_tail
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.operators.timeline import preceding_rows_window

BUCKET_DURATION = clock.HOUR

# Limits how many buckets an interval is unconditionally exploded into, so an entry that ends in
# the year 9999 costs no more than one that spans the data.
SHORT_INTERVAL_BUCKETS = 24

# Bucket sizes of 2 ** n hours: 1 hour, 32 hours, six weeks and effectively unbounded.
LEVEL_BITS = (0, 5, 10, 30)


def join_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each point to every interval that contains it, keeping the columns of both.

    Points are scanned once. Long intervals use coarser buckets, and each point is replicated only
    to the levels used by its tail number's intervals. Only tail numbers decodable from an address
    are included. There are under 1.2 million, so their levels can always be broadcast.
    """
    intervals_with_level = _with_level(intervals.filter(is_decodable_tail("n_num")))
    levels = broadcast(
        intervals_with_level.groupBy("n_num").agg(collect_set("_bits").alias("_bits"))
    )
    replicated = points.join(levels, "n_num").withColumn("_bits", explode("_bits"))
    return _join_by_level(
        replicated, _time_bucket("parsed_time"), intervals_with_level, "n_num"
    ).filter(_is_in_interval())


def with_coverage(
    points: DataFrame, intervals: DataFrame, output_col: str
) -> DataFrame:
    """Add a flag for whether any interval contains the point, without duplicating points."""
    bounds = intervals.select("n_num", "start_time", "end_time")
    disjoint = prepare_for_skew_join(
        _merge_overlaps(_explode_to_buckets(bounds, points))
    )
    joined = _join_on_bucket(points, disjoint)
    return joined.withColumn(output_col, col("end_time").isNotNull()).drop(
        "start_time", "end_time"
    )


def find_overlapping_intervals(intervals: DataFrame, key: str = "n_num") -> DataFrame:
    """Return intervals that overlap another with the same `key`. Adjacent intervals do not count.

    Overlapping intervals always share the bucket where the later one starts. With each bucket
    sorted by start time, it is enough to check the maximum preceding end and the next start.
    """
    interval_cols = [key, "start_time", "end_time"]
    deduplicated = (
        intervals.dropna(subset=interval_cols)
        .groupBy(*interval_cols)
        .agg(count("*").alias("_copies"))
    )
    starts = deduplicated.select(key, col("start_time").alias("parsed_time"))
    window = Window.partitionBy("_key", "_bucket").orderBy("start_time", "end_time")
    has_overlap = (
        (col("_copies") > 1)
        | (F.max("end_time").over(preceding_rows_window(window)) > col("start_time"))
        | (lead("start_time").over(window) < col("end_time"))
    )
    overlapping = (
        _explode_to_buckets(deduplicated, starts, key)
        .withColumn("_overlaps", has_overlap)
        .filter("_overlaps")
    )
    return intervals.join(
        overlapping.withColumnRenamed("_key", key), interval_cols, "left_semi"
    )


def _time_bucket(time_col: str) -> Column:
    return clock.time_bucket_index(time_col, BUCKET_DURATION)


def _with_level(intervals: DataFrame) -> DataFrame:
    """Keep intervals of positive duration and add `_bits`, the finest level within the bucket limit."""
    hours = _time_bucket("end_time") - _time_bucket("start_time")
    level = lit(LEVEL_BITS[-1])
    for bits in reversed(LEVEL_BITS[:-1]):
        level = when(hours <= SHORT_INTERVAL_BUCKETS << bits, bits).otherwise(level)
    return intervals.filter(col("start_time") < col("end_time")).withColumn(
        "_bits", level
    )


def _join_by_level(
    df: DataFrame, hour_bucket: Column, intervals: DataFrame, key: str
) -> DataFrame:
    """Join rows to the intervals that overlap their bucket at the level given by `_bits`."""

    def coarsen(bucket: Column) -> Column:
        return call_function("shiftright", bucket, col("_bits"))

    interval_buckets = explode(
        sequence(coarsen(_time_bucket("start_time")), coarsen(_time_bucket("end_time")))
    )
    return (
        df.withColumn("_coarse", coarsen(hour_bucket))
        .join(
            intervals.withColumn("_coarse", interval_buckets), [key, "_bits", "_coarse"]
        )
        .drop("_bits", "_coarse")
    )


def _explode_to_buckets(
    intervals: DataFrame, points: DataFrame, key: str = "n_num"
) -> DataFrame:
    """Explode intervals into hourly buckets. Long intervals only get buckets that contain points."""
    start_bucket = _time_bucket("start_time")
    end_bucket = _time_bucket("end_time")
    intervals_with_level = _with_level(intervals)
    is_short = col("_bits") == 0
    point_buckets = points.select(
        key, _time_bucket("parsed_time").alias("_bucket")
    ).distinct()
    replicated = point_buckets.withColumn("_bits", explode(lit(list(LEVEL_BITS[1:]))))
    short_bucketed = intervals_with_level.filter(is_short).withColumn(
        "_bucket", explode(sequence(start_bucket, end_bucket))
    )
    long_candidates = _join_by_level(
        replicated, col("_bucket"), intervals_with_level.filter(~is_short), key
    )
    long_bucketed = long_candidates.filter(
        col("_bucket").between(start_bucket, end_bucket)
    )
    return (
        short_bucketed.drop("_bits")
        .unionByName(long_bucketed)
        .withColumnRenamed(key, "_key")
    )


def _merge_overlaps(bucketed: DataFrame) -> DataFrame:
    """Merge overlapping intervals per bucket. Adjacent ones stay separate, as bounds are exclusive."""
    bucket_cols = ["_key", "_bucket"]
    min_start_time = clock.time_bucket_start("_bucket", BUCKET_DURATION) - lit(
        clock.MICROSECOND
    )
    window = Window.partitionBy(*bucket_cols).orderBy("start_time")
    has_overlap = (
        col("start_time") < F.max("end_time").over(preceding_rows_window(window))
    ).eqNullSafe(True)
    return (
        bucketed.groupBy(
            *bucket_cols, greatest("start_time", min_start_time).alias("start_time")
        )
        .agg(F.max("end_time").alias("end_time"))
        .withColumn("_opening", when(~has_overlap, col("start_time")))
        .withColumn("start_time", F.max("_opening").over(window))
        .groupBy(*bucket_cols, "start_time")
        .agg(F.max("end_time").alias("end_time"))
    )


def _is_in_interval() -> Column:
    return (col("start_time") < col("parsed_time")) & (
        col("parsed_time") < col("end_time")
    )


def _join_on_bucket(points: DataFrame, bucketed: DataFrame) -> DataFrame:
    same_bucket = (col("n_num") == col("_key")) & (
        _time_bucket("parsed_time") == col("_bucket")
    )
    return points.join(bucketed, same_bucket & _is_in_interval(), "left").drop(
        "_key", "_bucket"
    )
