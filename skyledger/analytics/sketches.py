"""Approximate aggregations using sketches whose size is independent of the message count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    upper,
)

from skyledger.functions import fields, geo
from skyledger.functions.geo import Receiver
from skyledger.operators.sessions import filter_identified_messages
from skyledger.operators.timeline import cumulative_daily_window

# 2 ** 15 HyperLogLog registers: at most 32 kB a day, for a standard error of 0.6 percent.
REGISTER_BITS = 15

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

PERCENTILES = (50, 90, 99)


def daily_sketches(messages: DataFrame) -> DataFrame:
    """Return the message count and a HyperLogLog sketch of distinct aircraft for each day."""
    by_day = filter_identified_messages(messages).groupBy(fields.date_seen())
    return by_day.agg(
        count("*").alias("messages"),
        hll_sketch_agg("aircraft", REGISTER_BITS).alias("sketch"),
    )


def merge_days(sketches: DataFrame) -> DataFrame:
    """Merge the `daily_sketches` of separate loads into one row per day."""
    return sketches.groupBy("date_seen").agg(
        F.sum("messages").alias("messages"), hll_union_agg("sketch").alias("sketch")
    )


def distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct aircraft from the daily sketches."""
    cumulative_window = cumulative_daily_window("date_seen")
    merged_sketch = hll_union_agg("sketch")
    return sketches.select(
        "date_seen",
        "messages",
        hll_sketch_estimate("sketch").alias("aircraft_day"),
        hll_sketch_estimate(
            merged_sketch.over(cumulative_window.rangeBetween(-6, 0))
        ).alias("aircraft_week"),
        hll_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
            "aircraft_to_date"
        ),
    )


def range_quantiles(messages: DataFrame, receiver: Receiver) -> DataFrame:
    """Estimate daily percentiles of the distance from the receiver to reported positions."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    distance = geo.distance_nm(*receiver, "lat", "lon").alias("distance")
    quantiles = percentile_approx("distance", probabilities, QUANTILE_ACCURACY)
    return (
        messages.filter(col("parsed_time").isNotNull() & fields.has_position())
        .select(fields.date_seen(), distance)
        .groupBy("date_seen")
        .agg(
            count("*").alias("positions"),
            *(
                quantiles[index].alias(f"p{value}_nm")
                for index, value in enumerate(PERCENTILES)
            ),
        )
    )


def heavy_aircraft(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return heavy hitters: aircraft that sent at least `min_share` of messages with an address.

    A Misra-Gries pass with O(1 / min_share) counters finds candidates with no false negatives.
    The candidate set is bounded, so it is safe to broadcast for a second pass that counts them.
    """
    senders = messages.filter(col("hex_ident") != "").select(
        upper("hex_ident").alias("sender")
    )
    frequent_items = senders.freqItems(["sender"], min_share / 2).toDF("senders")
    candidates = broadcast(frequent_items.select(explode("senders").alias("aircraft")))
    message_count = col("estimated_messages")
    total_count = col("total_messages")
    return (
        senders.join(candidates, col("sender") == col("aircraft"), "left")
        .groupBy("aircraft")
        .agg(count("*").alias("estimated_messages"))
        .agg(
            collect_list(struct("aircraft", message_count)).alias("counts"),
            F.sum(message_count).alias("total_messages"),
        )
        .select(inline("counts"), total_count)
        .filter(
            col("aircraft").isNotNull() & (message_count / total_count >= min_share)
        )
    )
