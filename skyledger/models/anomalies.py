"""Anomaly scores for sightings, relative to per-aircraft and per-area baselines.

Each minute of a sighting is binned on four aspects: grid cell (path), altitude, speed and time of
day. A value's area prior is the fraction of other sightings with that value, restricted to the same
cell for altitude and speed. The prior is then updated with the aircraft's own other sightings,
which carry more weight the longer its history. A sighting's surprisal for an aspect is the negative
log of the resulting probability, averaged over its minutes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    hour,
    inline,
    lit,
    log2,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from skyledger.functions import clock, fields
from skyledger.functions.geo import Receiver
from skyledger.models.training import finite_or_null
from skyledger.operators.sessions import (
    SESSION_KEY,
    filter_identified_messages,
    with_session_start,
)
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.scratch import materialize

ASPECTS = ("path", "altitude", "speed", "hour")

CELL_NM = 20
BAND_FEET = 5000
BAND_KNOTS = 60
BAND_HOURS = 3

# Weight of the area prior, as a pseudo-count of the aircraft's own sightings.
AREA_WEIGHT = 3.0

# An aspect observed for this long gets half weight, so one corrupt message cannot top the ranking.
HALF_WEIGHT_MINUTES = 2.0


def score_sightings(messages: DataFrame, receiver: Receiver) -> DataFrame:
    """Return each sighting's per-aspect scores, overall `score` and top contributing aspect.

    An aspect's score is the z-score of its surprisal across all sightings, down-weighted for short
    observations, or null if the aspect was not observed. `score` is the L2 norm of the positive
    aspect scores.
    """
    surprisals = materialize(
        _compute_surprisal(materialize(_aggregate_observations(messages, receiver)))
    )
    # One row for each of the four aspects.
    aspect_stats = surprisals.groupBy("aspect").agg(
        avg("surprise").alias("usual"), stddev_pop("surprise").alias("spread")
    )
    stddev = col("spread")
    minutes = col("minutes")
    score = col("aspect_score")
    z_score = when(stddev > 1e-9, (col("surprise") - col("usual")) / stddev).otherwise(
        0.0
    )

    def get_aspect_score(aspect: str) -> Column:
        return F.max(when(col("aspect") == aspect, score)).alias(f"{aspect}_score")

    return (
        surprisals.join(broadcast(aspect_stats), "aspect")
        .withColumn("aspect_score", z_score * minutes / (minutes + HALF_WEIGHT_MINUTES))
        .groupBy(*SESSION_KEY)
        .agg(
            F.max(minutes).alias("minutes_heard"),
            *map(get_aspect_score, ASPECTS),
            sqrt(F.sum(greatest(score, lit(0.0)) ** 2)).alias("score"),
            F.max(when(score > 0, struct(score, "aspect")))["aspect"].alias(
                "main_cause"
            ),
        )
    )


def _aggregate_observations(messages: DataFrame, receiver: Receiver) -> DataFrame:
    """Count the minutes observed per sighting and (aspect, area, value)."""
    identified_messages = filter_identified_messages(messages)
    minute_stats = identified_messages.groupBy(
        "aircraft", clock.time_bucket_index("parsed_time", clock.MINUTE)
    ).agg(
        F.min("parsed_time").alias("parsed_time"),
        *(
            avg(when(fields.has_position(), col(name))).alias(name)
            for name in ("lat", "lon")
        ),
        F.min("altitude").alias("altitude"),
        F.min(finite_or_null("ground_speed")).alias("speed"),
    )
    x, y = (floor(offset_nm / CELL_NM) for offset_nm in receiver.to_plane("lat", "lon"))
    cell = when(x.isNotNull(), xxhash64(x, y))
    global_area = lit(0)

    def build_observation(aspect: str, area: Column, value: Column) -> Column:
        area = coalesce(area, global_area).cast("long")
        return struct(
            lit(aspect).alias("aspect"), area.alias("area"), value.alias("value")
        )

    observations = array(
        build_observation("path", global_area, cell),
        build_observation("altitude", cell, floor(col("altitude") / BAND_FEET)),
        build_observation("speed", cell, floor(col("speed") / BAND_KNOTS)),
        build_observation("hour", global_area, floor(hour("parsed_time") / BAND_HOURS)),
    )
    return (
        with_session_start(minute_stats, identified_messages)
        .select(*SESSION_KEY, inline(observations))
        .dropna(subset="value")
        .groupBy(*SESSION_KEY, "aspect", "area", "value")
        .agg(count("*").alias("minutes"))
    )


def _compute_surprisal(observations: DataFrame) -> DataFrame:
    """Compute each sighting's mean surprisal per aspect, using leave-one-out counts."""
    groupings = {
        "area_alike": ["aspect", "area", "value"],
        "area_all": ["aspect", "area"],
        "own_alike": ["aircraft", "aspect", "value"],
        "own_all": ["aircraft", "aspect"],
    }
    with_counts = observations
    for name, keys in groupings.items():
        other_counts = observations.groupBy(*keys).agg(
            (count_distinct(*SESSION_KEY) - 1).alias(name)
        )
        with_counts = with_counts.join(prepare_for_skew_join(other_counts), keys)
    area_prior = (col("area_alike") + 0.5) / (col("area_all") + 1)
    probability = (col("own_alike") + AREA_WEIGHT * area_prior) / (
        col("own_all") + AREA_WEIGHT
    )
    total_minutes = F.sum("minutes")
    return with_counts.groupBy(*SESSION_KEY, "aspect").agg(
        total_minutes.alias("minutes"),
        (F.sum(-log2(probability) * col("minutes")) / total_minutes).alias("surprise"),
    )
