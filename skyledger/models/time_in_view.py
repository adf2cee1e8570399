"""Predict an aircraft's remaining time in view from the first minutes of its session."""

import logging
from datetime import timedelta

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    hypot,
    lit,
    radians,
    sin,
    struct,
    try_divide,
    when,
)

from skyledger.functions import clock, fields
from skyledger.functions.geo import Receiver
from skyledger.models import training
from skyledger.operators.sessions import (
    SESSION_KEY,
    filter_identified_messages,
    sessionize,
    with_session_start,
)
from skyledger.scratch import cached, materialize

log = logging.getLogger(__name__)

OBSERVATION_WINDOW = timedelta(minutes=5)


def build_initial_features(messages: DataFrame, receiver: Receiver) -> DataFrame:
    """Return initial `features` and minutes remaining for sessions longer than the observation window."""
    identified = filter_identified_messages(messages)
    x, y = receiver.to_plane("lat", "lon")
    position = struct("parsed_time", x.alias("x"), y.alias("y"))
    valid_position = when(receiver.could_hear("lat", "lon"), position)
    observed = (
        with_session_start(identified, identified)
        .filter(clock.within("session_start", "parsed_time", OBSERVATION_WINDOW))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(valid_position).alias("first"),
            F.max(valid_position).alias("last"),
            *(
                F.max(fields.timestamped_value(name))["value"].alias(name)
                for name in ("altitude", "ground_speed", "track")
            ),
            avg("vertical_rate").alias("climb"),
            avg(fields.flag_is_on("is_on_ground").cast("int")).alias("on_ground"),
            count("*").alias("messages"),
        )
    )

    first = col("first")
    last = col("last")
    heading = radians("track")
    entry_range = hypot(first.x, first.y)
    to_closest_approach = -(last.x * sin(heading) + last.y * cos(heading))
    miss_distance = F.abs(last.x * cos(heading) - last.y * sin(heading))
    # On a constant heading, an aircraft exits coverage at roughly its entry range.
    hours_to_exit = try_divide(to_closest_approach + entry_range, "ground_speed")
    features = training.feature_vector(
        [last.x, last.y, entry_range, to_closest_approach, miss_distance, hours_to_exit]
        + ["altitude", "ground_speed", "track", "climb", "on_ground", "messages"]
    )
    observation_end = col("session_start") + lit(OBSERVATION_WINDOW)
    return (
        sessionize(identified)
        .filter(col("session_end") > observation_end)
        .join(observed, SESSION_KEY)
        .select(
            *SESSION_KEY,
            training.is_held_out().alias("held_out"),
            clock.elapsed(observation_end, "session_end", clock.MINUTE).alias(
                "actual_minutes"
            ),
            features.alias("features"),
        )
    )


def predict_time_in_view(
    messages: DataFrame, receiver: Receiver
) -> training.EvaluationResult:
    """Fit a random forest and predict minutes remaining for every row of `build_initial_features`.

    Reports the held-out MAE of the model (`error`) and of the training mean (`constant_error`).
    """
    actual = col("actual_minutes")
    sessions = materialize(build_initial_features(messages, receiver))
    train = sessions.filter(~col("held_out"))
    train_count, train_mean = train.agg(count("*"), avg(actual)).first()
    if train_count:
        regressor = RandomForestRegressor(
            labelCol="actual_minutes",
            predictionCol="predicted_minutes",
            numTrees=30,
            maxDepth=7,
            minInstancesPerNode=3,
            seed=training.SEED,
        )
        with cached(
            training.repartition_deterministically(train, train_count, SESSION_KEY)
        ) as repartitioned:
            predictions = regressor.fit(repartitioned).transform(sessions)
    else:
        predictions = sessions.withColumn("predicted_minutes", lit(0.0))

    errors = predictions.filter("held_out").agg(
        avg(F.abs(actual - col("predicted_minutes"))).alias("error"),
        avg(F.abs(actual - (train_mean or 0.0))).alias("constant_error"),
    )
    scores = errors.first().asDict()
    log.info("Time in view, held out: %s", scores)
    return training.EvaluationResult(predictions.drop("features"), scores)
