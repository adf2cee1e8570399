"""Forecast hourly traffic as a baseline for detecting receiver failures."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, unix_date, weekday

from skyledger.analytics.traffic import hourly_traffic
from skyledger.functions import clock
from skyledger.models.training import EvaluationResult
from skyledger.operators.sessions import filter_identified_messages
from skyledger.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-count, in aircraft, that shrinks each weekday factor towards 1 (an average day).
WEEKDAY_PRIOR = 100.0


def forecast_traffic(messages: DataFrame, test_days: int = 7) -> EvaluationResult:
    """Forecast hourly aircraft counts for the last `test_days` complete days from earlier days.

    The forecast is the hour-of-day mean multiplied by a day-of-week factor. The first and last
    dates are incomplete and are excluded. Reports the mean absolute error as `error`, and that of
    a baseline that always predicts the training mean as `constant_error`.
    """
    day, actual = col("day"), col("actual")
    hourly_counts = materialize(
        hourly_traffic(filter_identified_messages(messages)).select(
            "hour_start",
            col("aircraft_count").alias("actual"),
            unix_date(clock.day_of("hour_start")).alias("day"),
            weekday(clock.day_of("hour_start")).alias("weekday"),
            hour("hour_start").alias("hour"),
        )
    )
    first_day, last_day = (
        bound or 0 for bound in hourly_counts.agg(F.min(day), F.max(day)).first()
    )
    train = hourly_counts.filter((day > first_day) & (day < last_day - test_days))
    test = hourly_counts.filter(
        (day > first_day) & (day >= last_day - test_days) & (day < last_day)
    )
    train_mean = train.agg(avg(actual)).first()[0] or 0.0

    hourly_means = train.groupBy("hour").agg(avg(actual).alias("usual"))
    weekday_factor = (F.sum(actual) + WEEKDAY_PRIOR) / (
        count("*") * train_mean + WEEKDAY_PRIOR
    )
    predictions = (
        test.join(hourly_means, "hour", "left")
        .join(
            train.groupBy("weekday").agg(weekday_factor.alias("level")),
            "weekday",
            "left",
        )
        .fillna({"usual": 0.0, "level": 1.0})
        .select("hour_start", actual, (col("usual") * col("level")).alias("forecast"))
    )
    errors = predictions.agg(
        avg(F.abs(actual - col("forecast"))).alias("error"),
        avg(F.abs(actual - train_mean)).alias("constant_error"),
    )
    scores = errors.first().asDict()
    log.info("Traffic forecast, test days: %s", scores)
    return EvaluationResult(predictions, scores)
