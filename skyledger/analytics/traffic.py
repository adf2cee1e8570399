"""Traffic statistics by time period, operator and aircraft."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    desc,
    explode,
    greatest,
    hour,
    lag,
    least,
    lit,
    map_from_entries,
    min_by,
    row_number,
    sequence,
    stack,
    struct,
    substring,
    unix_date,
)

from skyledger.functions import clock, fields, registration
from skyledger.operators.enrichment import with_tail_number
from skyledger.operators.sessions import filter_identified_messages, sessionize
from skyledger.operators.timeline import cumulative_daily_window


def hourly_traffic(messages: DataFrame) -> DataFrame:
    """Count messages, positions and aircraft for all 24 hours of every day that has a message."""
    is_us = registration.is_issued_rank(registration.address_rank("aircraft"))
    hour_keys = [
        clock.day_of("parsed_time").alias("day"),
        hour("parsed_time").alias("hour"),
    ]
    hourly_counts = (
        messages.filter(col("parsed_time").isNotNull())
        .groupBy(*hour_keys, fields.aircraft().alias("aircraft"))
        .agg(
            count("*").alias("messages"),
            count_if(fields.has_position()).alias("positions"),
        )
        .groupBy("day", "hour")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("positions").alias("positions"),
            count("aircraft").alias("aircraft_count"),
            count_if(is_us).alias("us_aircraft_count"),
        )
    )
    count_columns = hourly_counts.columns[2:]
    counts_by_hour = map_from_entries(
        collect_list(struct("hour", struct(*count_columns)))
    )
    return (
        hourly_counts.groupBy("day")
        .agg(counts_by_hour.alias("by_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            (clock.start_of_day("day") + lit(clock.HOUR) * col("hour")).alias(
                "hour_start"
            ),
            *(col("by_hour")[col("hour")][name].alias(name) for name in count_columns),
        )
        .fillna(0)
    )


def peak_aircraft_in_view(messages: DataFrame) -> DataFrame:
    """Return each day's peak count of concurrent aircraft and the time it was first reached.

    Computes a running sum of deltas within each minute, then offsets it by the total of the day's
    earlier minutes, so no single task processes all of a day's sightings.
    """
    # Negate the count so that the minimum struct is the highest count at its earliest time.
    peak = F.min(struct((-col("level")).alias("negated"), "time")).alias("peak")
    minute_window = Window.partitionBy("day", "minute").orderBy("time")
    minute_stats = (
        _compute_in_view_deltas(messages)
        .withColumn("minute", clock.time_bucket_index("time", clock.MINUTE))
        .withColumn("level", F.sum("step").over(minute_window))
        .groupBy("day", "minute")
        .agg(F.sum("step").alias("step"), peak)
    )
    minute_offset = F.sum("step").over(
        Window.partitionBy("day").orderBy("minute")
    ) - col("step")
    return (
        minute_stats.select(
            "day", "peak.time", (minute_offset - col("peak.negated")).alias("level")
        )
        .groupBy("day")
        .agg(peak)
        .select(
            clock.day_of("peak.time").alias("date_seen"),
            (-col("peak.negated")).alias("peak_aircraft"),
            col("peak.time").alias("peak_time"),
        )
    )


def top_operators(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's busiest operators, using callsigns starting with three letters and a digit."""
    flights = (
        filter_identified_messages(messages.filter(col("callsign") != ""))
        .select(
            fields.date_seen(),
            "aircraft",
            fields.canonical_callsign().alias("callsign"),
        )
        .filter(col("callsign").rlike(r"\A[A-Z]{3}[0-9]"))
        .distinct()
    )
    rank_window = Window.partitionBy("date_seen").orderBy(
        desc("flights"), "operator_code"
    )
    return (
        flights.groupBy("date_seen", substring("callsign", 1, 3).alias("operator_code"))
        .agg(
            count("*").alias("flights"),
            count_distinct("aircraft").alias("aircraft_count"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("date_seen", "place", "operator_code", "flights", "aircraft_count")
    )


def new_and_returning_aircraft(messages: DataFrame) -> DataFrame:
    """Count first-seen and returning aircraft per day."""
    visits = (
        filter_identified_messages(messages)
        .select("aircraft", fields.date_seen())
        .distinct()
    )
    previous_visit = lag("date_seen").over(
        Window.partitionBy("aircraft").orderBy("date_seen")
    )
    gap_days = col("absence")
    return (
        visits.withColumn("absence", datediff("date_seen", previous_visit))
        .groupBy("date_seen")
        .agg(
            count_if(gap_days.isNull()).alias("new_aircraft"),
            count(gap_days).alias("returning_aircraft"),
            count_if(gap_days >= 7).alias("back_after_week"),
        )
        .withColumn(
            "total_aircraft",
            F.sum("new_aircraft").over(cumulative_daily_window("date_seen")),
        )
    )


def visit_streaks(messages: DataFrame) -> DataFrame:
    """Count each tail number's streaks of consecutive days (receiver time) and find the longest."""
    day = col("generated_date")
    visits = messages.filter(day.isNotNull()).select("hex_ident", day).distinct()
    # Gaps and islands: the date minus its rank is constant within a streak.
    streak_id = unix_date(day) - dense_rank().over(
        Window.partitionBy("n_num").orderBy(day)
    )
    streak_days = (datediff(F.max(day), F.min(day)) + 1).cast("long")
    return (
        with_tail_number(visits)
        .filter(col("n_num").isNotNull())
        .withColumn("streak", streak_id)
        .groupBy("n_num", "streak")
        .agg(F.min(day).alias("start"), streak_days.alias("days"))
        .groupBy("n_num")
        .agg(
            F.sum("days").alias("days_seen"),
            count("*").alias("streaks"),
            F.max("days").alias("longest_streak"),
            min_by("start", struct(-col("days"), "start")).alias("streak_start"),
        )
    )


def _compute_in_view_deltas(messages: DataFrame) -> DataFrame:
    """Return the net change in aircraft in view at each timestamp. The count resets to 0 daily."""
    start = col("session_start")
    end = col("session_end")
    day = col("day")
    days = sequence(
        clock.time_bucket_index(start, clock.DAY),
        clock.time_bucket_index(end, clock.DAY),
    )
    entry_time = greatest(start, clock.time_bucket_start(day, clock.DAY))
    exit_time = least(
        end + lit(clock.MICROSECOND), clock.time_bucket_start(day + 1, clock.DAY)
    )
    deltas = stack(lit(2), entry_time, lit(1), exit_time, lit(-1))
    return (
        sessionize(filter_identified_messages(messages))
        .withColumn("day", explode(days))
        .select(day, deltas.alias("time", "step"))
        .groupBy(day, "time")
        .agg(F.sum("step").alias("step"))
    )
