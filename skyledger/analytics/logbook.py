"""Reconcile the pilots' flight log with received messages. Messages must have `n_num`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    trim,
    trunc,
    upper,
    when,
    year,
)

from skyledger.analytics.tracks import FIX_COLUMNS, with_legs
from skyledger.functions import clock, fields, registration
from skyledger.operators import intervals, views
from skyledger.operators.enrichment import with_tail_number
from skyledger.operators.interval_totals import aggregate_by_interval
from skyledger.operators.sessions import (
    SESSION_KEY,
    filter_identified_messages,
    row_count,
    sessionize,
)
from skyledger.operators.timeline import with_running_max
from skyledger.scratch import materialize

MAX_TAIL_LENGTH = 6


def flight_summaries(flight_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Summarize each logged flight's observed time range, peak altitude and speed, and distance."""
    flights = views.flights(flight_log)
    reports = materialize(
        views.filter_by_tail_numbers(
            messages.filter(col("parsed_time").isNotNull()), flights
        )
        .groupBy("n_num", *FIX_COLUMNS)
        .agg(
            count("*").alias("messages"),
            *(F.max(name).alias(name) for name in ("altitude", "ground_speed")),
        )
    )
    flight_stats = aggregate_by_interval(
        reports,
        flights,
        "log_id",
        messages=(F.sum, "messages"),
        first_seen=(F.min, "parsed_time"),
        last_seen=(F.max, "parsed_time"),
        max_altitude=(F.max, "altitude"),
        max_ground_speed=(F.max, "ground_speed"),
    )
    return (
        flight_log.select("log_id", "n_num_log")
        .join(flight_stats, "log_id", "left")
        .join(_compute_flown_distance(flights, reports), "log_id", "left")
        .fillna({"messages": 0, "flown_nm": 0.0})
    )


def pilot_hours(flight_log: DataFrame) -> DataFrame:
    """Count flights, aircraft and hours per pilot and month. Overlapping time is counted once."""
    keys = ["pilot", "month_start"]
    month = col("month_start")
    start = col("start_time")
    end = col("end_time")
    first_month = trunc(clock.day_of(start), "month")
    last_day = clock.day_of(end - lit(clock.MICROSECOND))
    month_diff = (
        12 * (year(last_day) - year(start)) + F.month(last_day) - F.month(start)
    )
    monthly = (
        flight_log.withColumn("pilot", lower(trim("pilot_name")))
        .filter((col("pilot") != "") & (start < end))
        .withColumn("month", explode(sequence(lit(0), month_diff)))
        .withColumn("month_start", add_months(first_month, "month"))
        .withColumn("start_time", greatest(start, clock.start_of_day(month)))
        .withColumn("end_time", least(end, clock.start_of_day(add_months(month, 1))))
    )
    counts = monthly.groupBy(*keys).agg(
        count("*").alias("flights"), count_distinct("n_num_log").alias("tail_numbers")
    )
    longest_by_start = monthly.groupBy(*keys, start).agg(F.max(end).alias("end_time"))
    uncovered_micros = greatest(
        clock.micros_between(greatest(start, "covered_until"), end), lit(0)
    )
    hours = (
        with_running_max(
            longest_by_start, keys, ["start_time"], inclusive=False, covered_until=end
        )
        .groupBy(*keys)
        .agg(clock.micros_to(F.sum(uncovered_micros), clock.HOUR).alias("hours"))
    )
    return counts.join(hours, keys)


def audit(flight_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per log entry and problem that makes `log_view` miss or duplicate messages."""
    flights = views.flights(flight_log)
    start = col("start_time")
    end = col("end_time")
    checks = {
        "bad_tail": ~registration.is_tail_number("n_num").eqNullSafe(True),
        "no_start": start.isNull(),
        "open": end.isNull(),
        "no_duration": end <= start,
    }
    problems = array_compact(
        array(*(when(cond, name) for name, cond in checks.items()))
    )
    return (
        flights.select("log_id", explode(problems).alias("problem"))
        .union(
            intervals.find_overlapping_intervals(flights).select(
                "log_id", lit("overlap")
            )
        )
        .union(
            _find_flights_without_messages(flights, messages).select(
                "log_id", lit("unheard")
            )
        )
    )


def proposed_tails(flight_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Suggest a corrected tail number for each log entry with no matching messages.

    Candidates are issued tail numbers observed during the flight and within edit distance 1 of the
    entry's alphanumeric characters. They are ranked by fewest `edits`, then highest `times_heard`.
    Joining on single-character deletion variants (symmetric delete) avoids a cross join.
    """
    normalized_tail = upper(regexp_replace("n_num", "[^A-Za-z0-9]", ""))
    unmatched = _find_flights_without_messages(
        views.flights(flight_log).dropna(subset="n_num"), messages
    )
    entries = materialize(
        unmatched.withColumn("spelling", normalized_tail).withColumnRenamed(
            "n_num", "n_num_log"
        )
    )
    is_issued = registration.is_issued_rank(registration.address_rank("hex_ident"))
    observations = messages.filter(is_issued).select("n_num", "parsed_time")
    tail_variants = (
        observations.select("n_num")
        .distinct()
        .withColumn("variant", _deletion_variants("n_num"))
    )
    candidates = materialize(
        entries.filter(length("spelling") <= MAX_TAIL_LENGTH + 1)
        .withColumn("variant", _deletion_variants("spelling"))
        .join(tail_variants, "variant")
        .withColumn("edits", levenshtein("spelling", "n_num"))
        .filter(col("edits") <= 1)
        .withColumn("option", struct("log_id", "edits", "n_num"))
        .select("option", "n_num", "start_time", "end_time")
        .distinct()
    )
    candidate_times = views.filter_by_tail_numbers(observations, candidates).distinct()
    best_match = F.min(
        struct("option.edits", (-col("times")).alias("fewer"), "option.n_num")
    )
    proposals = (
        aggregate_by_interval(candidate_times, candidates, "option", times=row_count())
        .groupBy("option.log_id")
        .agg(
            count("*").alias("candidates"),
            best_match["n_num"].alias("proposed_tail"),
            best_match["edits"].alias("edits"),
            (-best_match["fewer"]).alias("times_heard"),
        )
    )
    logged_tails = entries.select("log_id", "n_num_log")
    return logged_tails.join(proposals, "log_id", "left").fillna({"candidates": 0})


def unlogged_sightings(flight_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Find sessions with no message inside a logged flight, for aircraft that appear in the log."""
    flights = views.flights(flight_log)
    tail_messages = views.filter_by_tail_numbers(
        filter_identified_messages(messages), flights
    )
    flagged = intervals.with_coverage(tail_messages, flights, "logged")
    sessions = sessionize(flagged, messages=row_count(), logged=(F.max, "logged"))
    unlogged = with_tail_number(sessions.filter(~col("logged")), "aircraft")
    return unlogged.select(*SESSION_KEY, "session_end", "n_num", "messages")


def proposed_ends(
    flight_log: DataFrame, messages: DataFrame, max_delay: timedelta = clock.HOUR
) -> DataFrame:
    """Suggest an end time for each open flight, using its aircraft's next session end.

    The session must be active at the flight's start or begin within `max_delay` of it.
    """
    is_open = col("start_time").isNotNull() & col("end_time").isNull()
    open_flights = flight_log.filter(is_open).select(
        "log_id", "n_num_log", "start_time"
    )
    sessions = with_tail_number(
        sessionize(filter_identified_messages(messages)), "aircraft"
    ).select(
        "n_num",
        (col("session_start") - lit(max_delay + clock.MICROSECOND)).alias("start_time"),
        col("session_end").alias("end_time"),
    )
    proposals = (
        intervals.join_intervals(
            open_flights.toDF("log_id", "n_num", "parsed_time"), sessions
        )
        .groupBy("log_id")
        .agg(F.min("end_time").alias("proposed_end"))
    )
    return open_flights.join(proposals, "log_id", "left")


def _find_flights_without_messages(
    flights: DataFrame, messages: DataFrame
) -> DataFrame:
    tail_messages = views.filter_by_tail_numbers(messages, flights)
    message_counts = aggregate_by_interval(
        tail_messages, flights, "log_id", messages=row_count()
    )
    return flights.filter("start_time < end_time").join(
        message_counts, "log_id", "left_anti"
    )


def _deletion_variants(col_name: str) -> Column:
    """Explode a string column into its original value and every single-character deletion."""
    positions = sequence(lit(1), length(col_name) + 1)
    return explode(transform(positions, lambda pos: overlay(col_name, lit(""), pos, 1)))


def _compute_flown_distance(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute `flown_nm` per flight from distinct positions, excluding impossible legs.

    Legs are computed once per tail number. A flight's distance is the sum of the legs that end
    within it, minus any leg that crosses its start time.
    """
    positions = reports.filter(fields.has_position()).select("n_num", *FIX_COLUMNS)
    legs = with_legs(positions, "n_num").filter("is_flyable")
    leg = struct(col("previous.parsed_time").alias("start"), "parsed_time", "leg_nm")
    totals = aggregate_by_interval(
        legs, flights, "log_id", nm=(F.sum, "leg_nm"), first=(F.min, leg)
    )
    boundary_leg_nm = when(col("first.start") <= col("start_time"), col("first.leg_nm"))
    flown_nm = (col("nm") - boundary_leg_nm.otherwise(0.0)).alias("flown_nm")
    return totals.join(flights, "log_id").select("log_id", flown_nm)
