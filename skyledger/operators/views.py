"""The five standard views over the enriched message table, the flight log and the watch list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    lit,
)

from skyledger.functions import fields
from skyledger.functions.registration import is_decodable_tail
from skyledger.operators.intervals import join_intervals
from skyledger.operators.skew import sort_salt
from skyledger.schemas import ARRIVAL_DAY

LOCATION_COLUMNS = (
    "hex_ident",
    "n_num",
    "parsed_time",
    "lon",
    "lat",
    "altitude",
    "distance_nm",
)

# Message columns returned by `log_view` and `tracked_planes`.
RECORDED_COLUMNS = (
    "hex_ident",
    "n_num",
    "altitude",
    "ground_speed",
    "track",
    "lat",
    "lon",
    "distance_nm",
    "vertical_rate",
    "squawk",
    "emergency",
    "spi",
    "is_on_ground",
    "generated_date",
    "generated_time",
    "parsed_time",
)


def callsigns(squitters: DataFrame) -> DataFrame:
    """Return when each raw callsign was first and last seen, per address and arrival day."""
    # Group by the partition column when available so that date filters get partition pruning.
    day = col(ARRIVAL_DAY) if ARRIVAL_DAY in squitters.columns else fields.date_seen()
    return (
        squitters.filter(col("callsign") != "")
        .groupBy("callsign", "hex_ident", "n_num", day.alias("date_seen"))
        .agg(
            F.max("parsed_time").alias("last_seen"),
            F.min("parsed_time").alias("first_seen"),
        )
    )


def locations(squitters: DataFrame, min_lat: float = 0.0) -> DataFrame:
    """Return positions at or north of `min_lat`. Pass -90 to include the southern hemisphere."""
    return squitters.filter(col("lat") >= min_lat).select(*LOCATION_COLUMNS)


def log_view(
    squitters: DataFrame, flight_log: DataFrame, salted: bool = True
) -> DataFrame:
    """Return messages received during a logged flight, once per matching flight, oldest first."""
    return _select_recorded_sorted(
        join_logged_flights(squitters, flight_log), asc("parsed_time"), salted
    )


def most_seen(squitters: DataFrame) -> DataFrame:
    """Rank tail numbers by the number of distinct days seen, according to the receiver's clock."""
    day_count = count_distinct("generated_date").alias("count")
    return squitters.groupBy("n_num").agg(day_count).orderBy(desc("count"), "n_num")


def tracked_planes(
    squitters: DataFrame, plane_tracker: DataFrame, salted: bool = True
) -> DataFrame:
    """Return all messages from aircraft currently active on the watch list, newest first."""
    watched_messages = filter_by_tail_numbers(
        squitters, get_watched_tails(plane_tracker)
    )
    return _select_recorded_sorted(
        watched_messages, desc_nulls_first("parsed_time"), salted
    )


def all_views(
    squitters: DataFrame, flight_log: DataFrame, plane_tracker: DataFrame
) -> dict[str, DataFrame]:
    """Return the five views by name, omitting `sort_salt` to allow predicate pushdown."""
    return {
        "callsigns": callsigns(squitters),
        "locations": locations(squitters),
        "log_view": log_view(squitters, flight_log, salted=False),
        "most_seen": most_seen(squitters),
        "tracked_planes": tracked_planes(squitters, plane_tracker, salted=False),
    }


def flights(flight_log: DataFrame) -> DataFrame:
    """Rename the flight log's tail number column to `n_num` to match the message schema."""
    return flight_log.withColumnRenamed("n_num_log", "n_num")


def join_logged_flights(messages: DataFrame, flight_log: DataFrame) -> DataFrame:
    """Join messages to flights on tail number where the arrival is strictly within the flight."""
    return join_intervals(messages, flights(flight_log))


def get_watched_tails(plane_tracker: DataFrame) -> DataFrame:
    """Return the `n_num` of every active watch-list entry."""
    return plane_tracker.filter("active").select(col("n_num_tracked").alias("n_num"))


def filter_by_tail_numbers(messages: DataFrame, tail_numbers: DataFrame) -> DataFrame:
    """Keep messages whose `n_num` is in `tail_numbers`, without shuffling the messages."""
    return messages.join(_distinct_valid_tails(tail_numbers), "n_num", "left_semi")


def with_listed_flag(
    messages: DataFrame, tail_numbers: DataFrame, flag_col: str
) -> DataFrame:
    """Flag messages whose `n_num` is in `tail_numbers`, without shuffling the messages."""
    joined = messages.join(
        _distinct_valid_tails(tail_numbers).withColumn(flag_col, lit(True)),
        "n_num",
        "left",
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def _select_recorded_sorted(
    messages: DataFrame, sort_key: Column, salted: bool
) -> DataFrame:
    tiebreakers = [sort_salt()] if salted else ["generated_time", "hex_ident"]
    return messages.select(*RECORDED_COLUMNS).orderBy(sort_key, *tiebreakers)


def _distinct_valid_tails(tail_numbers: DataFrame) -> DataFrame:
    """Return the distinct tail numbers that could match a message, with a broadcast hint.

    Safe to broadcast for input of any size: under 1.2 million distinct strings of at most seven
    characters pass `is_decodable_tail`.
    """
    return broadcast(
        tail_numbers.select("n_num").filter(is_decodable_tail("n_num")).distinct()
    )
