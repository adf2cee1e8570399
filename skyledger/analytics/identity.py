"""Aircraft identity: mappings and conflicts among addresses, tail numbers, callsigns and owners."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, lower, upper, when

from skyledger.functions import clock, fields, registration
from skyledger.operators import views
from skyledger.operators.components import with_connected_component
from skyledger.operators.enrichment import with_icao_address, with_tail_number
from skyledger.operators.sessions import filter_identified_messages, sessionize
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.scratch import materialize


def listed_addresses(
    tail_tables: Mapping[str, DataFrame], messages: DataFrame
) -> DataFrame:
    """Union the tail number tables and add each row's ICAO address and message count.

    `tail_tables` maps each source table name to a single-column DataFrame of tail numbers.
    """
    entries = reduce(
        lambda acc, df: acc.union(df),
        (df.select(lit(name), "*") for name, df in tail_tables.items()),
    ).toDF("source_table", "tail_number")
    # At most 2 ** 20 lower-case addresses pass the filter, so their counts are safe to broadcast.
    message_counts = (
        messages.filter(registration.is_decodable_address("hex_ident"))
        .groupBy(lower("hex_ident").alias("icao_address"))
        .agg(count("*").alias("messages"))
    )
    return (
        with_icao_address(entries, "tail_number")
        .join(broadcast(message_counts), "icao_address", "left")
        .select("source_table", "tail_number", "icao_address", "messages")
        .fillna({"messages": 0})
    )


def tail_number_collisions(
    messages: DataFrame, plane_tracker: DataFrame, flight_log: DataFrame
) -> DataFrame:
    """Find non-US addresses that decode to a tail number, and the addresses they collide with."""
    message_counts = messages.groupBy(upper("hex_ident").alias("aircraft")).agg(
        count("*").alias("messages")
    )
    is_issued = registration.is_issued_rank(registration.address_rank("aircraft"))
    decoded = with_tail_number(message_counts.filter(~is_issued), "aircraft")
    true_address = when(registration.is_tail_number("n_num"), upper("icao_address"))
    collisions = (
        with_icao_address(decoded, "n_num")
        .withColumn("true_address", true_address)
        .join(
            message_counts.toDF("true_address", "true_messages"), "true_address", "left"
        )
        .fillna({"true_messages": 0})
    )
    collisions = views.with_listed_flag(
        collisions, views.get_watched_tails(plane_tracker), "watched"
    )
    return views.with_listed_flag(
        collisions, views.flights(flight_log), "logged"
    ).select(
        "aircraft",
        "n_num",
        "messages",
        "true_address",
        "true_messages",
        "watched",
        "logged",
    )


def callsign_tail_mismatches(messages: DataFrame) -> DataFrame:
    """Find aircraft whose callsign is a tail number other than the one their address encodes."""
    tail_callsigns = (
        _select_callsign_reports(messages)
        .filter(registration.is_tail_number("callsign"))
        .groupBy("aircraft", "callsign")
        .agg(
            count("*").alias("messages"),
            F.min("parsed_time").alias("first_seen"),
            F.max("parsed_time").alias("last_seen"),
        )
    )
    return (
        with_tail_number(tail_callsigns, "aircraft", strict=True, name="n_num_strict")
        .filter(~col("n_num_strict").eqNullSafe(col("callsign")))
        .select(
            "aircraft",
            "callsign",
            "n_num_strict",
            "messages",
            "first_seen",
            "last_seen",
        )
    )


def callsign_sharing_groups(messages: DataFrame) -> DataFrame:
    """Group aircraft into fleets using the connected components of the shared-callsign graph.

    For each callsign, aircraft are linked only to the one with the smallest address. This gives
    the same components as linking every pair.
    """
    callsigns = materialize(
        _select_callsign_reports(messages)
        .filter(col("callsign").rlike(r"\A[A-Z][A-Z0-9]{1,7}\z"))
        .select("aircraft", "callsign")
        .distinct()
    )
    min_aircraft = prepare_for_skew_join(
        callsigns.groupBy("callsign").agg(F.min("aircraft").alias("b"))
    )
    edges = callsigns.join(min_aircraft, "callsign").select(
        col("aircraft").alias("a"), "b"
    )
    members = with_connected_component(
        callsigns.groupBy("aircraft").agg(count("*").alias("callsigns")),
        "aircraft",
        edges,
    )
    groups = members.groupBy("component").agg(
        F.min("aircraft").alias("group_id"), count("*").alias("group_size")
    )
    grouped = members.join(prepare_for_skew_join(groups), "component")
    return grouped.select("aircraft", "group_id", "group_size", "callsigns")


def fleet_utilization(fleet: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each owner's fleet size, observed aircraft count, session count and hours in view."""
    hours = clock.elapsed("session_start", "session_end", clock.HOUR)
    usage = (
        sessionize(filter_identified_messages(messages))
        .groupBy("aircraft")
        .agg(count("*").alias("sessions"), F.sum(hours).alias("hours"))
    )
    usage_by_tail = with_tail_number(usage, "aircraft", strict=True, name="tail_number")
    return (
        fleet.select("owner_name", "tail_number")
        .distinct()
        .join(usage_by_tail, "tail_number", "left")
        .groupBy("owner_name")
        .agg(
            count("tail_number").alias("tail_numbers"),
            count("aircraft").alias("heard"),
            F.sum("sessions").alias("sessions"),
            F.sum("hours").alias("hours_in_view"),
        )
        .fillna(0)
    )


def _select_callsign_reports(messages: DataFrame) -> DataFrame:
    reports = filter_identified_messages(messages.filter(col("callsign") != ""))
    return reports.select(
        "aircraft", "parsed_time", fields.canonical_callsign().alias("callsign")
    )
