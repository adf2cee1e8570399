"""File exports for external tools. Each export fails if its output folder already exists."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, when

from skyledger.analytics import maps
from skyledger.functions import clock, wire
from skyledger.functions.common import with_pushdown_barrier
from skyledger.operators.parsing import with_reason
from skyledger.operators.skew import sort_salt
from skyledger.scratch import materialize

log = logging.getLogger(__name__)


def export_feed(messages: DataFrame, path: str) -> DataFrame:
    """Write messages as feed text and return (hex_ident, parsed_time, value) for exported rows.

    `<path>/feed` is partitioned by arrival date; reading its files by name gives arrival order.
    Messages that could not be re-ingested are written to `<path>/unexportable` instead.
    """
    address = col("hex_ident").alias("address")
    value = col("value")
    lines = messages.select(
        address,
        "parsed_time",
        with_pushdown_barrier(wire.format_feed_line()).alias("value"),
    )
    line_break_reason = when(value.contains("\r") | value.contains("\n"), "line_break")
    validated = materialize(
        with_reason(lines, "parsed_time")
        .withColumnRenamed("address", "hex_ident")
        .withColumn("reason", coalesce(line_break_reason, "reason"))
    )
    exported = validated.filter(col("reason").isNull()).drop("reason")
    (
        exported.withColumn("parsed_date", clock.day_of("parsed_time"))
        .orderBy("parsed_date", "parsed_time", sort_salt())
        .select("parsed_date", value)
        .write.partitionBy("parsed_date")
        .text(f"{path}/feed", lineSep="\n")
    )
    observation = Observation()
    unexportable = validated.filter(col("reason").isNotNull())
    unexportable.observe(observation, count("*").alias("rows")).write.parquet(
        f"{path}/unexportable"
    )
    log.info("%d messages could not be exported to %s", observation.get["rows"], path)
    return exported


def export_density_tiles(messages: DataFrame, path: str) -> DataFrame:
    """Write `maps.density_tiles` as Parquet partitioned by zoom, and return the stored tiles."""
    tiles = maps.density_tiles(messages)
    tiles.write.partitionBy("zoom").parquet(path)
    return (
        messages.sparkSession.read.schema(tiles.schema)
        .parquet(path)
        .select(*tiles.columns)
    )


def export_tracks(messages: DataFrame, path: str) -> DataFrame:
    """Write `maps.track_features` as GeoJSON lines partitioned by start date, and return them."""
    features = materialize(maps.track_features(messages))
    lines = features.select(clock.day_of("session_start").alias("day"), "geojson")
    lines.hint("rebalance", "day").write.partitionBy("day").text(path, lineSep="\n")
    return features
