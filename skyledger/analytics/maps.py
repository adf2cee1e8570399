"""Traffic density tiles and GeoJSON tracks for web maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
)

from skyledger.functions import fields, geo
from skyledger.operators.sessions import (
    SESSION_KEY,
    get_position_fixes,
    filter_identified_messages,
    session_slot,
    aggregate_session_slots,
)

# Approximate latitude limit of the Web Mercator projection.
MAP_EDGE_LAT = 85


def density_tiles(
    messages: DataFrame, min_zoom: int = 4, max_zoom: int = 12
) -> DataFrame:
    """Compute position count, aircraft count and minimum altitude per map tile and zoom level.

    Reports are aggregated once at `max_zoom`, and those aggregates are rolled up to lower levels.
    """
    lat, lon = col("lat"), col("lon")
    x, y = geo.map_tile(lat, lon, max_zoom)
    max_zoom_tiles = (
        messages.filter(
            lat.between(-MAP_EDGE_LAT, MAP_EDGE_LAT) & (lon >= -180) & (lon < 180)
        )
        .groupBy(
            x.alias("tile_x"), y.alias("tile_y"), fields.aircraft().alias("aircraft")
        )
        .agg(count("*").alias("positions"), F.min("altitude").alias("min_altitude"))
    )
    parent_tile_cols = (
        call_function("shiftright", col(name), max_zoom - col("zoom")).alias(name)
        for name in ("tile_x", "tile_y")
    )
    return (
        max_zoom_tiles.withColumn(
            "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
        )
        .groupBy("zoom", *parent_tile_cols)
        .agg(
            F.sum("positions").alias("positions"),
            count_distinct("aircraft").alias("aircraft_count"),
            F.min("min_altitude").alias("min_altitude"),
        )
    )


def track_features(messages: DataFrame) -> DataFrame:
    """Build a GeoJSON LineString, point count and bounding box per session with at least two fixes.

    Fixes are sorted and serialized per time slot, so even a very long session is distributed
    across tasks until the final aggregation, which only concatenates the per-slot strings.
    """
    identified = filter_identified_messages(messages)
    bounds = {
        "min_lat": (F.min, "lat"),
        "max_lat": (F.max, "lat"),
        "min_lon": (F.min, "lon"),
        "max_lon": (F.max, "lon"),
    }

    def concat_sorted_text(order_col: str) -> Column:
        parts = sort_array(collect_list(struct(order_col, "text")))
        return array_join(parts["text"], ",").alias("text")

    segments = (
        get_position_fixes(identified)
        .withColumn("text", concat(lit("["), "lon", lit(","), "lat", lit("]")))
        .groupBy("aircraft", session_slot().alias("slot"))
        .agg(
            count("*").alias("points"),
            *(agg_fn(axis).alias(name) for name, (agg_fn, axis) in bounds.items()),
            concat_sorted_text("parsed_time"),
        )
    )
    feature = concat(
        lit('{"type":"Feature","properties":'),
        to_json(struct("aircraft")),
        lit(',"geometry":{"type":"LineString","coordinates":['),
        "text",
        lit("]}}"),
    )
    return (
        segments.join(aggregate_session_slots(identified), ["aircraft", "slot"])
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("points").alias("points"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in bounds.items()),
            concat_sorted_text("slot"),
        )
        .filter(col("points") >= 2)
        .select(*SESSION_KEY, "points", *bounds, feature.alias("geojson"))
    )
