"""Add derived columns to messages and list entries. None of these transformations needs a shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyledger.functions import geo, registration
from skyledger.functions.common import with_pushdown_barrier
from skyledger.functions.geo import Receiver
from skyledger.schemas import SQUITTERS


def with_tail_number(
    df: DataFrame, hex_col: str = "hex_ident", strict: bool = False, name: str = "n_num"
) -> DataFrame:
    """Add the US tail number decoded from the address in `hex_col`, or null if there is none.

    With `strict`, only US-issued addresses are decoded; see `registration.tail_at_rank`.
    """
    return (
        df.withColumn("_rank", registration.address_rank(hex_col))
        .withColumn("_tail", _tail_at_rank(strict))
        .withColumn(name, with_pushdown_barrier("_tail"))
        .drop("_rank", "_tail")
    )


def with_icao_address(df: DataFrame, tail_col: str) -> DataFrame:
    """Add a lowercase `icao_address` as the join key between tail numbers and raw messages."""
    rank = registration.tail_rank(tail_col)
    return df.withColumn("icao_address", registration.address_at_rank(rank))


def with_receiver_distance(df: DataFrame, lat: float, lon: float) -> DataFrame:
    """Add `distance_nm` and `distance_miles` from the receiver; null if the position is missing."""
    distance_km = col("_km")
    distances = {
        "distance_nm": distance_km / geo.KM_PER_NM,
        "distance_miles": distance_km / geo.KM_PER_MILE,
    }
    with_km = df.withColumn("_km", _distance_km_from(float(lat), float(lon)))
    return with_km.withColumns(distances).drop("_km")


def enrich(messages: DataFrame, receiver: Receiver) -> DataFrame:
    """Enrich typed messages to the 26-column storage schema. Extra columns are kept and come first."""
    extra_cols = [name for name in messages.columns if name not in SQUITTERS.names]
    enriched = with_receiver_distance(with_tail_number(messages), *receiver)
    return enriched.select(*extra_cols, *SQUITTERS.names)


@cache
def _tail_at_rank(strict: bool) -> Column:
    return registration.tail_at_rank("_rank", strict)


@cache
def _distance_km_from(lat: float, lon: float) -> Column:
    return geo.distance_km(lat, lon, "lat", "lon")
