"""Explicit schemas for stored tables and input files. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`. Raises if a column is missing."""
    return df.select(*schema.names).to(schema)


# Times of day are fixed-width 'HH:mm:ss.SSSSSS' strings. Timestamps hold UTC wall-clock time.
SQUITTERS = build_schema(
    message_type=StringType(),
    transmission_type=IntegerType(),
    session_id=IntegerType(),
    aircraft_id=IntegerType(),
    hex_ident=StringType(),
    n_num=StringType(),
    flight_id=ShortType(),
    generated_date=DateType(),
    generated_time=StringType(),
    logged_date=DateType(),
    logged_time=StringType(),
    callsign=StringType(),
    altitude=IntegerType(),
    ground_speed=FloatType(),
    track=FloatType(),
    lat=DoubleType(),
    lon=DoubleType(),
    vertical_rate=ShortType(),
    distance_nm=DoubleType(),
    distance_miles=DoubleType(),
    squawk=ShortType(),
    alert=ShortType(),
    emergency=ShortType(),
    spi=ShortType(),
    is_on_ground=ShortType(),
    parsed_time=TimestampNTZType(),
)

# Partition column for stored messages: the date of `parsed_time`.
ARRIVAL_DAY = "parsed_date"

DERIVED_COLUMNS = ("n_num", "distance_nm", "distance_miles")

# Typed messages that have not been enriched yet.
ARCHIVE = StructType(
    [field for field in SQUITTERS if field.name not in DERIVED_COLUMNS]
)

# The 22 comma-separated fields of a feed line, in wire order.
WIRE = StructType([field for field in ARCHIVE if field.name != "parsed_time"])

# `value` is the line as readable text and `bytes` is the raw line exactly as received.
REJECTS = build_schema(
    value=StringType(),
    bytes=BinaryType(),
    parsed_time=TimestampNTZType(),
    reason=StringType(),
)

FLIGHT = build_schema(
    n_num_log=StringType(),
    pilot_name=StringType(),
    start_time=TimestampNTZType(),
    end_time=TimestampNTZType(),
)

FLIGHT_LOG = build_schema(build_schema(log_id=LongType()), FLIGHT)

FLIGHT_ENTRIES = build_schema(
    build_schema(entry_id=LongType()), FLIGHT_LOG, submitted_at=TimestampNTZType()
)

PLANE_TRACKER = build_schema(n_num_tracked=StringType(), active=BooleanType())

TRACKER_UPLOADS = build_schema(build_schema(upload_id=LongType()), PLANE_TRACKER)

TRACKER_CHANGES = build_schema(
    build_schema(change_id=LongType()),
    PLANE_TRACKER,
    removed=BooleanType(),
    changed_at=TimestampNTZType(),
)

FEED_LINES = build_schema(
    line_id=LongType(), value=StringType(), arrival=TimestampNTZType()
)

FEED_READS = build_schema(
    read_id=LongType(),
    connection_id=LongType(),
    payload=BinaryType(),
    arrival=TimestampNTZType(),
)

FLEET = build_schema(
    tail_number=StringType(), owner_name=StringType(), category=StringType()
)

AIRFIELDS = build_schema(
    airfield_id=LongType(),
    airfield_name=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
    elevation=IntegerType(),
)
