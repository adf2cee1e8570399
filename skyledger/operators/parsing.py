"""Parse raw feed lines into typed messages and rejected records.

Every step is a projection or a filter, so the same code serves batch and streaming jobs and runs
in one stage without a shuffle. Malformed input never raises: each line is ignored as blank,
accepted, or rejected with the first of these reasons that applies.

    bad_encoding      the line is not UTF-8
    field_count       the line does not have 22 fields
    bad_number        a measurement is not a plain decimal number
    lat_without_lon   latitude is present but longitude is missing
    bad_header        a counter, date or time is missing or malformed
    out_of_range      a number overflows its column type
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    posexplode,
    replace,
    split,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType

from skyledger.functions import clock, wire
from skyledger.functions.common import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
    is_finite,
)
from skyledger.functions.geo import Receiver
from skyledger.operators.enrichment import enrich
from skyledger.operators.timeline import cumulative_daily_window
from skyledger.schemas import WIRE


def line_text() -> Column:
    """Return `value` with all carriage returns removed."""
    return replace("value", lit("\r"), lit(""))


def has_content() -> Column:
    """Check that `value` is not null, empty or all CRs. Such lines are ignored, not rejected."""
    return col("value").isNotNull() & (line_text() != "")


def with_arrival_time(df: DataFrame, at: ColumnOrName | None = None) -> DataFrame:
    """Add `parsed_time` from the recorded arrival time `at` (replays) or the current UTC time."""
    return df.withColumn(
        "parsed_time", clock.utc_now() if at is None else as_column(at)
    )


def split_messages(lines: DataFrame, skip_plain: bool = False) -> DataFrame:
    """Validate the format of non-blank lines and split them on commas.

    Adds `reason` for lines that fail a format check and `fields`, an array of 22 strings, for the
    rest. With `skip_plain`, `fields` is also null for lines that pass fast-path validation.
    """
    text = col("_text")
    is_fast_path = col("_is_plain")
    should_split = _is_accepted() & ~is_fast_path if skip_plain else _is_accepted()
    return (
        lines.filter(has_content())
        .withColumn("_text", line_text())
        .withColumn("_is_plain", text.rlike(wire.fast_path_line_pattern()))
        .withColumn("reason", with_pushdown_barrier(_format_reject_reason()))
        .withColumn(
            "fields", with_pushdown_barrier(when(should_split, split(text, ",", -1)))
        )
        .drop("_text", "_is_plain")
    )


def normalize_message_type(df: DataFrame) -> DataFrame:
    """Set `message_type` to 'MSG'. Valid lines of other types are relabelled, not dropped."""
    return df.withColumn("message_type", lit("MSG"))


def cast_header(df: DataFrame) -> DataFrame:
    """Cast the counters, dates and times in `fields`, and add the raw address and callsign."""
    string_columns = {name: _raw_field(name) for name in ("hex_ident", "callsign")}
    return df.withColumns(
        {name: _cast_field(name) for name in wire.HEADER} | string_columns
    )


def cast_measurements(df: DataFrame) -> DataFrame:
    """Cast the twelve optional numeric values in `fields`; empty strings become null."""
    return df.withColumns({name: _cast_field(name) for name in wire.MEASUREMENTS})


def parse_lines(lines: DataFrame, at: ColumnOrName | None = None) -> DataFrame:
    """Parse non-blank lines, adding `parsed_time`, `reason` and the 22 typed fields.

    The typed fields are only meaningful where `reason` is null.
    """
    return _cast_and_validate(split_messages(with_arrival_time(lines, at)))


def ingest(
    lines: DataFrame, receiver: Receiver, at: ColumnOrName | None = None
) -> DataFrame:
    """Validate, cast and enrich `lines`, returning one row per valid line."""
    return enrich(
        parse_lines(lines, at).filter(_is_accepted()).drop("value", "reason"), receiver
    )


def with_reason(lines: DataFrame, at: ColumnOrName | None = None) -> DataFrame:
    """Validate like `parse_lines`, but omit the typed fields so most lines take the fast path."""
    split_df = split_messages(with_arrival_time(lines, at), skip_plain=True)
    return _cast_and_validate(split_df).drop(*WIRE.names)


def get_rejected_messages(
    lines: DataFrame, at: ColumnOrName | None = None
) -> DataFrame:
    """Return rejected lines unchanged, with `parsed_time` and the first applicable `reason`."""
    return with_reason(lines, at).filter(~_is_accepted())


def recover_concatenated_messages(
    lines: DataFrame, receiver: Receiver, at: ColumnOrName | None = None
) -> DataFrame:
    """Recover valid messages from lines rejected because of missing line terminators.

    Lines are split before every 'MSG,'. `part` is the message's zero-based index in that split.
    """
    concatenated = (
        get_rejected_messages(lines, at)
        .filter(col("reason") == "field_count")
        .drop("reason")
    )
    parts = concatenated.select(
        "*", posexplode(split(line_text(), "MSG,")).alias("part", "_rest")
    )
    restored = concat(when(col("part") > 0, "MSG,").otherwise(""), "_rest")
    return ingest(
        parts.withColumn("value", restored).drop("_rest"), receiver, "parsed_time"
    )


def line_outcomes(
    lines: DataFrame, receiver: Receiver, at: ColumnOrName | None = None
) -> DataFrame:
    """Return one row per non-blank line with either its reject `reason` or its parsed message."""
    masked_columns = {name: when(_is_accepted(), col(name)) for name in WIRE.names}
    return enrich(
        parse_lines(lines, at).withColumns(masked_columns).drop("value"), receiver
    )


def count_ingested(messages: DataFrame) -> DataFrame:
    """Return a single row with the message count as `rows_added`."""
    return messages.agg(count("*").alias("rows_added"))


def daily_counts(lines: DataFrame, at: str) -> DataFrame:
    """Count lines read, ignored, rejected and added per arrival day, with cumulative rows added."""
    is_ignored = col("is_ignored")
    # A placeholder stops validation from dropping blank lines, so one pass yields all counts.
    flagged = lines.withColumn("is_ignored", ~has_content())
    flagged = flagged.withColumn(
        "value", when(is_ignored, "blank").otherwise(col("value"))
    )
    return (
        with_reason(flagged, at)
        .groupBy(clock.day_of(at).alias("arrival_date"))
        .agg(
            count("*").alias("lines_read"),
            count_if(is_ignored).alias("ignored"),
            count_if(~is_ignored & ~_is_accepted()).alias("rejected"),
            count_if(_is_accepted()).alias("rows_added"),
        )
        .withColumn(
            "rows_added_total",
            F.sum("rows_added").over(cumulative_daily_window("arrival_date")),
        )
    )


def _cast_and_validate(split_df: DataFrame) -> DataFrame:
    typed_df = cast_measurements(cast_header(normalize_message_type(split_df)))
    reason = with_pushdown_barrier(
        coalesce("reason", when(isnotnull("fields"), _value_reject_reason()))
    )
    return typed_df.withColumn("reason", reason).drop("fields")


def _is_accepted() -> Column:
    return col("reason").isNull()


@cache
def _raw_field(name: str) -> Column:
    return get("fields", WIRE.names.index(name))


@cache
def _cast_field(name: str) -> Column:
    text = _raw_field(name)
    return when(text != "", wire.parse_field(name, text))


@cache
def _format_reject_reason() -> Column:
    text = col("_text")
    lat_without_lon = {"lat": "[^,]++", "lon": ""}
    return (
        when(~is_valid_utf8("value"), "bad_encoding")
        .when(col("_is_plain"), None)
        .when(~text.rlike(wire.line_pattern()), "field_count")
        .when(~text.rlike(wire.line_pattern(optional=wire.MEASUREMENTS)), "bad_number")
        .when(
            text.rlike(wire.line_pattern(required=lat_without_lon)), "lat_without_lon"
        )
        .when(~text.rlike(wire.line_pattern(required=wire.HEADER)), "bad_header")
    )


@cache
def _value_reject_reason() -> Column:
    """Return the reject reason for a well-formed line with an invalid value, e.g. 30 February."""
    invalid_dates = [
        isnull(name)
        for name, pattern in wire.HEADER.items()
        if pattern == wire.DATE_PATTERN
    ]
    overflows = []
    for field in WIRE:
        if isinstance(field.dataType, IntegralType):
            overflows.append(isnull(field.name) & (_raw_field(field.name) != ""))
        elif isinstance(field.dataType, FractionalType):
            overflows.append(~is_finite(field.name))
    return when(reduce(or_, invalid_dates), "bad_header").when(
        reduce(or_, overflows), "out_of_range"
    )
