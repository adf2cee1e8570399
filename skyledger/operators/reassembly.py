"""Reassemble complete lines from raw network reads split at arbitrary byte boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    decode,
    encode,
    max_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
)

from skyledger.operators.ranking import with_exclusive_prefix_sum

# One character per byte, so that string functions can split payloads that are not valid UTF-8.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# The newline prefix sum uses blocks of 4,096 reads, then groups of about a million blocks.
READ_BLOCK_BITS = (12, 20)


def reassemble_lines(reads: DataFrame) -> DataFrame:
    """Return lines as (connection_id, line_no, value, arrival), numbered from 1 per connection.

    A line ends at an LF, which is excluded from `value`, or at the end of its connection.
    `arrival` comes from the read containing its last byte. `value` preserves the raw bytes, even
    if they are not valid UTF-8.

    A connection's full payload is never concatenated. Line numbers come from a running total of
    preceding LFs, and only fragments at read boundaries are shuffled for concatenation.
    """
    parts = col("parts")
    split_reads = (
        reads.select("connection_id", "read_id", "payload", "arrival")
        .distinct()
        .withColumn(
            "parts", split(decode("payload", BYTE_PRESERVING_ENCODING), "\n", -1)
        )
        .drop("payload")
        .withColumn("line_ends", size(parts) - 1)
    )
    reads_with_offsets = with_exclusive_prefix_sum(
        split_reads,
        ["connection_id"],
        "read_id",
        "line_ends",
        "lines_before",
        READ_BLOCK_BITS,
    )
    ends_line = col("index") < col("line_ends")
    fragments = (
        reads_with_offsets.select("*", posexplode(parts).alias("index", "text"))
        .filter(ends_line | (col("text") != ""))
        .withColumn("line_no", col("lines_before") + col("index") + 1)
    )

    line_key = ["connection_id", "line_no"]
    is_complete = ends_line & (col("index") > 0)
    sorted_fragments = sort_array(collect_list(struct("read_id", "text")))
    reassembled = (
        fragments.filter(~is_complete)
        .groupBy(*line_key)
        .agg(
            array_join(sorted_fragments["text"], "").alias("text"),
            max_by("arrival", "read_id").alias("arrival"),
        )
    )
    lines = (
        fragments.filter(is_complete)
        .select(*reassembled.columns)
        .unionByName(reassembled)
    )
    return lines.select(
        *line_key,
        encode("text", BYTE_PRESERVING_ENCODING).cast("string").alias("value"),
        "arrival"
    )
