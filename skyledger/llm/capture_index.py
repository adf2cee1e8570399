"""An index of archived captures, ordered by URL and time, built with an external merge sort.

Each task sorts runs of bounded length and splits them at shared range bounds. The slices of each
key range are then merged with a loser tree (Knuth, "The art of computer programming", 5.4.1). The
sort key ends with the record's location, so even a single URL's history splits into bounded ranges.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from skyledger.llm.arrays import to_list_array, sizes_to_offsets, find_equal_runs
from skyledger.llm.frames import (
    pack_row,
    get_shuffle_partitions,
    materialize,
    unpack_row,
)
from skyledger.shipping import ship_package

MAX_SAMPLED_KEYS = 500_000
SAMPLED_BYTES = 1 << 25
_SAMPLES_PER_RANGE = 16


def url_key(url: Column) -> Column:
    """Build a SURT-style key: `https://www.Example.org/A?y&x#z` becomes `org,example)/a?x&y`."""
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
    lower_url = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lower_url, pattern, idx) for idx in (1, 2, 3, 4)
    )
    host_labels = split(regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        btrim(path, lit("/")),
        when(query != "", concat(lit("?"), sorted_query)).otherwise(""),
    )


def capture_histories(records_df: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Sort the records from `read_archives` by `url_key` and `captured_at`.

    Ties are broken by `page_id` (nulls first), then archive location. Partitions follow the same
    order, and `position` is increasing but not consecutive. Each key range holds about `range_rows`
    records, subject to the sampling limits of `MAX_SAMPLED_KEYS` keys and about `SAMPLED_BYTES`.
    """
    spark = records_df.sparkSession
    ship_package(spark)
    keyed_df = materialize(
        pack_row(records_df, url_key(col("url")).alias("url_key"), _sort_key())
    )
    bounds_bc = spark.sparkContext.broadcast(_sample_range_bounds(keyed_df, range_rows))

    def sort_and_split_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in (batch.sort_by("key") for batch in batches):
            range_ids = np.array(
                [bisect_right(bounds_bc.value, k) for k in run["key"].to_pylist()]
            )
            starts, sizes = find_equal_runs(range_ids)
            slices = to_list_array(run.to_struct_array(), sizes)
            yield pa.record_batch(
                {"key_range": range_ids[starts].astype(np.int32), "run": slices}
            )

    run_schema = (
        StructType().add("key_range", "integer").add("run", ArrayType(keyed_df.schema))
    )
    merged_df = (
        keyed_df.mapInArrow(sort_and_split_batches, run_schema)
        .repartitionById(len(bounds_bc.value) + 1, "key_range")
        .groupBy("key_range")
        .applyInArrow(
            _merge_range, StructType([*keyed_df.schema]).add("position", "long")
        )
    )
    return unpack_row(merged_df, url_key=col("url_key"), position=col("position"))


def loser_tree_merge(sorted_runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """Yield each element's (run index, position) in sorted order, breaking ties by run index.

    Each internal node stores the loser of its comparison, so replacing the winner takes one
    comparison per level.
    """
    n_runs = len(sorted_runs)

    def make_entry(run: int, pos: int) -> tuple:
        is_exhausted = pos == len(sorted_runs[run])
        return (True,) if is_exhausted else (False, sorted_runs[run][pos], run, pos)

    winners = [None] * n_runs + [make_entry(run, 0) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if n_runs else (True,)
    while not winner[0]:
        run, pos = winner[2:]
        yield run, pos
        winner = make_entry(run, pos + 1)
        node = (n_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _sort_key() -> Column:
    def to_sortable_hex(col_name: str) -> Column:
        return lpad(F.hex(col(col_name).cast("long").bitwiseXOR(-(2**63))), 16, "0")

    tiebreakers = [to_sortable_hex("page_id"), "archive", to_sortable_hex("offset")]
    parts = [url_key(col("url")), "captured_at", *tiebreakers]
    composite_key = concat_ws("\0", *(coalesce(part, lit("")) for part in parts))
    return composite_key.cast("binary").alias("key")


def _sample_range_bounds(keyed_df: DataFrame, range_rows: int) -> list[bytes]:
    n_rows, key_bytes = keyed_df.agg(count("*"), F.sum(length("key"))).first()
    n_ranges = max(get_shuffle_partitions(keyed_df.sparkSession), n_rows // range_rows)
    step = max(1, n_rows // min(_SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLED_KEYS // 2))
    step = max(step, (key_bytes or 0) // SAMPLED_BYTES + 1)
    sample_df = (
        keyed_df.select("key")
        .filter(xxhash64("key") % step == 0)
        .limit(MAX_SAMPLED_KEYS)
    )
    keys = sorted(sample_df.toArrow()["key"].to_pylist())
    return keys and sorted(
        {keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)}
    )


def _merge_range(slices: pa.Table) -> pa.Table:
    runs = slices["run"].combine_chunks()
    rows = runs.flatten()
    offsets = sizes_to_offsets(runs.value_lengths().to_numpy()).tolist()
    keys = rows.field("key").to_pylist()
    sorted_runs = [keys[start:stop] for start, stop in zip(offsets, offsets[1:])]
    indices = [offsets[run] + pos for run, pos in loser_tree_merge(sorted_runs)]
    positions = (slices["key_range"][0].as_py() << 32) + np.arange(len(indices))
    return pa.Table.from_struct_array(rows.take(indices)).append_column(
        "position", [positions]
    )
