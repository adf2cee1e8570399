"""Exact substring deduplication across documents, using sharded suffix arrays.

Data is sharded by content rather than by document, so each window of text only has to be looked up
in one place. A window's anchor is its minimizer: the smallest hash among its half-length substrings
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). A
segment (`pieces` in the schemas) is a run of consecutive windows with the same anchor.

1. Detect exact duplicates by digest, and drop segments whose anchor occurs in no other text.
2. Range-sort the rest by anchor and split it into fixed-size shards, even within an anchor.
3. In each shard, group equal windows using a suffix array and longest common prefix (LCP) lengths.
4. A shard's first and last anchors may continue in other shards. Emit their windows as sorted
   runs, and merge the runs by binary search.

Hashes are only used for partitioning. Windows are compared for equality on their bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    octet_length,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
)

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    explode_indices,
    to_list_array,
    merge_spans,
    mix64,
    sizes_to_offsets,
    pack_lists,
    find_equal_runs,
    slice_by_size,
    unpack_lists,
)
from skyledger.llm.frames import (
    join_to_documents,
    pack_row,
    document_key,
    get_shuffle_partitions,
    materialize,
    unpack_row,
    workspace,
)
from skyledger.llm.suffix_array import (
    compute_lcp_lengths,
    merge_runs,
    build_suffix_array,
)
from skyledger.llm.texts import (
    Texts,
    get_byte_lengths,
    sliding_uint64_view,
    make_text_udf,
)
from skyledger.shipping import ship_package

_WINDOWS_PER_PIECE = 32

# Bytes of text per hashing block, per bucketing block, and per bucket.
_HASH_BLOCK_BYTES = 1 << 15
_BUCKETING_BLOCK_BYTES = 1 << 21
_BUCKET_BYTES = 1 << 23

_PIECE_DTYPE = np.dtype(
    [
        ("anchor", "<i4"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("windows", "u1"),
        ("shared", "?"),
    ]
)
_SEGMENTS_BY_TEXT_SCHEMA = (
    "version long, pieces array<struct<anchor: int, start: int, windows: int>>"
)
_SPANS_SCHEMA = "id long, version long, start long, end long"
_SPANS_AND_RUNS_SCHEMA = pa.schema(
    dict.fromkeys(("id", "version", "start", "end"), pa.int64())
    | {"bucket": pa.int32(), "run": pa.binary()}
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, segments_per_shard: int = 8192
) -> DataFrame:
    """Remove every `length`-byte window that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, exactly as given. Adds `n_bytes`; `removed_spans`, the merged
    half-open byte ranges that were removed; and `kept`, the remaining bytes. A span boundary may
    split a multi-byte character. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. `segments_per_shard` bounds per-task memory
    and does not affect the result.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.filter(col("doc_id").isNotNull() & (octet_length("text") >= length))
    texts = texts.select(document_key(), col("text").cast("binary"))
    with workspace(spark, "substrings") as checkpoint:
        digest = unhex(sha2("text", 256))
        size = octet_length("text")
        digests = checkpoint(
            texts.select("doc", digest.alias("digest"), size.alias("size"))
        )
        first_docs = checkpoint(
            digests.groupBy("digest").agg(F.min("doc").alias("first"))
        )
        duplicates = checkpoint(
            digests.join(first_docs, "digest")
            .filter("doc != first")
            .select("doc", "size")
        )

        total_bytes = digests.agg(F.sum("size")).first()[0] or 0
        n_buckets = max(get_shuffle_partitions(spark), total_bytes // _BUCKET_BYTES)
        candidates = checkpoint(
            _find_shared_segments(
                texts, first_docs.select("first").toDF("doc"), length, n_buckets
            )
        )
        search = partial(
            _search_shards, length=length, size=segments_per_shard, n_buckets=n_buckets
        )
        segment_text = substring("text", col("start") + 1, col("windows") + length - 1)
        shard_results = checkpoint(
            join_to_documents(texts, candidates, "inner")
            .select("doc.*", "text", inline("pieces"))
            .select("id", "version", "start", "anchor", segment_text.alias("text"))
            .filter(F.length("text") >= length)
            .orderBy("anchor", "id")
            .mapInArrow(search, f"{_SPANS_SCHEMA}, bucket int, run binary")
        )
        boundary_runs = _repartition_and_group_by_bucket(
            shard_results.select("bucket", "run").dropna(), n_buckets
        )
        spans = (
            duplicates.select("doc.*", lit(0).alias("start"), col("size").alias("end"))
            .union(shard_results.drop("bucket", "run").dropna())
            .union(
                boundary_runs.applyInArrow(
                    lambda bucket: _search_runs(bucket, length), _SPANS_SCHEMA
                )
            )
        )
        packed_spans = collect_list(shiftleft("start", 32) + col("end")).alias("spans")
        spans_by_doc = spans.groupBy("id", "version").agg(packed_spans)
        removals = materialize(
            spans_by_doc.select(struct("id", "version").alias("doc"), "spans")
        )

    remove_spans_udf = make_text_udf(
        _remove_spans, "kept binary, spans array<struct<start: long, end: long>>"
    )
    result = remove_spans_udf("row.text", "spans")
    return unpack_row(
        join_to_documents(pack_row(docs, document_key()), removals),
        n_bytes=coalesce(octet_length("row.text"), lit(0)).cast("long"),
        removed_spans=result["spans"],
        kept=result["kept"],
    )


def _find_shared_segments(
    texts: DataFrame, first_docs: DataFrame, length: int, n_buckets: int
) -> DataFrame:
    """For each distinct text's first document, find segments sharing an anchor with other texts."""
    assign_buckets = partial(_bucket_segments, length=length, n_buckets=n_buckets)
    bucketed = texts.select("doc.version", "text").mapInArrow(
        assign_buckets, "bucket int, pieces binary"
    )
    return (
        _repartition_and_group_by_bucket(bucketed, n_buckets)
        .applyInArrow(_filter_shared_segments, _SEGMENTS_BY_TEXT_SCHEMA)
        .groupBy("version")
        .agg(flatten(collect_list("pieces")).alias("pieces"))
        .join(first_docs, col("version") == col("doc.version"))
        .select("doc", "pieces")
    )


def _repartition_and_group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    return df.repartitionById(n_buckets, "bucket").groupBy("bucket")


def _compute_window_anchors(data: bytes, length: int) -> np.ndarray:
    """Return the anchor (minimizer hash) of each complete window in `data`."""
    gram_size = max(8, length // 2)
    chunk_hashes = sliding_uint64_view(data) * GOLDEN_RATIO_64
    chunk_hashes ^= chunk_hashes >> 29
    n_grams = len(data) - gram_size + 1
    hashes = chunk_hashes[:n_grams] * GOLDEN_RATIO_64
    for offset in range(8, gram_size - 7, 8):
        hashes += chunk_hashes[offset : offset + n_grams]
        hashes *= GOLDEN_RATIO_64
    width = 1
    grams_per_window = length - gram_size + 1
    while width < grams_per_window:
        step = min(width, grams_per_window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _split_into_segments(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start offset and window count of each segment."""
    text_starts = texts.offsets[:-1]
    window_stops = texts.offsets[1:] - length
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[text_starts] = is_boundary[window_stops] = is_boundary[
        ::_HASH_BLOCK_BYTES
    ] = True
    boundaries, anchors = [], []
    for offset in range(0, window_stops[-1] + 1, _HASH_BLOCK_BYTES):
        block_anchors = _compute_window_anchors(
            texts.data[offset : offset + _HASH_BLOCK_BYTES + length - 1], length
        )
        boundary_mask = is_boundary[offset : offset + len(block_anchors)]
        boundary_mask[1:] |= block_anchors[1:] != block_anchors[:-1]
        boundaries.append(np.flatnonzero(boundary_mask) + offset)
        anchors.append(block_anchors[boundaries[-1] - offset])

    boundaries = np.concatenate(boundaries)
    text_idx = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    run_lengths = np.diff(boundaries) * (boundaries[:-1] < window_stops[text_idx])
    run_idx, split_idx = explode_indices(-(-run_lengths // _WINDOWS_PER_PIECE))
    starts = (boundaries[:-1] - text_starts[text_idx])[
        run_idx
    ] + split_idx * _WINDOWS_PER_PIECE
    window_counts = np.minimum(
        run_lengths[run_idx] - split_idx * _WINDOWS_PER_PIECE, _WINDOWS_PER_PIECE
    )
    return (
        mix64(np.concatenate(anchors)[run_idx]),
        text_idx[run_idx],
        starts,
        window_counts,
    )


def _bucket_segments(
    batches: Iterable[pa.RecordBatch], length: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition segments by anchor.

    If an anchor is already known to be shared, its bucket only needs one of its segments, so the
    rest are spread across buckets.
    """
    for batch in batches:
        batch = batch.take(np.unique(batch["version"].to_numpy(), return_index=True)[1])
        for rows in slice_by_size(
            get_byte_lengths(batch["text"]), _BUCKETING_BLOCK_BYTES
        ):
            anchors, text_idx, starts, window_counts = _split_into_segments(
                Texts.of(batch["text"][rows]), length
            )
            versions = batch["version"][rows].to_numpy()[text_idx]
            shared_idx, representative_idx = _find_shared_anchors(anchors, versions)
            segments = np.zeros(len(anchors), _PIECE_DTYPE)
            segments["anchor"], segments["version"] = anchors >> 32, versions
            segments["start"], segments["windows"], segments["shared"][shared_idx] = (
                starts,
                window_counts,
                True,
            )
            bucket_keys = anchors.copy()
            bucket_keys[shared_idx] = mix64(versions[shared_idx] + starts[shared_idx])
            bucket_keys[representative_idx] = anchors[representative_idx]
            yield pa.record_batch(
                _group_records_by_bucket(segments, bucket_keys, n_buckets),
                ["bucket", "pieces"],
            )


def _find_shared_anchors(
    anchors: np.ndarray, versions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of segments whose anchor is in multiple texts, and one index per anchor."""
    order = np.argsort(anchors)
    starts, counts = find_equal_runs(anchors[order])
    versions = versions[order]
    is_shared = np.logical_or.reduceat(
        versions != np.repeat(versions[starts], counts), starts
    )
    return order[np.repeat(is_shared, counts)], order[starts]


def _group_records_by_bucket(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> list[pa.Array]:
    """Return the non-empty hash buckets and their packed records, preserving order within each."""
    buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts, counts = find_equal_runs(buckets[order])
    return [
        pa.array(buckets[order[starts]], pa.int32()),
        pack_lists(records.take(order), counts),
    ]


def _filter_shared_segments(bucket: pa.Table) -> pa.Table:
    segments = np.frombuffer(b"".join(bucket["pieces"].to_pylist()), _PIECE_DTYPE)
    is_shared = segments["shared"].copy()
    is_shared[
        _find_shared_anchors(segments["anchor"].copy(), segments["version"])[0]
    ] = True
    segments = segments.compress(is_shared)
    segments = segments.take(np.lexsort((segments["start"], segments["version"])))
    segments = segments.take(
        find_equal_runs(segments["version"], segments["start"], segments["windows"])[0]
    )
    columns = {
        name: segments[name].astype(np.int32) for name in ("anchor", "start", "windows")
    }
    starts, counts = find_equal_runs(segments["version"])
    segment_lists = to_list_array(pa.record_batch(columns).to_struct_array(), counts)
    return pa.table({"version": segments["version"][starts], "pieces": segment_lists})


def _window_record_dtype(length: int) -> np.dtype:
    return np.dtype(
        [("bytes", f"S{length}"), ("id", "<i8"), ("version", "<i8"), ("start", "<i4")]
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int, size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_shards = -(-batch.num_rows // size)
        for rows in np.array_split(np.arange(batch.num_rows), n_shards):
            for columns in _search_shard(
                batch.slice(rows[0], len(rows)), length, n_buckets
            ):
                nulls = pa.nulls(len(next(iter(columns.values()))))
                columns = dict.fromkeys(_SPANS_AND_RUNS_SCHEMA.names, nulls) | columns
                yield pa.record_batch(columns).cast(_SPANS_AND_RUNS_SCHEMA)


def _search_shard(shard: pa.RecordBatch, length: int, n_buckets: int) -> Iterator[dict]:
    """Yield the duplicate spans within a shard, then its sorted runs for the cross-shard merge."""
    column_names = ("id", "version", "start", "anchor")
    ids, versions, starts, anchors = (shard[name].to_numpy() for name in column_names)
    encoded = shard["text"].dictionary_encode()
    unique_segments = Texts.of(encoded.dictionary)
    segment_idx = encoded.indices.to_numpy()
    segment_min_ids = np.full(len(unique_segments.sizes), ids.max())
    np.minimum.at(segment_min_ids, segment_idx, ids)

    window_counts = unique_segments.sizes - length + 1
    positions, ranks, window_min_ids = _sort_windows(
        unique_segments, window_counts, segment_min_ids, length
    )
    # A segment that also occurs in an earlier document is removed whole, so skip its windows.
    is_first = ids == segment_min_ids[segment_idx]
    row_idx, offsets = explode_indices(window_counts[segment_idx] * is_first)
    window_idx = sizes_to_offsets(window_counts)[segment_idx[row_idx]] + offsets
    is_duplicate = window_min_ids[window_idx] < ids[row_idx]
    run_starts, run_lengths = find_equal_runs(row_idx, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    duplicate_rows = np.flatnonzero(~is_first)
    span_rows = np.append(row_idx[run_starts], duplicate_rows)
    span_starts = starts[span_rows] + np.append(
        offsets[run_starts], np.zeros_like(duplicate_rows)
    )
    span_ends = (
        span_starts
        + np.append(run_lengths, window_counts[segment_idx[duplicate_rows]])
        + length
        - 1
    )
    yield {
        "id": ids[span_rows],
        "version": versions[span_rows],
        "start": span_starts,
        "end": span_ends,
    }

    unresolved = np.flatnonzero(
        ~is_duplicate & np.isin(anchors, anchors[[0, -1]])[row_idx]
    )
    unresolved = unresolved[np.argsort(ranks[window_idx[unresolved]])]
    row_idx = row_idx[unresolved]
    window_starts = positions[window_idx[unresolved]]
    run = np.zeros(len(unresolved), _window_record_dtype(length))
    run["bytes"] = sliding_window_view(unique_segments.array, length)[
        window_starts
    ].view(f"S{length}")[:, 0]
    run["id"], run["version"], run["start"] = (
        ids[row_idx],
        versions[row_idx],
        starts[row_idx] + offsets[unresolved],
    )
    uint64_view = sliding_uint64_view(unique_segments.data)
    hashes = mix64(
        mix64(uint64_view[window_starts]) + uint64_view[window_starts + length - 8]
    )
    yield dict(zip(("bucket", "run"), _group_records_by_bucket(run, hashes, n_buckets)))


def _sort_windows(
    segments: Texts, window_counts: np.ndarray, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's position, its rank, and the smallest document id among equal windows."""
    symbols = segments.array[: segments.offsets[-1]].astype(np.uint16) + 1
    symbols[segments.offsets[1:] - 1] = 0
    suffix_array, rank = build_suffix_array(symbols)
    lcp_lengths = compute_lcp_lengths(
        symbols, suffix_array, rank, segments.offsets[:-1], window_counts, length
    )

    segment_idx, offsets = explode_indices(window_counts)
    positions = segments.offsets[segment_idx] + offsets
    rank_order = np.argsort(rank[positions])
    is_group_start = lcp_lengths[rank_order] < length
    group_min_ids = np.minimum.reduceat(
        doc_ids[segment_idx[rank_order]], np.flatnonzero(is_group_start)
    )
    window_min_ids = np.empty_like(positions)
    window_min_ids[rank_order] = group_min_ids[np.cumsum(is_group_start) - 1]
    return positions, rank[positions], window_min_ids


def _search_runs(bucket: pa.Table, length: int) -> pa.Table:
    windows = merge_runs(
        unpack_lists(bucket["run"], _window_record_dtype(length)), "bytes"
    )
    starts, counts = find_equal_runs(windows["bytes"])
    min_ids = np.repeat(np.minimum.reduceat(windows["id"], starts), counts)
    duplicates = windows.compress(windows["id"] > min_ids)
    columns = {
        name: duplicates[name].astype(np.int64) for name in ("id", "version", "start")
    }
    return pa.table(columns | {"end": columns["start"] + length})


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = Texts.of(column)
    packed_spans = spans.flatten().to_numpy()
    text_offsets = np.repeat(
        texts.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_spans(
        *(bound + text_offsets for bound in np.divmod(packed_spans, 1 << 32))
    )
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1

    boundaries = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), texts.offsets[-1:])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[texts.offsets[1:] - 1] = False
    output_sizes = texts.sizes - np.bincount(
        text_idx, ends - starts, len(column)
    ).astype(np.int64)
    relative_bounds = [starts - texts.offsets[text_idx], ends - texts.offsets[text_idx]]
    merged_spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    fields = [
        pack_lists(texts.array[: len(keep_mask)][keep_mask], output_sizes),
        to_list_array(merged_spans, np.bincount(text_idx, minlength=len(column))),
    ]
    return pa.StructArray.from_arrays(fields, ["kept", "spans"])
