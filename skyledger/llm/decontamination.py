"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton that each task runs over its documents' words.
A match cannot span a bigram that occurs in no item, so the words are first split at those bigrams,
and segments too short to contain a match window are skipped.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from skyledger.functions.common import with_pushdown_barrier
from skyledger.llm.arrays import GOLDEN_RATIO_64, merge_spans
from skyledger.llm.automaton import BenchmarkItem, SuffixAutomaton
from skyledger.llm.frames import (
    join_to_documents,
    pack_row,
    document_key,
    materialize,
    unpack_row,
)
from skyledger.llm.texts import (
    Texts,
    TokenizedTexts,
    make_text_udf,
    build_translation_table,
)
from skyledger.operators.ranking import with_exclusive_prefix_sum

BLOCK_BYTES = 1 << 21

_WORD_RULE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), ignore_case=True
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "items": pa.list_(pa.string()),
        "clean_text": pa.binary(),
    }
)
_MATCH_RESULT_DDL = (
    "struct<n_words: long, n_hit: long, hit_spans: array<struct<start: long, end: long>>,"
    " items: array<string>, clean_text: binary>"
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match must span at least `length` words or a `coverage` fraction of its item."""

    length: int = 10
    coverage: float = 1.0

    def window(self, n_words: int) -> int:
        """Return the minimum match length for an item with `n_words` words."""
        return max(1, min(self.length, math.ceil(self.coverage * n_words)))


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match each document's `text` against `benchmark(item_id, text)`.

    Words are split on non-alphanumeric ASCII characters and compared ignoring ASCII case. Adds
    `n_words`; `n_hit`, the number of matched words; `hit_spans`, the merged matches as half-open
    word index ranges; `items`, the matched IDs as sorted strings; and `clean_text`, the text with
    those spans removed. Items without words never match. Items with a null ID still match but are
    omitted from `items`.

    Each automaton holds `block_bytes` of the benchmark, plus the item that crosses that limit.
    Larger benchmarks need an extra document scan per additional block, with the same result.
    """
    matchers = (
        _Matcher(block, limits)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    packed_df = pack_row(docs_df, document_key())
    search_udf = _make_search_udf(docs_df.sparkSession, next(matchers))
    null_result = lit(None).cast(_MATCH_RESULT_DDL)
    prior_hit_cols = null_result["hit_spans"], null_result["items"]
    hit_dfs = []
    for matcher in matchers:
        block_result = with_pushdown_barrier(
            _make_search_udf(docs_df.sparkSession, matcher)("row.text", *prior_hit_cols)
        )
        hit_df = packed_df.select("doc", block_result.alias("found")).filter(
            "found.n_hit > 0"
        )
        hit_dfs.append(
            materialize(
                hit_df.select("doc", "found.hit_spans", "found.items").distinct()
            )
        )
    if hit_dfs:
        prior_hit_cols = "hit_spans", "items"
        agg_exprs = (flatten(collect_list(name)).alias(name) for name in prior_hit_cols)
        all_hits_df = reduce(lambda acc, df: acc.union(df), hit_dfs)
        packed_df = join_to_documents(
            packed_df, all_hits_df.groupBy("doc").agg(*agg_exprs)
        )

    match_result = search_udf("row.text", *prior_hit_cols)
    result_cols = {field.name: match_result[field.name] for field in _MATCH_RESULT_TYPE}
    result_cols["clean_text"] = coalesce(
        result_cols["clean_text"].cast("string"), "row.text"
    )
    return unpack_row(packed_df, **result_cols)


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_hit_ratio: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove benchmark matches from each `text`, so that none remain in the output.

    A document is dropped if its fraction of matched words exceeds `max_hit_ratio`, or if removing
    a span joins the surrounding words into a new match. Rows without a match, including null and
    empty texts, pass through unchanged. Duplicate rows are treated identically.
    """
    find_matches = partial(
        find_contamination, benchmark=benchmark, limits=limits, block_bytes=block_bytes
    )
    matches_df = find_matches(pack_row(docs_df, "doc_id", "text"))
    # The generator blocks predicate pushdown, which would evaluate the search UDF twice.
    result_cols = inline(array(struct("n_hit", "n_words", "clean_text")))
    cleaned_df = (
        matches_df.select("row", "doc_id", result_cols)
        .filter(col("n_hit") <= max_hit_ratio * col("n_words"))
        .select(
            col("row").withField("text", col("clean_text")).alias("row"),
            "doc_id",
            # Only the texts that changed are searched again.
            when(col("n_hit") > 0, col("clean_text")).alias("text"),
        )
    )
    return unpack_row(find_matches(cleaned_df).filter(col("n_hit") == 0))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    size = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items_df.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    indexed_df = materialize(
        items_df.withColumn("number", monotonically_increasing_id())
    )
    offsets_df = materialize(
        with_exclusive_prefix_sum(indexed_df, [], "number", size, "offset")
    )
    for start in range(0, total_bytes, block_bytes):
        block = offsets_df.filter(
            col("offset").between(start, start + block_bytes - 1)
        ).toArrow()
        if block.num_rows:
            yield block


class _Matcher:
    """A suffix automaton for one benchmark block, with hash tables to prefilter candidate spans."""

    def __init__(self, block: pa.Table, limits: MatchThresholds):
        words = Texts.of(block["text"].combine_chunks()).words(_WORD_RULE)
        windows = [limits.window(count) for count in words.counts.tolist()]
        item_words = map(words.spelled, words.offsets[:-1], words.offsets[1:])
        items = list(
            map(BenchmarkItem, block["item_id"].to_pylist(), item_words, windows)
        )
        self.automaton = SuffixAutomaton(items)

        hashes = words.hashes()
        slot_bits = len(hashes).bit_length() + 4
        self._shift = 64 - slot_bits
        self._is_pair = np.zeros(1 << slot_bits, bool)
        self._is_pair[self._pair_slots(hashes)] = True
        # For each word, a lower bound on the length of any window containing it.
        self._shortest = np.full(1 << slot_bits, 255, np.uint8)
        window_per_word = np.repeat(np.minimum(windows, 255), words.counts).astype(
            np.uint8
        )
        np.minimum.at(self._shortest, self._slots(hashes), window_per_word)

    def stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Return (row index, start, end) for each word span that could contain a match."""
        hashes = words.hashes()
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = ~self._is_pair[self._pair_slots(hashes)]
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        sizes = np.diff(boundaries)
        candidates = np.flatnonzero(
            self._shortest[self._slots(hashes)] <= np.repeat(sizes, sizes)
        )
        end_idx = np.unique(np.searchsorted(boundaries, candidates, "right"))
        row_idx = np.searchsorted(words.offsets, boundaries[end_idx]) - 1
        return zip(
            row_idx.tolist(),
            boundaries[end_idx - 1].tolist(),
            boundaries[end_idx].tolist(),
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return self._slots(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:])


def _make_search_udf(spark: SparkSession, matcher: _Matcher) -> Callable[..., Column]:
    """Build a UDF that searches a text and merges in the spans and item IDs from other blocks."""
    matcher_bc = spark.sparkContext.broadcast(matcher)

    def search(
        column: pa.Array, prior_spans: pa.Array, prior_items: pa.Array
    ) -> pa.Array:
        texts = Texts.of(column)
        words = texts.words(_WORD_RULE)
        spans = [
            [(s["start"], s["end"]) for s in hits or ()]
            for hits in prior_spans.to_pylist()
        ]
        items = [set(ids or ()) for ids in prior_items.to_pylist()]
        for row, first, stop in matcher_bc.value.stretches(words):
            offset = first - int(words.offsets[row])
            for start, end, names in matcher_bc.value.automaton.windows_in(
                words.spelled(first, stop)
            ):
                spans[row].append((offset + start, offset + end))
                items[row] |= names
        rows = enumerate(zip(spans, items))
        return pa.array(
            [_build_match_result(texts, words, row, *matches) for row, matches in rows],
            _MATCH_RESULT_TYPE,
        )

    return make_text_udf(search, _MATCH_RESULT_DDL)


def _build_match_result(
    texts: Texts,
    words: TokenizedTexts,
    row: int,
    spans: list[tuple[int, int]],
    items: set[str | None],
) -> tuple:
    first, stop = words.offsets[row : row + 2].tolist()
    if not spans:
        return stop - first, 0, [], [], None
    starts, ends = merge_spans(*np.array(spans).T)
    unmatched_ranges = zip(
        [texts.offsets[row], *words.ends[first + ends - 1]],
        [*words.starts[first + starts], texts.offsets[row + 1] - 1],
    )
    clean_text = b"".join(texts.data[start:end] for start, end in unmatched_ranges)
    hit_spans = list(zip(starts.tolist(), ends.tolist()))
    return (
        stop - first,
        int((ends - starts).sum()),
        hit_spans,
        sorted(items - {None}),
        clean_text,
    )
