"""Exact and near-duplicate line removal.

Near-duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries", 2007). A variant of a line is what remains after deleting
up to `k` words, together with `k` marked positions that cover the deletions. Two lines are within
`k` edits if and only if they share a variant. All lines with the same variant are therefore
near-duplicates of each other, and each only needs to be compared with the earliest one, regardless
of the group's size.

Two lossless optimizations keep the join small. Exact duplicates are removed first. And since `k`
edits leave at least one of `k + 1` segments intact, a line that shares no segment with another
cannot share a variant and is pruned.

In lines with few words, such as those in scripts without spaces, a word is too large a part of the
line to count as one edit. These lines are compared by character instead.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    explode_indices,
    to_list_array,
    mix64,
    sizes_to_offsets,
)
from skyledger.llm.frames import (
    DOCUMENT_KEY_DDL,
    Materializer,
    join_to_documents,
    pack_row,
    document_key,
    materialize,
    unpack_row,
    filter_duplicate_keys,
    workspace,
)
from skyledger.llm.texts import (
    WHITESPACE,
    Texts,
    TokenizedTexts,
    chunk_batches,
    make_text_udf,
    build_translation_table,
)
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.shipping import ship_package

_WORD_RULE = build_translation_table(WHITESPACE, ignore_case=False)
_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LINES_DDL = f"doc {DOCUMENT_KEY_DDL}, number int, summed long, rolled long, segments array<long>"

# Use two hashes per line. With only one, about 27,000 of a trillion lines would collide.
_DIGEST_COLUMNS = ("summed", "rolled")


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5, min_chars: int = 10
) -> DataFrame:
    """Remove from each `text` the exact and near-duplicates of any earlier line in the input.

    Lines are split on line feeds, ordered by `doc_id` (nulls first) and then by position, and
    compared as word sequences, so spacing is ignored. Two lines of at least `min_words` words match
    if they are within `max_edits` word insertions, deletions or substitutions. Two lines with fewer
    words match if they are within `max_edits` character edits and both have at least `min_chars`
    non-space characters. Equal lines always match, based on a 128-bit digest. Blank lines and null
    texts are preserved. A line of `n` words (or characters) has about `(2n) ** max_edits` variants.

    Adds `n_lines`, the original line count, and `removed_lines`, the zero-based numbers of the
    removed lines.
    """
    if not 0 <= max_edits < min(min_words, min_chars):
        raise ValueError(
            "max_edits must be at least 0 and less than min_words and min_chars"
        )
    ship_package(docs.sparkSession)
    texts = docs.select(document_key(), "text")
    with workspace(docs.sparkSession, "lines") as materializer:
        compute_signatures = partial(
            _compute_line_signatures,
            max_edits=max_edits,
            min_words=min_words,
            min_chars=min_chars,
        )
        lines = materializer(texts.mapInArrow(compute_signatures, _LINES_DDL))
        lines = lines.select(
            struct("doc", "number").alias("place"), *_DIGEST_COLUMNS, "segments"
        )
        exact_duplicates = materializer(
            _find_later_duplicates(
                lines.select("place", *_DIGEST_COLUMNS), *_DIGEST_COLUMNS
            ).select("place")
        )
        distinct_lines = lines.join(
            exact_duplicates.hint("shuffle_hash"), "place", "anti"
        )
        duplicates = exact_duplicates.union(
            _find_near_duplicate_lines(
                distinct_lines, texts, max_edits, min_words, materializer
            )
        )
        removals = materialize(_collect_line_numbers(duplicates))

    text = col("row.text")
    numbers = coalesce("numbers", array().cast("array<int>"))
    return unpack_row(
        join_to_documents(pack_row(docs, document_key()), removals),
        text=make_text_udf(_drop_lines, "string")(text, numbers),
        n_lines=_line_count(text),
        removed_lines=numbers,
    )


def is_within_edit_distance(a: Sequence, b: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    if max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    mismatch_idx = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return mismatch_idx is None or any(
        is_within_edit_distance(
            a[mismatch_idx + skip_a :], b[mismatch_idx + skip_b :], max_edits - 1
        )
        for skip_a, skip_b in ((1, 1), (1, 0), (0, 1))
    )


def _find_near_duplicate_lines(
    lines: DataFrame,
    texts: DataFrame,
    max_edits: int,
    min_words: int,
    materializer: Materializer,
) -> DataFrame:
    """Given distinct `lines`, return the `place` of each one within `max_edits` of an earlier one."""
    segments = lines.select("place", explode("segments").alias("segment"))
    candidate_numbers = materializer(
        _collect_line_numbers(filter_duplicate_keys(segments, "segment"))
    )
    select_lines_udf = make_text_udf(
        _select_lines, "array<struct<number: int, text: string>>"
    )
    candidates = materializer(
        join_to_documents(texts, candidate_numbers, "inner")
        .select("doc", inline(select_lines_udf("text", "numbers")))
        .select(struct("doc", "number").alias("place"), "text")
        .withColumn("line", monotonically_increasing_id())
    )
    match_options = {"max_edits": max_edits, "min_words": min_words}
    variants_udf = make_text_udf(
        partial(_hash_deletion_variants, **match_options), "array<long>"
    )
    variants = candidates.select("line", explode(variants_udf("text")).alias("variant"))
    shared_variants = materializer(
        filter_duplicate_keys(variants, "variant").join(candidates.drop("text"), "line")
    )
    pairs = (
        _find_later_duplicates(shared_variants.select("place", "variant"), "variant")
        .drop("variant")
        .distinct()
    )
    earlier_lines = candidates.select(
        col("place").alias("earliest"), col("text").alias("other")
    )
    is_near_duplicate_udf = make_text_udf(
        partial(_are_within_edit_distance, **match_options), "boolean"
    )
    pairs_with_text = pairs.join(candidates, "place").join(earlier_lines, "earliest")
    return pairs_with_text.filter(is_near_duplicate_udf("text", "other")).select(
        "place"
    )


def _find_later_duplicates(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return all but the first row per key, ordered by `place`, with the first `place` as `earliest`."""
    groups = df.groupBy(*key_cols).agg(
        F.min("place").alias("earliest"), count("*").alias("sharers")
    )
    first_occurrences = prepare_for_skew_join(
        groups.filter(col("sharers") > 1).drop("sharers")
    )
    return df.join(first_occurrences.hint("shuffle_hash"), list(key_cols)).filter(
        "place != earliest"
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    numbers = sort_array(collect_set("number")).alias("numbers")
    return lines.select("place.*").groupBy("doc").agg(numbers)


def _line_count(text: Column) -> Column:
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return when(text != "", n_newlines + 1).otherwise(0).cast("long")


class _RangeHashes:
    """Computes a position-independent polynomial hash of any token range in constant time."""

    def __init__(self, hashes: np.ndarray):
        self.powers = np.cumprod(np.full(len(hashes) + 1, GOLDEN_RATIO_64))
        self._inverse_powers = np.cumprod(np.full(len(hashes) + 1, _HASH_BASE_INVERSE))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.powers[:-1], out=self._sums[1:])

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self._sums[stop] - self._sums[start]) * self._inverse_powers[start]


def _split_into_characters(
    words: TokenizedTexts, line_starts: np.ndarray, sizes: np.ndarray
) -> TokenizedTexts:
    """Split lines, given as `sizes` words starting at `line_starts`, into non-space characters."""
    line_idx, byte_offsets = explode_indices(
        words.ends[line_starts + sizes - 1] - words.starts[line_starts]
    )
    starts = words.starts[line_starts][line_idx] + byte_offsets
    byte_values = np.frombuffer(words.data, np.uint8)[starts]
    # In UTF-8, the lead byte encodes the character's width and continuation bytes start with 0b10.
    is_lead_byte = (byte_values != ord(" ")) & (byte_values >> 6 != 0b10)
    starts = starts[is_lead_byte]
    widths = np.digitize(byte_values[is_lead_byte], [0, 0xC0, 0xE0, 0xF0])
    counts = np.bincount(line_idx[is_lead_byte], minlength=len(line_starts))
    return TokenizedTexts(words.data, starts, starts + widths, sizes_to_offsets(counts))


def _hash_edit_units(
    words: TokenizedTexts,
    word_hashes: np.ndarray,
    line_starts: np.ndarray,
    sizes: np.ndarray,
    min_words: int,
) -> tuple[_RangeHashes, np.ndarray, np.ndarray]:
    """Return range hashes over the words followed by short lines' characters, and each line's range."""
    is_short = sizes < min_words
    characters = _split_into_characters(words, line_starts[is_short], sizes[is_short])
    line_starts = line_starts.copy()
    sizes = sizes.copy()
    line_starts[is_short], sizes[is_short] = (
        len(word_hashes) + characters.offsets[:-1],
        characters.counts,
    )
    # Invert the character hashes so that they do not collide with single-letter words.
    return (
        _RangeHashes(np.concatenate([word_hashes, ~characters.hashes()])),
        line_starts,
        sizes,
    )


def _compute_line_signatures(
    batches: Iterable[pa.RecordBatch], max_edits: int, min_words: int, min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        texts = Texts.of(chunk["text"])
        words = texts.words(_WORD_RULE)
        newline_offsets = np.flatnonzero(texts.array == ord("\n"))
        text_idx, line_numbers = explode_indices(
            np.diff(np.searchsorted(newline_offsets, texts.offsets))
        )
        line_stops = np.searchsorted(words.starts, newline_offsets)
        sizes = np.diff(line_stops, prepend=0)
        has_words = sizes > 0
        line_starts = (line_stops - sizes)[has_words]
        sizes = sizes[has_words]
        word_hashes = words.hashes()
        hash_sums = np.add.reduceat(
            mix64(
                word_hashes
                + GOLDEN_RATIO_64 * explode_indices(sizes)[1].view(np.uint64)
            ),
            line_starts,
        )
        range_hashes, unit_starts, n_units = _hash_edit_units(
            words, word_hashes, line_starts, sizes, min_words
        )
        min_units = np.where(sizes < min_words, min_chars, min_words)
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(text_idx[has_words]),
                "number": line_numbers[has_words].astype(np.int32),
                "summed": hash_sums.view(np.int64),
                "rolled": range_hashes.between(line_starts, line_starts + sizes).view(
                    np.int64
                ),
                "segments": _segments(
                    range_hashes, unit_starts, n_units, max_edits, min_units
                ),
            }
        )


def _segments(
    range_hashes: _RangeHashes,
    line_starts: np.ndarray,
    sizes: np.ndarray,
    max_edits: int,
    min_units: np.ndarray,
) -> pa.ListArray:
    """Return join keys for the segments a line could share with an equal-length or shorter match.

    The candidate shifts follow Li et al., "Pass-Join" (VLDB 2012).
    """
    edit_range = range(max_edits + 1)
    length_diff, segment_idx, shift = np.array(
        [
            (length_diff, segment_idx, shift)
            for length_diff in edit_range
            for segment_idx in edit_range
            for shift in range(-segment_idx, segment_idx + 1)
            if abs(length_diff - shift) <= max_edits - segment_idx
        ]
    ).T
    is_valid = sizes[:, None] - length_diff >= min_units[:, None]
    line_idx, case_idx = np.nonzero(is_valid)
    length, segment_idx, origin = (
        sizes[line_idx] - length_diff[case_idx],
        segment_idx[case_idx],
        line_starts[line_idx] + shift[case_idx],
    )
    start, stop = (
        origin + length * boundary // len(edit_range)
        for boundary in (segment_idx, segment_idx + 1)
    )
    keys = range_hashes.between(start, stop) + mix64(
        length * len(edit_range) + segment_idx
    )
    return to_list_array(keys.view(np.int64), is_valid.sum(axis=1))


def _hash_deletion_variants(
    lines: pa.Array, max_edits: int, min_words: int
) -> pa.ListArray:
    """Hash each line's deletion variants. Each step marks a position and may delete its unit."""
    words = Texts.of(lines).words(_WORD_RULE)
    line_starts = words.offsets[:-1]
    range_hashes, cursor, sizes = _hash_edit_units(
        words, words.hashes(), line_starts, words.counts, min_words
    )
    line_idx = np.arange(len(lines))
    line_stops = cursor + sizes
    keys = np.zeros(len(lines), np.uint64)
    n_kept = np.zeros(len(lines), np.int64)
    for _ in range(max_edits):
        parent, choice = explode_indices(2 * (line_stops[line_idx] - cursor) + 1)
        line_idx = line_idx[parent]
        cursor = cursor[parent]
        keys = keys[parent]
        n_kept = n_kept[parent]
        n_copied, n_deleted = np.divmod(choice, 2)
        keys += (
            range_hashes.between(cursor, cursor + n_copied)
            * range_hashes.powers[n_kept]
        )
        keys += mix64(~(n_kept + n_copied))
        cursor = cursor + n_copied + n_deleted
        n_kept = n_kept + n_copied
    keys += (
        range_hashes.between(cursor, line_stops[line_idx]) * range_hashes.powers[n_kept]
    )
    return to_list_array(
        keys.view(np.int64), np.bincount(line_idx, minlength=len(lines))
    )


def _as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary()).to_pylist()


def _are_within_edit_distance(
    lines: pa.Array, other_lines: pa.Array, max_edits: int, min_words: int
) -> pa.Array:
    def to_edit_units(line: bytes) -> list[bytes] | str:
        words = line.split()
        return (
            words
            if len(words) >= min_words
            else b"".join(words).decode(errors="replace")
        )

    pairs = zip(_as_bytes(lines), _as_bytes(other_lines))
    return pa.array(
        [
            is_within_edit_distance(to_edit_units(a), to_edit_units(b), max_edits)
            for a, b in pairs
        ]
    )


def _select_lines(texts: pa.Array, numbers: pa.ListArray) -> pa.ListArray:
    selected_lines = []
    for text, line_numbers in zip(_as_bytes(texts), numbers.to_pylist()):
        lines = text.split(b"\n")
        selected_lines += [lines[number] for number in line_numbers]
    fields = [
        numbers.flatten(),
        pa.array(selected_lines, pa.binary()).view(pa.string()),
    ]
    lines = pa.StructArray.from_arrays(fields, ["number", "text"])
    return to_list_array(lines, numbers.value_lengths().to_numpy())


def _drop_lines(texts: pa.Array, numbers: pa.ListArray) -> pa.Array:
    output_texts = _as_bytes(texts)
    for text_idx, numbers_to_drop in enumerate(map(set, numbers.to_pylist())):
        if numbers_to_drop:
            lines = enumerate(output_texts[text_idx].split(b"\n"))
            output_texts[text_idx] = b"\n".join(
                line for number, line in lines if number not in numbers_to_drop
            )
    return pa.array(output_texts, pa.binary()).view(pa.string())
