"""Suffix array and longest common prefix (LCP) construction for a shard, and sorted-run merging."""

import numpy as np

from skyledger.llm.arrays import sizes_to_offsets, find_equal_runs

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 64 // _SYMBOL_BITS


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each suffix. Symbols must be less than 511.

    Uses prefix doubling, following Larsson and Sadakane, "Faster suffix sorting" (1999). Suffixes
    are grouped by their first few symbols. Each pass then doubles the sort depth of only the groups
    that still have ties, using the group of the suffix `depth` positions later as the sort key.
    """
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    shifted = symbols.astype(np.int64) + 1
    for step in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys[: max(size - step, 0)] |= shifted[step:]

    # A group's id is its last position in the suffix array (1-based); the empty suffix is group 0.
    group_ids = np.zeros(size + 1, np.int64)
    suffix_array = np.arange(size)
    unsorted = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    suffixes = suffix_array
    while len(unsorted):
        key_order = np.argsort(keys)
        suffix_array[unsorted] = suffixes = suffixes[key_order]
        starts, counts = find_equal_runs(keys[key_order])
        group_ids[suffixes] = new_group_ids = np.repeat(
            unsorted[starts] + counts, counts
        )
        tied = np.flatnonzero(np.repeat(counts > 1, counts))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = new_group_ids[tied] << 32 | group_ids.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array, group_ids[:-1] - 1


def compute_lcp_lengths(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    rank: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in sorted order, capped at `limit`.

    Covers the ranges of `counts[i]` consecutive suffixes beginning at `starts[i]`. Uses the
    algorithm of Kasai et al. (2001), vectorized across ranges: each comparison resumes from the
    previous position's LCP minus one. The last symbol is a sentinel and must be smaller than any
    symbol within `limit` of a range.
    """
    padded = np.append(symbols, [0] * 3).astype("<u2")
    packed_symbols = np.ndarray(len(symbols), "<u8", padded, strides=(2,)).copy()
    offsets = sizes_to_offsets(counts)
    lcp_lengths = np.zeros(offsets[-1], np.int64)
    range_idx = np.arange(len(starts))
    match_lengths = np.zeros(len(starts), np.int64)
    for step in range(counts.max(initial=0)):
        is_active = counts[range_idx] > step
        range_idx = range_idx[is_active]
        match_lengths = np.maximum(match_lengths[is_active] - 1, 0)
        suffixes = starts[range_idx] + step
        predecessors = suffix_array[rank[suffixes] - 1]
        pending = np.arange(len(range_idx))
        while len(pending):
            lengths = match_lengths[pending]
            diff_bits = (
                packed_symbols[suffixes[pending] + lengths]
                ^ packed_symbols[predecessors[pending] + lengths]
            )
            lengths += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 16
            match_lengths[pending] = np.minimum(lengths, limit)
            pending = pending[(diff_bits == 0) & (lengths < limit)]
        lcp_lengths[offsets[range_idx] + step] = match_lengths
    return lcp_lengths


def merge_runs(sorted_runs: list[np.ndarray], sort_key: str) -> np.ndarray:
    """Recursively merge record arrays sorted by `sort_key`, using binary search insertion."""
    if len(sorted_runs) == 1:
        return sorted_runs[0]
    left, right = (merge_runs(sorted_runs[half::2], sort_key) for half in (0, 1))
    insert_idx = np.searchsorted(left[sort_key], right[sort_key])
    void_dtype = np.dtype((np.void, left.itemsize))
    return np.insert(left.view(void_dtype), insert_idx, right.view(void_dtype)).view(
        left.dtype
    )
