import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.substring_dedup import remove_repeated_substrings
from skyledger.llm.suffix_array import (
    compute_lcp_lengths,
    merge_runs,
    build_suffix_array,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_tuples


def make_overlapping_texts():
    rng = random.Random(4)
    source_text = generate_text("source", 500, "south")
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 50,
        "ab" * 200,
        "ba" * 90,
        "\0" * 70,
        "\0" * 60 + "\n",
    ]
    texts += [
        long_text,
        long_text[261_000:263_000],
        f"{generate_text(0, 9)} {long_text[262_100:262_190]}",
    ]
    for n in range(80):
        starts = rng.choices(range(len(source_text)), k=3)
        parts = [
            source_text[start : start + rng.choice([30, 49, 50, 51, 200])]
            for start in starts
        ]
        parts += ["a common line of thirty-five bytes.", generate_text(-n, 9)]
        texts.append(generate_text(n, 4).join(parts))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("length, shard_pieces", [(50, 8192), (50, 7), (21, 100)])
def test_result_matches_sliding_window_reference(spark, length, shard_pieces):
    texts = make_overlapping_texts()
    docs = make_documents_df(spark, enumerate(texts, -20))
    rows = sorted(
        collect_by_id(remove_repeated_substrings(docs, length, shard_pieces)).items()
    )
    actual = [(row["n_bytes"], row["removed_spans"], row["kept"]) for _, row in rows]
    assert actual == plain.without_repeats(texts, length)


def test_removes_only_substrings_seen_in_lower_doc_id(spark):
    text = generate_text(1, 30)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, f"{text}!"),
        (2, f"{text}?"),
        (2, f"{text}?"),
    ]
    result = remove_repeated_substrings(make_documents_df(spark, rows))
    assert [
        (i, retained_bytes.decode())
        for i, retained_bytes in collect_sorted_tuples(result, "doc_id", "kept")
    ] == [
        *rows[:4],
        (2, "?"),
        (2, "?"),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=30), st.integers(1, 4))
def test_suffix_array_and_lcp_lengths_match_naive_sort(pattern, repeats):
    symbols, limit = [*pattern * repeats, 0], 9
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_array, rank = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == expected

    count = max(len(symbols) - limit, 0)
    scan_range = np.array([0]), np.array([count])
    lcp_lengths = compute_lcp_lengths(
        np.array(symbols), suffix_array, rank, *scan_range, limit
    )
    pairs = ([symbols[i:], symbols[expected[rank[i] - 1] :]] for i in range(count))
    assert lcp_lengths.tolist() == [
        min(len(os.path.commonprefix(pair)), limit) for pair in pairs
    ]


@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)), min_size=1, max_size=6))
def test_merged_runs_are_sorted(runs):
    arrays = [np.frombuffer(b"".join(sorted(run)), [("key", "S2")]) for run in runs]
    assert merge_runs(arrays, "key").tobytes() == b"".join(sorted(sum(runs, [])))
