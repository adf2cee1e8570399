import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.automaton import BenchmarkItem, SuffixAutomaton
from skyledger.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "limits, block_bytes",
    [
        (MatchThresholds(), 1 << 20),
        (MatchThresholds(), 500),
        (MatchThresholds(13, 0.5), 1 << 20),
    ],
)
def test_contamination_matches_brute_force_reference(spark, limits, block_bytes):
    rng = random.Random(2)
    items = [
        (n, generate_text(n, rng.choice([3, 9, 10, 11, 30]), "south"))
        for n in range(5, 17)
    ]
    items += [
        (100, items[0][1]),
        (2, "ONE"),
        (None, generate_text(0, 12)),
        (3, None),
        (4, "?!"),
        items[1],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 12),
        generate_text(0, 6),
        " ".join(words(0, 12)[6:]),
    ]
    for n in range(100):
        excerpts = (
            rng.choice(items[:12])[1].split()[rng.randrange(3) :][:15] for _ in range(2)
        )
        passages = [
            rng.choice([" ", "_", ",\n"]).join(excerpt).capitalize()
            for excerpt in excerpts
        ]
        texts.append(f" {generate_text(n, rng.randrange(3))} ".join(passages))

    docs = make_documents_df(spark, enumerate(texts))
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    rows = sorted(
        collect_by_id(find_contamination(docs, benchmark, limits, block_bytes)).items()
    )
    actual = [(row["n_words"], row["n_hit"], row["items"]) for _, row in rows]
    assert actual == [
        plain.compute_contamination(text, items, limits) for text in texts
    ]


def test_removes_passages_and_drops_heavily_contaminated_documents(spark):
    item_text = generate_text("item", 12, "south")
    clean_text = generate_text("clean", 20, "east")
    rows = [
        (1, f"{clean_text} «: {item_text}. {clean_text}"),
        (2, f"{item_text} too"),
        (3, clean_text),
        (4, None),
    ]
    result = decontaminate(
        make_documents_df(spark, rows),
        spark.createDataFrame([(0, item_text)], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (1, f"{clean_text} «: . {clean_text}"),
        *rows[2:],
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 50])
def test_drops_document_when_passage_removal_creates_new_match(spark, block_bytes):
    outer_words = words("outer", 12, "south")
    inner_text = generate_text("inner", 12, "south")
    clean_text = generate_text("clean", 40, "east")
    nested_text = " ".join([clean_text, *outer_words[:6], inner_text, *outer_words[6:]])
    benchmark = spark.createDataFrame(
        [(0, " ".join(outer_words)), (1, inner_text)], BENCHMARK_SCHEMA
    )
    docs = make_documents_df(
        spark, [(1, nested_text), (2, f"{clean_text} {inner_text}"), (3, clean_text)]
    )
    result = decontaminate(docs, benchmark, block_bytes=block_bytes)
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (2, f"{clean_text} "),
        (3, clean_text),
    ]


def test_decontamination_uses_two_search_passes_and_no_shuffle(spark, capsys):
    docs = make_documents_df(spark, [(1, "a b")])
    benchmark = spark.createDataFrame([(0, "a")], BENCHMARK_SCHEMA)
    decontaminate(docs, benchmark).explain()
    plan = capsys.readouterr().out
    assert plan.count("in_chunks(") == 2 and "Exchange" not in plan


def test_empty_benchmark_matches_nothing(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    result = find_contamination(docs, spark.createDataFrame([], BENCHMARK_SCHEMA))
    assert collect_sorted_tuples(result, "n_words", "n_hit", "clean_text") == [
        (2, 0, "some words")
    ]


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_automaton_tracks_longest_match(items, stream):
    automaton = SuffixAutomaton([BenchmarkItem(item, item, 2) for item in items])
    expected = [
        max(n for n in range(end + 1) if stream[end - n : end] in " ".join(items))
        for end in range(1, len(stream) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(stream)] == expected
