import random

import pytest

from skyledger.llm.frames import materialize
from skyledger.llm.groups import find_connected_components
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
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


def make_near_duplicate_texts():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Short TEXT",
        "short\ttext",
        "É",
        "é",
        "short text too",
    ]
    # A transitive chain of near-duplicates whose first and last texts do not overlap.
    chain_words = words("chain", 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    # Many documents share a passage, but only the shortest reach the similarity threshold.
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, n % 30 + 1)}"
        for n in range(90)
    ]
    # Variants of a base text that is not in the corpus, with edits drawn from a small pool.
    for _ in range(120):
        variant = words("base", 150)
        for position in rng.sample(range(5, 150, 10), rng.randint(2, 6)):
            variant[position] = f"edit{position}{rng.randrange(2)}"
        texts.append(" ".join(variant))
    # One pair exactly at the similarity threshold and one just below it.
    texts += [
        generate_text("edge", 304),
        generate_text("edge", 404),
        generate_text("under", 303),
        generate_text("under", 404),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 85, sketch_size=32)]
)
def test_groups_match_all_pairs_reference(spark, similarity):
    texts = make_near_duplicate_texts()
    actual = collect_by_id(
        near_duplicate_groups(make_documents_df(spark, enumerate(texts)), similarity)
    )
    assert actual == plain.near_duplicate_groups(texts, similarity)


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (7, other_text),
        (None, unique_text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*rows, (1, None), (2, None)])
    )
    expected = [
        (None, unique_text),
        (1, None),
        (2, None),
        *sorted([(7, text), (7, other_text)]),
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_connected_components_converge_quickly_on_partitioned_chain_and_star_graphs(
    spark,
):
    edges_df = spark.range(1, 6_000).selectExpr(
        "id AS a", "IF(id < 3000, id - 1, 6000) AS b"
    )
    materialize_calls = []

    def repartition_and_materialize(df):
        materialize_calls.append(df)
        return materialize(df.repartition(8))

    components_df = find_connected_components(
        edges_df.repartition(8), repartition_and_materialize
    )
    assert collect_sorted_tuples(components_df.groupBy("group").count(), "count") == [
        (3_000,),
        (3_001,),
    ]
    assert len(materialize_calls) < 20
