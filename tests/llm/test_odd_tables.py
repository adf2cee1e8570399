"""Test every operator and stage on empty input and on edge-case rows with colliding column names."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from skyledger.llm.curriculum import plan_curriculum
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.fingerprints import compare_versions
from skyledger.llm.language import identify_language, learn_languages
from skyledger.llm.line_dedup import deduplicate_lines
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.personal_data import sanitise
from skyledger.llm.quality import learn_quality, score_quality
from skyledger.llm.queries import RAMP_UP_SCHEDULER
from skyledger.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import sample_data

INTERMEDIATE_COLUMN_NAMES = (
    "row doc found digest digests numbers spans entities block origin term a.b".split()
)
RESULT_COLUMN_NAMES = (
    "score size kept n_words n_lines n_bytes sanitised positions position".split()
)
EDGE_CASE_ROWS = [
    *(
        (i, text, "north", "s")
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text("long", 70_000)])
    ),
    *[(20, f"{generate_text(1, 30)} made.up@mail.example", None, None)] * 2,
    (None, generate_text(2, 30), "north", "s"),
    (None, None, None, None),
]


def contamination(docs):
    return find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 99) AS text")
    )


def quality(docs):
    return score_quality(
        docs, learn_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 quality"))
    )


OPERATORS = {
    "personal_data": sanitise,
    "curriculum": lambda docs: plan_curriculum(docs, RAMP_UP_SCHEDULER),
    "contamination": contamination,
    "substrings": remove_repeated_substrings,
    "language": lambda docs: identify_language(docs, learn_languages(docs)),
    "fingerprints": lambda docs: compare_versions(docs, "text", ["source"]),
    "lines": deduplicate_lines,
    "near_duplicates": near_duplicate_groups,
    "quality": quality,
}


def make_docs_with_extra_columns(spark, rows):
    extra_columns = [
        lit("mine").alias(name)
        for name in INTERMEDIATE_COLUMN_NAMES + RESULT_COLUMN_NAMES
    ]
    return make_documents_df(spark, rows).select("*", *extra_columns)


def assert_columns_are_intact(result):
    assert len(set(result.column_names)) == result.num_columns
    for name in INTERMEDIATE_COLUMN_NAMES:
        assert set(result[name].to_pylist()) <= {"mine"}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_input_row(spark, name, rows):
    result = OPERATORS[name](make_docs_with_extra_columns(spark, rows)).toArrow()
    assert sorted(result["doc_id"].to_pylist(), key=str) == sorted(
        (r[0] for r in rows), key=str
    )
    if name != "near_duplicates":
        assert_columns_are_intact(result)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_columns_and_long_text(spark, name, rows):
    docs = make_docs_with_extra_columns(spark, rows)
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_data("sf0.001"))
    assert name == "source_mix" or output_df.dtypes == docs.dtypes
    result = output_df.toArrow()
    assert_columns_are_intact(result)
    assert (generate_text("long", 70_000) in result["text"].to_pylist()) == bool(rows)
