import pytest
from pyspark.sql.functions import array_except, col, lit

from skyledger.llm import fingerprints
from skyledger.llm.fingerprints import WIDTH, compare_versions, paragraph_digests
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id

VERSIONS_SCHEMA = "doc_id int, old string, new string"


def make_numbered_paragraphs(start, stop):
    return "\n".join(f"paragraph {n}" for n in range(start, stop))


def compare_text_pairs(spark, pairs):
    versions_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], VERSIONS_SCHEMA
    )
    return compare_versions(versions_df, "old", ["new"])


def test_decoding_recovers_exact_paragraph_diff(spark):
    pairs = [
        (make_numbered_paragraphs(0, 80), make_numbered_paragraphs(n, 80 + 2 * n))
        for n in range(80)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    old = paragraph_digests(col("old"))
    new = paragraph_digests(col("new"))
    expected_diff_columns = {
        "gone": array_except(old, new),
        "come": array_except(new, old),
    }
    for row in (
        compare_text_pairs(spark, pairs).withColumns(expected_diff_columns).collect()
    ):
        changes = row.new_changes
        expected_similarity = plain.likeness(row.old, row.new)
        assert changes.complete
        assert (changes.removed, changes.added) == (sorted(row.gone), sorted(row.come))
        assert changes.likeness == pytest.approx(expected_similarity)
        assert (row.old_fingerprint == row.new_fingerprint) == (
            expected_similarity == 1
        )


def test_width_scales_with_diff_size_not_text_length(spark):
    long_text = make_numbered_paragraphs(0, 20_000)
    actual = collect_by_id(
        compare_text_pairs(
            spark,
            [
                (long_text, make_numbered_paragraphs(3, 20_002)),
                (long_text, make_numbered_paragraphs(5_000, 20_000)),
            ],
        )
    )
    assert actual[0]["new_changes"]["width"] == WIDTH
    assert len(actual[0]["old_fingerprint"]) < 2_500
    assert actual[1]["new_changes"]["width"] > WIDTH
    assert len(actual[1]["new_changes"]["removed"]) == 5_000


def test_stored_fingerprints_can_be_diffed_without_source_texts(spark):
    result = compare_text_pairs(
        spark,
        [
            (make_numbered_paragraphs(0, 500), make_numbered_paragraphs(n, 501))
            for n in (4, 400)
        ],
    )
    old, new = (
        fingerprints.parse_fingerprint(col(f"{version}_fingerprint"))
        for version in ("old", "new")
    )
    small_edit, large_edit = result.withColumn(
        "d", fingerprints.difference(old, new, lit(WIDTH))
    ).collect()
    assert small_edit.d.complete and not large_edit.d.complete
    assert (small_edit.d.removed, small_edit.d.added) == (
        small_edit.new_changes.removed,
        small_edit.new_changes.added,
    )
