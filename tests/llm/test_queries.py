"""Test the built-in queries on the sample tables against reference implementations or held-out labels."""

import base64
import hashlib
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.__main__ import main
from skyledger.llm.decontamination import MatchThresholds
from skyledger.llm.near_duplicates import SimilarityConfig
from tests.llm import plain
from tests.llm.corpus import collect_by_id
from tests.support import sample_data


def table(scale, name):
    return pq.read_table(f"{sample_data(scale)}/{name}.parquet").to_pylist()


def load_document_texts(scale):
    return [
        row["text"]
        for row in sorted(table(scale, "documents"), key=lambda row: row["doc_id"])
    ]


def run_query(spark, query, scale):
    return [
        row
        for _, row in sorted(collect_by_id(query(spark, sample_data(scale))).items())
    ]


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def test_personal_data(spark):
    rows = run_query(spark, queries.personal_data, "sf0.01")
    for row, spans in zip(
        rows, map(plain.entity_spans, load_document_texts("sf0.01")), strict=True
    ):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialized_spans) and row[
            "spans"
        ].startswith(serialized_spans)
        assert bool(row["spans"]) == bool(spans)
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in plain.ENTITY_RULES
        )
    assert any(row["n_term"] for row in rows)


def test_source_mix(spark):
    rows = run_query(spark, queries.source_mix, "sf0.01")
    sampled_words = Counter()
    assert [row["size"] for row in rows] == [
        len(text.encode().split()) for text in load_document_texts("sf0.01")
    ]
    for row in rows:
        sampled_words[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert sampled_words == pytest.approx(targets, rel=0.1)


def test_benchmark_contamination(spark):
    items = [(row["item_id"], row["text"]) for row in table("sf0.001", "benchmark")]
    rows = run_query(spark, queries.benchmark_contamination, "sf0.001")
    for row, text in zip(rows, load_document_texts("sf0.001"), strict=True):
        n_words, n_hit, matched_ids = plain.compute_contamination(
            text, items, MatchThresholds()
        )
        digest = sha256(",".join(matched_ids))
        assert [*row.values()][1:] == [
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            n_hit > 0,
        ]
    assert any(row["contaminated"] for row in rows)


def test_substring_dedup(spark):
    expected = plain.without_repeats(load_document_texts("sf0.01"), 50)
    assert [
        [*row.values()][1:]
        for row in run_query(spark, queries.substring_dedup, "sf0.01")
    ] == [
        [size, size - len(retained_bytes), len(spans), sha256(retained_bytes)]
        for size, spans, retained_bytes in expected
    ]


def test_held_out_languages(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in table("sf0.1", "documents")}
    rows = [
        row
        for row in run_query(spark, queries.document_languages, "sf0.1")
        if row["held_out"]
    ]
    accuracy = mean(row["lang_pred"] == true_labels[row["doc_id"]] for row in rows)
    assert (
        len(rows) == pytest.approx(len(true_labels) / 5, rel=0.1) and accuracy > 0.995
    )


def test_line_dedup_removes_all_duplicate_lines(spark):
    rows = run_query(spark, queries.line_dedup, "sf0.01")
    lines = [line for row in rows for line in row["text"].split("\n") if line]
    assert (
        len(set(lines))
        == len(lines)
        == sum(row["n_lines"] - row["n_removed"] for row in rows)
    )
    assert len(lines) > 0.7 * sum(row["n_lines"] for row in rows)


def test_near_dedup(spark):
    expected = plain.near_duplicate_groups(
        load_document_texts("sf0.001"), SimilarityConfig()
    )
    assert run_query(spark, queries.near_dedup, "sf0.001") == [*expected.values()]


def test_web_archive_cli(spark, tmp_path):
    main(["web_archive", sample_data("sf0.01"), str(tmp_path / "index")])
    actual = collect_by_id(spark.read.parquet(str(tmp_path / "index")), "page_id")
    assert {page_id: row["payload_digest"] for page_id, row in actual.items()} == {
        page["page_id"]: base64.b32encode(
            hashlib.sha1(page["html"].encode()).digest()
        ).decode()
        for page in table("sf0.01", "pages")
    }


def test_held_out_quality(spark):
    true_labels = {row["doc_id"]: row["quality"] for row in table("sf0.1", "labels")}
    rows = [
        row
        for row in run_query(spark, queries.quality_scores, "sf0.1")
        if row["held_out"]
    ]
    for label in (0, 1):
        class_rows = (row for row in rows if true_labels.get(row["doc_id"]) == label)
        assert mean(row["predicted"] == label for row in class_rows) > 0.97
