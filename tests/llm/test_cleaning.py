"""All texts and the email address in these tests are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm.__main__ import main
from tests.llm.corpus import DOCUMENT_SCHEMA, make_document_table, generate_text


@pytest.fixture
def cleaned(spark, tmp_path):
    """Provide a helper that runs a CLI command on texts and extra tables, returning output texts by doc_id."""

    def run_command(command, texts, **tables):
        rows = [(i, text, "north", "web") for i, text in enumerate(texts)]
        pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        main([command, str(tmp_path), str(tmp_path / "out")])
        output_table = pq.read_table(tmp_path / "out")
        assert output_table.schema.equals(DOCUMENT_SCHEMA)
        assert all(
            row["n_chars"] == len(row["text"] or "") for row in output_table.to_pylist()
        )
        return {row["doc_id"]: row["text"] for row in output_table.to_pylist()}

    return run_command


def test_personal_data_is_masked(cleaned):
    actual = cleaned(
        "without_personal_data", ["ask made.up@mail.example now", "clean", None]
    )
    assert actual == {0: "ask [EMAIL] now", 1: "clean", 2: None}


def test_splitting_multibyte_character_yields_valid_utf8(cleaned):
    prefix = generate_text("shared", 30)
    actual = cleaned(
        "without_repeated_substrings", [f"{prefix}é", f"{prefix}è own", None, ""]
    )
    assert actual == {0: f"{prefix}é", 1: "\ufffd own", 2: None, 3: ""}


def test_keeps_one_document_per_near_duplicate_pair(cleaned):
    text = generate_text(1, 50)
    assert cleaned("without_near_duplicates", [text, f"{text} more", None]) == {
        0: text,
        2: None,
    }


def test_benchmark_passages_are_removed(cleaned):
    item_text = generate_text("item", 20)
    clean_text = generate_text("own", 50)
    items = {"item_id": [1], "text": [item_text]}
    actual = cleaned(
        "without_benchmark_passages",
        [f"{clean_text} {item_text}", item_text, None],
        benchmark=items,
    )
    assert actual == {0: f"{clean_text} ", 2: None}


def test_low_quality_texts_are_dropped_even_if_unlabelled(cleaned):
    texts = [
        generate_text(i, 40) if i % 2 else "BUY!!! " * (5 + i % 9) for i in range(240)
    ]
    labels = {"doc_id": range(200), "quality": [i % 2 for i in range(200)]}
    assert set(cleaned("without_poor_texts", texts, labels=labels)) == set(
        range(1, 240, 2)
    )
