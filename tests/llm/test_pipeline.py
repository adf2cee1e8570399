from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from skyledger.scratch import get_shared_folder
from tests.llm.corpus import make_document_table, generate_text, words


def test_each_stage_takes_effect_and_clean_documents_pass_unchanged(spark, tmp_path):
    clean_texts = {
        i: f"{generate_text(i, 60)}\n{generate_text(-i, 60)}" for i in range(1, 41)
    }
    item_text = generate_text("item", 20)
    unique_text = generate_text("own", 50)
    near_duplicate = " ".join(["new", *words(2, 60), *words(-2, 60), "end"])
    dirty_texts = {
        100: "12 34 !!",
        101: None,
        102: clean_texts[1],
        103: near_duplicate,
        104: f"{generate_text(104, 50)}\nchanged {generate_text(3, 60)}",
        105: f"{unique_text} {item_text}",
        106: item_text,
    }
    rows = [
        (i, text, "north", "web") for i, text in (clean_texts | dirty_texts).items()
    ]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item_text]}), tmp_path / "benchmark.parquet"
    )

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in actual} == clean_texts | {
        104: generate_text(104, 50),
        105: f"{unique_text} ",
    }
    assert all(row.n_chars == len(row.text) for row in actual)
    assert [row.position for row in actual] == sorted(row.position for row in actual)
    assert abs(sum(row.size for row in actual) - 1.5 * (40 * 120 + 100)) <= 60

    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    assert any(scratch_dir.glob("table-*")) and not any(scratch_dir.glob("pipeline-*"))
