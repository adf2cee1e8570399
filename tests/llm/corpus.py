"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "north": "ka lo mi tu re sa no vi".split(),
    "south": "zeb qua fy gho dwo pré xa ju".split(),
    "east": "да ло ми ту ре жа ны ви".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "\x00",
    "ünï 😀 çödé\r\n\x0b\x0c",
    "a b c",
    "x" * 300,
]


def words(seed: object, count: int, lang: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(count)
    ]


def generate_text(seed: object, count: int, lang: str = "north") -> str:
    return " ".join(words(seed, count, lang))


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples, optionally followed by lang and source."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    documents = [row | {"n_chars": len(row["text"] or "")} for row in records]
    return pa.Table.from_pylist(documents, DOCUMENT_SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
