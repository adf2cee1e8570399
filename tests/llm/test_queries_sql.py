"""Test the built-in queries against their reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_table, generate_text
from tests.support import assert_same_rows, sample_data

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION_SQL,
    queries.line_dedup: queries_sql.LINE_DEDUP_SQL,
    queries.near_dedup: queries_sql.NEAR_DEDUP_SQL,
}


def sample_tables(folder):
    return sample_data("sf0.01")


def odd_tables(folder):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 40),
        generate_text(1, 41),
        generate_text(1, 39).upper(),
    ]
    items = [None, "", "ONE", "b, c", generate_text(1, 12)]
    pq.write_table(make_document_table(enumerate(texts)), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": range(8, 13), "text": items}), folder / "benchmark.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("tables", [sample_tables, odd_tables])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tmp_path, query, tables):
    data_dir = tables(tmp_path)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected)
