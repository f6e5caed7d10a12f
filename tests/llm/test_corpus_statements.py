"""Compare corpus queries with reference SQL for the outputs that can be expressed in SQL."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendloom.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, "exact_copies"),
        (queries.quality_verdicts, "word_statistics"),
        (queries.language_model_scores, "unigram_scores"),
        (queries.language_collocations, "language_collocations"),
        (queries.benchmark_matches, "benchmark_matches"),
    ],
)
def test_query_matches_sql_on_sample_and_edge_case_texts(
    spark, tables, sample_documents, tmp_path, query, statement
):
    texts = [
        *(document["text"] for document in sample_documents.values()),
        *EDGE_CASE_TEXTS,
    ]
    languages = [
        *(document["lang"] for document in sample_documents.values()),
        *[None] * len(EDGE_CASE_TEXTS),
    ]
    benchmark_texts = [
        *pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
    ]
    inputs = {
        "documents": pa.table(
            {"doc_id": range(len(texts)), "text": texts, "lang": languages}
        ),
        "benchmark": pa.table(
            {"item_id": range(len(benchmark_texts)), "text": benchmark_texts}
        ),
    }
    with duckdb.connect() as connection:
        for name, table in inputs.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.register(name, table)
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(queries.statement(statement)).to_arrow_table()
    assert_same_rows(
        query(spark, str(tmp_path)).select(expected.column_names).toArrow(), expected
    )
