"""Tests that each query matches its reference SQL statement."""

import pytest

from spendloom.queries import alerts, catalogue, loads
from tests.comparison import assert_same_rows, run_sql

QUERIES = catalogue.discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in catalogue.list_sql_files()]

# These queries are slow on the full sample because they write a file for each of its 460 days.
STORE_EVERY_DAY = {
    *(name for name, query in QUERIES.items() if query.__module__ == loads.__name__),
    *(
        "label_table",
        "project_label_table",
        "system_label_table",
        "tag_table",
        "daily_summary",
        "reporting_view",
    ),
}


def assert_query_matches_statement(spark, data_dir, name):
    expected = run_sql(catalogue.statement(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_damaged_tables(spark, damaged_tables, name):
    assert_query_matches_statement(spark, damaged_tables, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in STORE_EVERY_DAY]
)
def test_query_matches_sql_on_sample_tables(spark, tables, name):
    assert_query_matches_statement(spark, tables, name)


@pytest.mark.parametrize(
    ("query", "statement", "free_text"),
    [
        (alerts.alert_log_append, "appended_log_figures", "ai_recommendation"),
        (alerts.alert_messages, "message_texts", "message"),
    ],
)
def test_query_matches_sql_excluding_free_text_column(
    spark, damaged_tables, query, statement, free_text
):
    result = query(spark, damaged_tables).toArrow()
    assert result.num_rows > 0 and all(result[free_text].to_pylist())
    assert_same_rows(
        result.drop_columns(free_text),
        run_sql(catalogue.statement(statement), damaged_tables),
    )
