import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendloom.llm import exact_dedup
from tests.llm.samples import EDGE_CASE_TEXTS, make_docs_df, with_extra_columns

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[4:],
    "Case",
    "case",
    "case ",
    *["hot"] * 150,
    *(f"text {n % 250}" for n in range(300)),
]


@pytest.mark.parametrize("max_broadcast_words", [exact_dedup.MAX_BROADCAST_WORDS, 0])
def test_deduplication_matches_group_by_text(spark, max_broadcast_words):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    docs = with_extra_columns(
        make_docs_df(spark, TEXTS),
        "word",
        "cells",
        "digest",
        "document",
        "row",
        "kept",
        "count",
    )
    assert sorted(
        exact_dedup.mark_duplicates(docs, max_broadcast_words).collect()
    ) == sorted(expected)
    retained_ids = {max(ids) for ids in ids_by_text.values()}
    deduplicated_df = exact_dedup.drop_duplicates(docs, max_broadcast_words)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect()) == [
        row for row in docs.collect() if row.doc_id in retained_ids
    ]


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    docs = make_docs_df(
        spark, ["a", "a", "a", "b", "b", "c"], [7, 7, None, None, None, 7]
    )
    marked = Counter(row[:4] for row in exact_dedup.mark_duplicates(docs).collect())
    assert marked == Counter(
        [(7, 7, 3, True), (7, 7, 3, False), (None, 7, 3, False)]
        + [(None, None, 2, True), (None, None, 2, False), (7, 7, 1, True)]
    )
    assert Counter(map(tuple, exact_dedup.drop_duplicates(docs).collect())) == Counter(
        [(7, "a"), (None, "b"), (7, "c")]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.mark_duplicates(make_docs_df(spark, [])).collect() == []
    assert exact_dedup.drop_duplicates(make_docs_df(spark, [])).collect() == []


def test_most_unique_rows_avoid_shuffle_and_python_udfs(spark, capsys):
    df = spark.range(21_000).select((F.col("id") % 20_000).alias("key"))
    unique_df, candidates_df = exact_dedup.split_unique(df, F.col("key"))
    assert unique_df.where("key < 1000").count() == 0
    assert 2000 <= candidates_df.count() <= 2060
    unique_df.explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
