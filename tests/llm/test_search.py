import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from spendloom.errors import SpendloomError
from spendloom.llm import arrays, impact_index, search
from spendloom.llm.impact_index import Bm25, ImpactIndex
from tests.llm.samples import EDGE_CASE_TEXTS, make_docs_df, with_extra_columns, words


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(docs, queries, k, scoring):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    total_terms = sum(bag.total() for _, bag in bags)
    idf = {
        term: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }

    def compute_score(bag, query_terms):
        norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * bag.total() * len(bags) // total_terms
        )
        impacts = {
            term: 10**9 * tf // (1000 * tf + scoring.k1_tenths * norm)
            for term, tf in bag.items()
        }
        return sum(idf[term] * impacts[term] for term in query_terms & impacts.keys())

    for query_id in {query_id for query_id, _ in queries}:
        query_terms = {
            term
            for other_id, text in queries
            if other_id == query_id
            for term in terms(text)
        }
        hits = [
            (doc_id, score)
            for doc_id, bag in bags
            if (score := compute_score(bag, query_terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0]))
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def make_shard(impacts, min_impacts):
    """Build a shard from a (posting list, document) impact matrix, where 0 means the document is not in the list."""
    postings = [
        np.argsort(-row, kind="stable")[: np.count_nonzero(row)] for row in impacts
    ]
    sorted_impacts = np.concatenate([row[docs] for row, docs in zip(impacts, postings)])
    return search.Shard(
        np.concatenate(postings),
        sorted_impacts,
        arrays.lengths_to_offsets([len(docs) for docs in postings]),
        min_impacts,
    )


@settings(deadline=None, max_examples=300)
@given(seed=st.integers(0, 10**6), k=st.integers(1, 12), bar=st.integers(1, 40))
def test_score_bounds_converge_to_full_scan_scores(seed, k, bar):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 6), rng.integers(1, 80)
    min_impacts = rng.integers(1, 4, shape[1])
    weights = rng.integers(1, 4, shape[0])
    impacts = (min_impacts + rng.integers(0, 3, shape)) * (
        rng.random(shape) < rng.random()
    )
    impacts[:, 0] = min_impacts[0]
    result = make_shard(impacts, min_impacts).best(np.arange(shape[0]), weights, k, bar)
    scores = weights @ impacts
    expected = [
        document
        for document in np.argsort(-scores, kind="stable")[:k]
        if scores[document] >= bar
    ]
    assert (result.documents.tolist(), result.scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


def test_scan_terminates_early_once_top_k_is_final():
    impacts = np.ones((3, 10_000), np.int64)
    impacts[:, [7, 5000, 9000]] = 50
    shard = make_shard(impacts, np.ones(10_000, np.int64))
    list_ids = np.arange(3)
    weights = np.array([1, 2, 3])
    result = shard.best(list_ids, weights, k=2)
    assert (result.documents.tolist(), result.scores.tolist()) == (
        [7, 5000],
        [300, 300],
    ) and result.entries_read < 30
    assert shard.best(list_ids, weights, k=2, bar=301).entries_read == 0


def test_long_query_does_not_allocate_dense_document_term_matrix():
    size, rng = 10_000, np.random.default_rng(0)
    documents = rng.permutation(size)
    impacts = rng.permutation(size) + 1
    shard = search.Shard(
        documents, impacts, np.arange(size + 1), np.ones(size, np.int64)
    )
    tracemalloc.start()
    try:
        result = shard.best(np.arange(size), np.ones(size, np.int64), k=3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result.documents.tolist() == documents[np.argsort(-impacts)[:3]].tolist()
    assert peak_bytes < 500 * size


@pytest.mark.parametrize(
    ("scoring", "shard_bytes", "block_bytes"),
    [
        (Bm25(), impact_index.SHARD_BYTES, search.QUERY_BLOCK_BYTES),
        (Bm25(12, 75), 1500, 6000),
    ],
    ids=["whole", "many shards and blocks"],
)
def test_rankings_match_brute_force_for_edge_cases(
    spark, scoring, shard_bytes, block_bytes
):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    texts = (
        [" ".join(words(rng, rng.randint(1, 40))) for _ in range(200)]
        + ["Tied ka"] * 30
        + EDGE_CASE_TEXTS
    )
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [
        docs[0],
        (None, "tied ka"),
        (None, "only_here"),
        (7, "only here"),
        (2**62, "ONLY-here"),
    ]
    rng.shuffle(docs)
    queries = list(enumerate([*texts[:10], "tied TIED", "unheard", *EDGE_CASE_TEXTS]))
    queries += [queries[0], (1, "here"), (None, "only"), (None, "ka")]

    docs_df, raw_queries_df = (
        make_docs_df(session, *reversed(list(zip(*rows)))) for rows in (docs, queries)
    )
    conflicting_columns = ["term", "terms", "score", "rank", "shard", "query", "key"]
    index = impact_index.build_index(
        with_extra_columns(docs_df, "item_id", *conflicting_columns),
        scoring,
        shard_bytes,
    )
    queries_df = with_extra_columns(
        raw_queries_df.withColumnRenamed("doc_id", "item_id"),
        "doc_id",
        *conflicting_columns,
    )
    results_df = search.search(index, queries_df, 8, block_bytes=block_bytes)
    assert Counter(map(tuple, results_df.collect())) == Counter(
        reference_search(docs, queries, 8, scoring)
    )


def test_term_present_in_every_document_returns_no_hits(spark):
    index = impact_index.build_index(make_docs_df(spark, ["the"] * 600 + ["the end"]))
    results_df = search.search(
        index,
        make_docs_df(spark, ["the", "the end"]).withColumnRenamed("doc_id", "number"),
        key="number",
    )
    assert [row[:3] for row in results_df.collect()] == [(1, 1, 600)]


@pytest.mark.parametrize(
    ("texts", "asked"),
    [([], ["a"]), ([None, "", "?"], ["a"]), (["a"], []), (["a"], [None])],
)
def test_empty_index_or_query_returns_no_rows_with_expected_schema(spark, texts, asked):
    queries_df = make_docs_df(spark, asked).withColumnRenamed("doc_id", "item_id")
    results_df = search.search(
        impact_index.build_index(make_docs_df(spark, texts)), queries_df
    )
    assert results_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert results_df.collect() == []


def test_length_norms_do_not_overflow():
    assert Bm25().norms(np.array([10**8]), 10**12, 10**15).tolist() == [50 + 5 * 10**6]


@pytest.mark.parametrize(
    "texts", [["red fox", "red red hen", None, "fox", "fox"], []], ids=["some", "none"]
)
def test_saved_index_is_searchable_from_another_session(spark, tmp_path, texts):
    path = str(tmp_path / "index")
    session = spark.newSession()
    scoring = Bm25(12, 75)
    index = impact_index.build_index(
        make_docs_df(spark, texts), scoring, shard_bytes=150
    )
    index.save(path)
    results_df = search.search(
        ImpactIndex.load(session, path),
        make_docs_df(session, ["Red fox"]),
        k=3,
        key="text",
    )
    assert sorted(results_df.collect()) == list(
        reference_search(list(enumerate(texts)), [("Red fox",) * 2], 3, scoring)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        index.save(path)


def test_load_rejects_partially_saved_index(spark, tmp_path):
    impact_index.build_index(make_docs_df(spark, ["red fox"])).lists.write.parquet(
        path := str(tmp_path / "index")
    )
    with pytest.raises(SpendloomError, match="no complete impact index"):
        ImpactIndex.load(spark, path)
