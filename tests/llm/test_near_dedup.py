import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import columns, dart_minhash, near_dedup, queries
from spendloom.llm.components import connected_components
from spendloom.llm.dart_minhash import WeightedSets
from spendloom.llm.near_dedup import SimilaritySettings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    with_extra_columns,
    words,
)


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def jaccard(first, second):
    return (first & second).total() / (first | second).total()


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        endpoint_labels = {labels[a], labels[b]}
        labels = [
            min(endpoint_labels) if label in endpoint_labels else label
            for label in labels
        ]
    return labels


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.getrandbits(30)}"
    return tokens


def make_corpus():
    """Build a corpus of unrelated texts, borderline near-duplicates, a long edit chain and texts sharing a passage."""
    rng = random.Random(0)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(40)]
    original, passage, revision = (words(rng, length) for length in (150, 80, 100))
    texts += [original] * 5 + [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(90)
    ]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(25)]
    texts += [passage + words(rng, rng.randint(5, 40)) for _ in range(70)]
    rng.shuffle(texts)
    return [" ".join(tokens) for tokens in texts]


def make_templated_pages(num_pages):
    """Generate 150-word pages that differ in five template slots. Each slot value is used about eight times."""
    rng = random.Random(num_pages)
    template = words(random.Random(0), 150)

    def fill_slot(position, word):
        return f"value{rng.randrange(num_pages // 8)}" if position % 30 == 15 else word

    return [
        " ".join(fill_slot(*entry) for entry in enumerate(template))
        for _ in range(num_pages)
    ]


def cluster_by_all_pairs(texts):
    """Cluster corpora too large for `jaccard` using `pairwise_jaccard`. A separate test checks that the two agree."""
    is_similar = (
        dart_minhash.pairwise_jaccard(
            dart_minhash.build_shingle_sets(pa.array(texts), 5)
        )
        >= 0.8
    )
    return reference_connected_components(
        len(texts), np.argwhere(np.tril(is_similar, -1))
    )


@pytest.fixture
def sent(monkeypatch):
    """Record the number of text copies sent to each comparison round."""
    original_links = near_dedup._links
    copy_counts = []

    def counting_links(members_df, *args):
        copy_counts.append(members_df.selectExpr("explode(tiles)").count())
        return original_links(members_df, *args)

    monkeypatch.setattr(near_dedup, "_links", counting_links)
    return copy_counts


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    for size in (1, 7, 50_000):
        weights = rng.exponential(6, (2, size))
        sets = WeightedSets(
            np.repeat([0, 1], size),
            np.tile(np.arange(size, dtype=np.uint64), 2),
            weights.ravel(),
        )
        first, second = dart_minhash.compute_signatures(sets, 8000)
        assert (first == second).mean() == pytest.approx(
            weights.min(0).sum() / weights.max(0).sum(), abs=0.02
        )
        assert np.array_equal(
            dart_minhash.compute_signatures(sets.part(slice(size)), 8000)[0], first
        )


def test_pairwise_jaccard_matches_reference():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        EDGE_CASE_TEXTS[-1][:9000].upper(),
        *make_corpus()[:40],
    ]
    multisets = [shingles(text) for text in texts]
    actual = dart_minhash.pairwise_jaccard(
        dart_minhash.build_shingle_sets(pa.array(texts), 5), columns_at_once=100
    )
    assert actual.tolist() == [
        [jaccard(first, second) for second in multisets] for first in multisets
    ]


def test_connected_components_of_shuffled_path_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *(rng.sample(range(60, 200), 2) for _ in range(80))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, lower long"
    )
    expected = {
        node: root
        for node, root in enumerate(reference_connected_components(200, edges))
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(block_texts=3)],
    ids=["whole", "tiled"],
)
def test_clusters_match_all_pairs_reference(spark, similarity):
    texts = make_corpus()
    multisets = [shingles(text) for text in texts]
    edges = [
        (a, b)
        for a in range(len(multisets))
        for b in range(a)
        if jaccard(multisets[a], multisets[b]) >= 0.8
    ]
    expected = reference_connected_components(len(texts), edges)
    actual = collect_by_doc_id(
        near_dedup.mark_near_duplicates(make_docs_df(spark, texts), similarity)
    )
    assert [actual[n][1:] for n in range(len(texts))] == [
        (root, expected.count(root)) for root in expected
    ]


def test_comparisons_scale_linearly_for_templated_pages(spark, sent):
    for num_pages in (1000, 2000):
        texts = make_templated_pages(num_pages)
        actual = collect_by_doc_id(
            near_dedup.mark_near_duplicates(
                make_docs_df(spark, texts), SimilaritySettings(block_texts=40)
            )
        )
        expected = cluster_by_all_pairs(texts)
        assert [actual[n].class_id for n in range(num_pages)] == expected and len(
            set(expected)
        ) < 0.9 * num_pages
    assert sum(sent[2:]) <= 2.5 * sum(sent[:2])


def test_keeps_first_document_per_cluster_in_sample_corpus(
    spark, tables, sample_documents
):
    doc_ids = sorted(sample_documents)
    roots = cluster_by_all_pairs(
        [sample_documents[doc_id]["text"] for doc_id in doc_ids]
    )
    expected = [
        (doc_ids[n], doc_ids[root], roots.count(root), n == root)
        for n, root in enumerate(roots)
    ]
    assert sorted(
        queries.near_duplicate_clusters(spark, tables).collect()
    ) == expected and len(set(roots)) < len(doc_ids)


def test_two_large_clusters_in_one_bucket_avoid_all_pairs_comparison(spark, sent):
    rng = random.Random(1)
    passage = words(rng, 170)
    originals = [passage + words(rng, 30) for _ in range(2)]
    texts = [
        " ".join([*original, f"copy{i}"]) for original in originals for i in range(300)
    ]
    marked_df = near_dedup.mark_near_duplicates(
        make_docs_df(spark, texts), SimilaritySettings(block_texts=20)
    )
    assert Counter(row.class_id for row in marked_df.collect()) == {0: 300, 300: 300}
    assert len(sent) == 2 and sum(sent) <= 2 * len(texts)


@pytest.mark.parametrize(
    "broadcast_rows", [columns.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_keeps_one_row_per_cluster_for_edge_cases(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(columns, "BROADCAST_ROWS", broadcast_rows)
    # Document 10 shares 4 of 5 shingles with document 9 (exactly the threshold) and 3 of 6 with document 11.
    rows = [
        (3, None),
        (4, " \n"),
        (None, ""),
        (5, "Two  words"),
        (5, "Two  words"),
        (6, "two\twords"),
        (5, "other"),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (7, EDGE_CASE_TEXTS[-1]),
        (8, EDGE_CASE_TEXTS[-1] + "and more"),
    ]
    rows += [(10, "a b c d e f g h i"), (9, "a b c d e f g h"), (11, "a b c d e f g x")]
    doc_ids, texts = zip(*rows)
    docs_df = with_extra_columns(
        make_docs_df(spark, texts, doc_ids), "digest", "document", "node", "class_id"
    )
    cluster_counts = Counter(
        row[1:] for row in near_dedup.mark_near_duplicates(docs_df).collect()
    )
    assert cluster_counts == {
        (3, 3): 3,
        (5, 3): 3,
        (5, 1): 1,
        (None, 2): 2,
        (7, 2): 2,
        (9, 2): 2,
        (11, 1): 1,
    }
    input_rows = docs_df.collect()
    assert Counter(near_dedup.drop_near_duplicates(docs_df).collect()) == Counter(
        input_rows[n] for n in (0, 3, 6, 7, 9, 12, 13)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.mark_near_duplicates(make_docs_df(spark, [])).collect() == []
    assert near_dedup.drop_near_duplicates(make_docs_df(spark, [])).collect() == []
