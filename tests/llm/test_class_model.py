import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendloom.llm import class_model, exchange_gains, queries
from spendloom.llm.class_model import ClassModelSettings
from spendloom.llm.sparse_counts import SparseCounts
from spendloom.llm.word_corpus import END
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    with_extra_columns,
)

# Vocabulary of a synthetic language that cycles through three word classes in order.
WORD_CLASSES = [
    ["the", "a", "this", "that"],
    ["cat", "dog", "owl", "fox"],
    ["sees", "hears", "likes", "fears"],
]
COUNTS_BY_KEY = st.dictionaries(
    st.integers(0, 9) | st.integers(0, 2**60), st.integers(1, 2**50), min_size=1
)


def tokens(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), END]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choices(class_words, [8, 4, 2, 1])[0]
            for class_words in WORD_CLASSES * 6
        )
        for _ in range(150)
    ]
    # "yak" just meets the min_count threshold for clustering; "emu" is one occurrence short.
    texts += ["the yak sees"] * 20 + ["the emu sees"] * 19
    return [*texts, *EDGE_CASE_TEXTS[:-1], "rare Rare RARE rarer rarer É é"]


@pytest.fixture(scope="module")
def model(spark, training):
    return class_model.train(
        make_docs_df(spark, training), ClassModelSettings(3, min_count=20, rounds=8)
    )


def collect_word_classes(model):
    return {row.word: row.word_class for row in model.word_classes().collect()}


def extract_bigrams(text):
    return list(pairwise([END, *tokens(text)]))


def build_reference_model(training, word_to_class, rare):
    """Return a function that computes the class bigram probability P(word | previous)."""
    counts = Counter(word for text in training for word in tokens(text))
    class_bigrams = Counter(
        (word_to_class[first], word_to_class[second])
        for text in training
        for first, second in extract_bigrams(text)
    )
    class_mass = Counter({rare: 0.1})
    for word, count in counts.items():
        class_mass[word_to_class[word]] += count + 0.1

    def probability(previous, word):
        prev_class = word_to_class.get(previous, rare)
        word_class = word_to_class.get(word, rare)
        successor_counts = [
            count for (first, _), count in class_bigrams.items() if first == prev_class
        ]
        prior = class_mass[word_class] / class_mass.total()
        transition = (
            class_bigrams[prev_class, word_class] + len(successor_counts) * prior
        ) / (sum(successor_counts) + len(successor_counts))
        return transition * (counts[word] + 0.1) / class_mass[word_class]

    return probability


def test_move_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(0, 2, (9, 9)) * rng.integers(0, 30, (9, 9))
    classes = np.arange(9) % 4

    def count_transitions(assignment):
        return np.eye(4)[assignment].T @ bigrams @ np.eye(4)[assignment]

    self_loops = np.diag(bigrams.diagonal())
    contexts = (
        np.stack([bigrams - self_loops, bigrams.T - self_loops, self_loops], axis=1)
        @ np.eye(4, dtype=int)[classes]
    )
    for word, gains in enumerate(
        exchange_gains.compute_move_gains(count_transitions(classes), classes, contexts)
    ):
        assignments = [
            np.where(np.arange(9) == word, target, classes) for target in range(4)
        ]
        recomputed = np.array(
            [
                exchange_gains.log_likelihood(count_transitions(assignment))
                for assignment in assignments
            ]
        )
        assert gains - gains[0] == pytest.approx(recomputed - recomputed[0])


@given(st.lists(COUNTS_BY_KEY, min_size=1))
def test_sparse_counts_sum_correctly_after_pack_round_trip(parts):
    packed = [SparseCounts(*np.array(sorted(part.items())).T).pack() for part in parts]
    totals = SparseCounts.added_up(list(map(SparseCounts.unpack, packed)))
    assert list(zip(*totals)) == sorted(sum(map(Counter, parts), Counter()).items())


def test_exchange_clustering_recovers_classes_of_frequent_words(model):
    word_to_class = collect_word_classes(model)
    assert sorted(
        sorted({word_to_class[word] for word in class_words})
        for class_words in WORD_CLASSES
    ) == [[0], [1], [2]]
    assert (word_to_class["yak"], word_to_class["emu"], word_to_class[END]) == (
        word_to_class["cat"],
        4,
        3,
    )


def test_model_is_independent_of_shard_block_and_range_sizes(spark, model, training):
    docs = make_docs_df(spark, [*training, "the cat is not learned"])
    settings = ClassModelSettings(
        3, min_count=20, rounds=8, shard_bytes=900, block_words=4, range_blocks=3
    )
    sharded_model = class_model.train(
        docs, settings, learn_from=F.col("doc_id") < len(training)
    )
    assert collect_word_classes(sharded_model) == collect_word_classes(model)
    assert collect_by_doc_id(
        class_model.score_training_corpus(sharded_model)
    ) == collect_by_doc_id(class_model.score(docs, model))


def test_ties_resolve_to_lowest_class_id(spark):
    model = class_model.train(
        make_docs_df(spark, ["a b", "a b"]),
        ClassModelSettings(5, min_count=1, rounds=1),
    )
    assert collect_word_classes(model) == {"a": 0, "b": 1, END: 5}


def test_scores_match_reference_model(spark, model, training):
    counts = Counter(word for text in training for word in tokens(text))
    probability = build_reference_model(training, collect_word_classes(model), rare=4)
    assert sum(probability("cat", word) for word in [*counts, "new"]) == pytest.approx(
        1
    )
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))

    texts = [
        *EDGE_CASE_TEXTS,
        *training[:5],
        "The cat sees a rarer unseen É",
        "that yak fears this emu",
        "fox fox",
    ]
    actual = collect_by_doc_id(
        class_model.score(
            with_extra_columns(
                make_docs_df(spark, texts), "shard", "score", "word", "n"
            ),
            model,
        )
    )
    for doc_id, text in enumerate(texts):
        doc_tokens = tokens(text)
        base_score = sum(
            math.log10(
                (counts[word] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for word in doc_tokens
        )
        score = sum(math.log10(probability(*pair)) for pair in extract_bigrams(text))
        expected = (
            len(doc_tokens),
            sum(word in counts for word in doc_tokens),
            base_score,
            score,
            10 ** (-score / len(doc_tokens)),
        )
        assert actual[doc_id][1:] == pytest.approx(expected)


def test_handles_empty_input_and_duplicate_rows(spark, model):
    assert class_model.score(make_docs_df(spark, []), model).collect() == []
    docs = make_docs_df(spark, ["a b", "a b", None], [1, 1, None])
    scored = class_model.score(
        docs, class_model.train(make_docs_df(spark, []))
    ).collect()
    assert Counter(row[:4] for row in scored) == {(1, 3, 0, 0): 2, (None, 1, 0, 0): 1}
    assert all(-math.inf < row.score < 0 for row in scored)


def test_class_model_outperforms_unigrams_on_held_out_documents(spark, tables):
    held_out = queries.language_model_scores(spark, tables).where("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
