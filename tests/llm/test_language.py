import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendloom.errors import SettingsError
from spendloom.llm import language, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    with_extra_columns,
    words,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ten ru",
    "bb": "sch ein ung ber zu",
    "cc": "жи во да ст ор",
}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(lang, count, seed=0):
    return " ".join(words(random.Random(seed), count, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 60, seed), lang) for lang in SYLLABLES for seed in range(5)
    ]
    return language.train(
        spark.createDataFrame(
            [*rows, (None, "aa"), (generate_text("aa", 900), None)], LABELLED_SCHEMA
        )
    )


def test_posterior_matches_naive_bayes_over_unhashed_ngrams(spark):
    def count_ngrams(text):
        text = re.sub("[^a-z]+", " ", text.lower()).lstrip()
        return Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )

    rows = [("abab, Aab", "x"), ("ab", "x"), (" ba  bb!", "y")]
    counts = {
        lang: sum(
            (count_ngrams(text) for text, label in rows if label == lang), Counter()
        )
        for lang in "xy"
    }
    vocabulary = set(counts["x"] | counts["y"])
    joint = {
        lang: prior
        * math.prod(
            (
                (counts[lang][ngram] + 0.1)
                / (counts[lang].total() + 0.1 * len(vocabulary))
            )
            ** count
            for ngram, count in count_ngrams("b az").items()
            if ngram in vocabulary
        )
        for lang, prior in (("x", 2 / 3), ("y", 1 / 3))
    }
    prediction = language.identify(
        make_docs_df(spark, ["b az"]),
        language.train(spark.createDataFrame(rows, LABELLED_SCHEMA)),
    ).first()
    assert prediction.lang_pred == max(joint, key=joint.get)
    assert prediction.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), rel=1e-5
    )


def test_every_ngram_of_a_long_text_is_counted_once():
    text_indices = [
        indices
        for indices, _ in language.NGrams()(pa.array(["ab" * 100_000, "", "abc"]))
    ]
    assert np.bincount(np.concatenate(text_indices)).tolist() == [599_997, 0, 6]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_doc_id(
        language.identify(
            with_extra_columns(
                make_docs_df(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
            ),
            model,
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        if any(character.isalpha() for character in text or ""):
            assert (
                predictions[doc_id].lang_pred in SYLLABLES
                and 1 / 3 <= predictions[doc_id].score <= 1
            )
        else:
            assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
                "und",
                0,
            )


def test_prediction_uses_full_text(spark, model):
    docs = make_docs_df(
        spark, [generate_text("aa", 60_000) + generate_text("cc", 200_000)]
    )
    assert language.identify(docs, model).first().lang_pred == "cc"


def test_filter_returns_matching_rows_unchanged(spark, model):
    texts = [
        generate_text("aa", 9),
        generate_text("bb", 9),
        generate_text("bb", 9),
        None,
        "42",
    ]
    docs = with_extra_columns(make_docs_df(spark, texts, [None, 2, 2, 3, 4]), "score")
    assert language.filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert (
        language.filter_by_language(docs, model, ["bb"]).collect()
        == docs.collect()[1:3]
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language.train(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        language.identify(make_docs_df(spark, ["hello"]), empty_model).first().lang_pred
        == "und"
    )
    assert language.identify(make_docs_df(spark, []), model).collect() == []


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(SettingsError, match="at most 2 languages"):
        language.train(
            spark.createDataFrame([("a", lang) for lang in "xyz"], LABELLED_SCHEMA),
            language.NGrams(bits=24),
        )


def test_held_out_accuracy(spark, tables, sample_documents):
    held_out = [
        row
        for row in queries.language_predictions(spark, tables).collect()
        if row.held_out
    ]
    assert (
        sum(row.lang_pred == sample_documents[row.doc_id]["lang"] for row in held_out)
        >= 0.99 * len(held_out)
        > 0
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = language.train(
        spark.createDataFrame(
            [("same text", lang) for lang in ("zz", "aa")], LABELLED_SCHEMA
        )
    )
    assert language.identify(make_docs_df(spark, ["same"]), tied_model).first()[2:] == (
        "aa",
        0.5,
    )
