import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendloom.llm import gru, queries, toxicity, window_network
from spendloom.llm.window_network import TrainingConfig
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    with_extra_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grumblewit", "grumblesnout", "grumblefoot"]


def generate_text(rng, length, insults=0):
    tokens = words(rng, length) + rng.choices(INSULTS, k=insults)
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(5, 150), insults=2 * (n % 2)) for n in range(300)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    return toxicity.train(
        make_docs_df(spark, texts), labels_df, schedule=TrainingConfig(steps=80)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=param.shape)
        for name, param in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    upstream_gradient = rng.normal(size=4)
    gradients, d_inputs = gru.forward(weights, inputs, mask)[1](upstream_gradient)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.forward(weights, inputs, mask)[0] @ upstream_gradient)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("length", [1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_all_words(length):
    windows = window_network.WindowBatch(
        pa.array([" ".join(f"w{n}" for n in range(length))])
    )
    word_indices = [
        column[mask].tolist()
        for column, mask in zip(windows.words.T, windows.present.T)
    ]
    assert word_indices == [
        list(range(start, min(start + 32, length)))
        for start in range(0, max(length - 8, 1), 24)
    ]


def reference_window_score(network, inputs):
    """Score a single window one timestep at a time. Short windows are zero-padded; attention ignores the padding."""
    weights = {name: values.astype(float) for name, values in network.weights.items()}
    padded = [*inputs, *[0 * inputs[0]] * (32 - len(inputs))]

    def run_gru(direction, sequence):
        state = np.zeros(weights["recurrent"].shape[2])
        for embedding in sequence:
            input_proj = np.split(
                weights["input"][direction] @ embedding
                + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            yield (
                state := update * state
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )

    outputs = np.hstack(
        [list(run_gru(0, padded)), list(run_gru(1, padded[::-1]))[::-1]]
    )[: len(inputs)]
    pooled = np.average(outputs, axis=0, weights=np.exp(outputs @ weights["attention"]))
    return 1 / (1 + np.exp(-pooled @ weights["output"] - weights["offset"][0]))


def test_scores_match_max_reference_window_score(spark, network):
    rng = random.Random(2)
    texts = [
        generate_text(rng, length, insults)
        for length in (1, 31, 32, 57, 400)
        for insults in (0, 1)
    ] * 2
    scored = collect_by_doc_id(toxicity.score(make_docs_df(spark, texts), network))
    for doc_id, text in enumerate(texts):
        inputs = [
            network.embed(window_network.WindowBatch(pa.array([word])))[0]
            for word in text.split()
        ]
        windows = [
            inputs[start : start + 32]
            for start in range(0, max(len(inputs) - 8, 1), 24)
        ]
        expected = max(reference_window_score(network, window) for window in windows)
        assert scored[doc_id].score == pytest.approx(expected, rel=1e-3)


def test_detects_single_insult_or_unseen_variant_anywhere_in_long_text(spark, network):
    long_text = generate_text(random.Random(1), 50_000)
    texts = [
        long_text,
        f"grumblewit {long_text}",
        f"{long_text} Grumblefoot!",
        f"{long_text} grumblesnouts {long_text}",
    ]
    scored = collect_by_doc_id(toxicity.score(make_docs_df(spark, texts), network))
    assert [scored[n].score >= toxicity.THRESHOLD for n in range(4)] == [
        False,
        True,
        True,
        True,
    ]


def test_handles_edge_cases_and_empty_input(spark, network):
    scored_df = toxicity.score(
        with_extra_columns(make_docs_df(spark, EDGE_CASE_TEXTS), "score"), network
    )
    scores = [row.score for row in scored_df.collect()]
    assert scores[:4] == [0, 0, 0, 0] and all(0 <= score <= 1 for score in scores)
    docs_df = make_docs_df(
        spark, [None, "ka lo", "ka lo", "ka grumblewit"], [None, 1, 1, 2]
    )
    docs_df = with_extra_columns(docs_df, "score", "toxic")
    assert (
        toxicity.filter_toxic_documents(docs_df, network).collect()
        == docs_df.collect()[:3]
    )
    assert toxicity.score(make_docs_df(spark, []), network).collect() == []
    untrained_network = toxicity.train(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        toxicity.filter_toxic_documents(docs_df, untrained_network).collect()
        == docs_df.collect()
    )


def test_training_sample_is_bounded_and_handles_conflicting_and_null_labels(spark):
    docs_df = make_docs_df(
        spark,
        [
            "both",
            "unknown",
            "copy",
            "copy",
            "x" * 99,
            *(f"clean {n:03}" for n in range(50)),
        ],
    )
    label_rows = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 1),
        (3, 1),
        (4, 1),
        (None, 1),
        *((n, 0) for n in range(5, 55)),
    ]
    for texts_per_label, bytes_per_label, expected_clean_count in (
        (7, 90, 7),
        (7, 30, 3),
    ):
        sample_df = toxicity.sample_training_data(
            docs_df,
            spark.createDataFrame(label_rows, LABELS_SCHEMA),
            texts_per_label,
            bytes_per_label,
        )
        assert sorted(row.text[:5] for row in sample_df.collect()) == [
            "both",
            *["clean"] * expected_clean_count,
            "copy",
        ]


def test_held_out_accuracy(spark, tables):
    data_dir = tables.replace("sf0.01", "sf0.1")
    scored = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    labels = [
        row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if scored[row["doc_id"]].held_out
    ]
    positive_rates = [
        np.mean(
            [scored[row["doc_id"]].predicted for row in labels if row["toxic"] == n]
        )
        for n in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.85
