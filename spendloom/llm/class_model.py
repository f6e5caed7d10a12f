"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Texts are tokenized by `spendloom.llm.word_corpus`. Every sufficiently frequent word takes part in every round of
exchange clustering. Rare words have too little context to cluster and share one class. Every word in the corpus
keeps its exact count and emission probability. The vocabulary is therefore unbounded, so it stays in a DataFrame.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import arrays
from spendloom.llm.word_classes import (
    Clustering,
    VocabularyLayout,
    run_exchange_clustering,
)
from spendloom.llm.word_corpus import (
    END,
    SHARD_BYTES,
    Shard,
    WordCorpus,
    tokenize_corpus,
)
from spendloom.operators.ranking import with_rank
from spendloom.session import materialize, materialize_with_metrics

# Ranks of the two reserved tokens, each in its own class: the end token and the placeholder for rare words.
_RESERVED_IDS = _END, _RARE = range(2)
_ENCODED_TEXTS_SCHEMA = "doc_id long, is_learned boolean, n_tokens long, n_known long, log_counts double, numbers binary"


@dataclass(frozen=True)
class ClassModelSettings:
    """Words seen at least ``min_count`` times are clustered into ``classes`` classes over ``rounds`` exchange rounds.

    The last three settings only limit memory use and do not affect results. A task tokenizes ``shard_bytes`` of text
    and reassigns ``block_words`` words at a time. Class assignments are broadcast for ``range_blocks`` blocks at a
    time, at two bytes per word.
    """

    classes: int = 48
    min_count: int = 10
    rounds: int = 5
    smoothing: float = 0.1
    shard_bytes: int = SHARD_BYTES
    block_words: int = 4096
    range_blocks: int = 8192


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` holds the count ``n`` of each ``word``, with ``distinct`` words and ``tokens`` occurrences in total.
    Frequent words also have an id, ``number``, in the ``clustering``. ``class_mass`` is the total smoothed word count
    of each class; rare and unseen words belong to the last class. ``texts`` holds the encoded documents passed to
    `train`.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    clustering: Clustering
    class_mass: np.ndarray
    smoothing: float
    texts: DataFrame

    def word_classes(self) -> DataFrame:
        """Return each ``word`` with its count ``n`` and its ``word_class``."""
        return _with_classes(self.vocabulary, self.clustering)


def _with_classes(vocabulary: DataFrame, clustering: Clustering) -> DataFrame:
    rare_df = vocabulary.where(F.col("number").isNull()).withColumn(
        "word_class", F.lit(clustering.layout.classes - 1)
    )
    return (
        vocabulary.join(clustering.by_number(), "number")
        .unionByName(rare_df)
        .drop("number")
    )


def _encode_texts(
    corpus: WordCorpus,
    vocabulary: DataFrame,
    layout: VocabularyLayout,
    smoothing: float,
) -> DataFrame:
    """Encode each text as word ids, along with the count statistics needed to score it."""

    def encode_shard(shard: Shard) -> dict:
        counts = shard.per_token("n", 0)
        word_ids = shard.per_token("number", layout.number(_RARE))
        return {
            "doc_id": shard.texts["doc_id"],
            "is_learned": shard.texts["is_learned"],
            "n_tokens": np.diff(shard.offsets),
            "n_known": arrays.group_sums(counts > 0, shard.offsets),
            "log_counts": np.add.reduceat(
                np.log10(counts + smoothing), shard.offsets[:-1]
            ),
            "numbers": arrays.to_binary_array(
                word_ids.astype(layout.number_type), shard.offsets
            ),
        }

    return corpus.map_shards(vocabulary, encode_shard, _ENCODED_TEXTS_SCHEMA)


def train(
    docs: DataFrame,
    settings: ClassModelSettings = ClassModelSettings(),
    learn_from: Column | None = None,
) -> ClassModel:
    """Train a model by counting tokens and bigrams and clustering the words.

    Training uses the full text of all documents, or of those where ``learn_from`` is true. Duplicate rows are counted
    each time. Frequency ties are broken lexicographically, so the model does not depend on the input partitioning.
    """
    corpus = tokenize_corpus(docs, learn_from, settings.shard_bytes)
    n = F.col("n")
    is_end = F.col("word") == END
    is_common = ~is_end & (n >= settings.min_count)
    aggs = (
        F.count("*").alias("distinct"),
        F.sum(n).alias("tokens"),
        F.count_if(is_common).alias("common"),
    )
    counts, stats = materialize_with_metrics(
        corpus.words.where(n > 0).groupBy("word").agg(F.sum(n).alias("n")), *aggs
    )

    limits = settings.block_words, settings.range_blocks
    layout = VocabularyLayout(
        stats["common"] + len(_RESERVED_IDS),
        len(_RESERVED_IDS),
        settings.classes,
        *limits,
    )
    ranked_df = with_rank(
        counts.where(is_common | is_end),
        [],
        [is_end.desc(), n.desc(), F.asc("word")],
        "rank",
    )
    word_id = layout.number(F.when(is_end, _END).otherwise(F.col("rank"))).alias(
        "number"
    )
    rare_df = counts.where(~is_common & ~is_end)
    vocabulary = materialize(ranked_df.select("word", n, word_id)).unionByName(
        rare_df, allowMissingColumns=True
    )

    texts = materialize(
        _encode_texts(corpus, vocabulary, layout, settings.smoothing),
        compression="zstd",
    )
    clustering = run_exchange_clustering(
        texts.where("is_learned"), layout, settings.rounds
    )
    # Smoothing applies to every word, the end token, and one extra rare word that represents all unseen words.
    class_sizes = np.append(np.zeros(settings.classes), np.ones(len(_RESERVED_IDS)))
    class_sizes_df = (
        _with_classes(vocabulary.where(~is_end), clustering)
        .groupBy("word_class")
        .count()
    )
    for word_class, num_words in class_sizes_df.collect():
        class_sizes[word_class] += num_words
    mass = clustering.transitions.sum(axis=0) + settings.smoothing * class_sizes
    return ClassModel(
        vocabulary,
        stats["tokens"] or 0,
        stats["distinct"],
        clustering,
        mass,
        settings.smoothing,
        texts,
    )


def _log_transitions(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return log10 transition probabilities with Witten-Bell smoothing.

    The more distinct successors a class has, the more weight the class priors get.
    """
    num_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    probability = (counts + num_successors * class_priors) / (
        counts.sum(axis=1, keepdims=True) + num_successors
    )
    return np.log10(
        probability, out=np.full_like(probability, -np.inf), where=probability > 0
    )


def _score_texts(texts: DataFrame, model: ClassModel) -> DataFrame:
    mass = model.class_mass
    log_transition = _log_transitions(model.clustering.transitions, mass / mass.sum())

    def compute_class_terms(classes: np.ndarray) -> np.ndarray:
        # Every text ends with the end token, so that token also precedes the first word of the next text.
        return log_transition[np.roll(classes, 1), classes] - np.log10(mass[classes])

    log_total_mass = math.log10(model.tokens + model.smoothing * (model.distinct + 1))
    log_prob = F.col("log_counts") + F.col("class_terms")
    return model.clustering.sum_over_classes(
        texts, compute_class_terms, "class_terms"
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_total_mass).alias("base_score"),
        log_prob.alias("score"),
        F.pow(10.0, -log_prob / F.col("n_tokens")).alias("perplexity"),
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under a
    smoothed unigram baseline. A null or empty text is scored as just the end token. Both scores are finite for any
    text that fits in one task, even if the model was trained on empty input. Duplicate rows are scored separately,
    and empty input returns no rows.
    """
    return _score_texts(
        _encode_texts(
            tokenize_corpus(docs),
            model.vocabulary,
            model.clustering.layout,
            model.smoothing,
        ),
        model,
    )


def score_training_corpus(model: ClassModel) -> DataFrame:
    """Return the `score` of every document passed to `train`, including held-out ones, without re-encoding them."""
    return _score_texts(model.texts, model)
