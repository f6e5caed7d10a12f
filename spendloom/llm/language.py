"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.errors import SettingsError
from spendloom.llm import arrays
from spendloom.llm.columns import (
    batch_column,
    bounded_batches,
    sum_partition_counts,
    sanitize_text,
    with_fields,
)

UNDETERMINED = "und"

# Maximum number of cells (buckets times languages) in the broadcast matrix: 128 MB.
MAX_CELLS = 1 << 25

_SPACE = ord(" ")
_BATCH_BYTES = 1 << 18
_SPAN = 1 << 16


@cache
def _is_letter() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@dataclass(frozen=True)
class NGrams:
    """Lowercase character n-grams of lengths 1 to ``longest``, hashed into ``2 ** bits`` buckets.

    Each run of ASCII digits, punctuation and whitespace is collapsed to one space, so that markup carries no weight.
    """

    longest: int = 3
    bits: int = 17

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram, in chunks of bounded size regardless of text length."""
        code_points, offsets = arrays.code_points(pc.utf8_lower(texts))
        is_separator = (code_points < 128) & ~_is_letter()[code_points]
        prev_is_word_char = np.concatenate([[False], ~is_separator])
        prev_is_word_char[offsets] = False
        keep_mask = ~is_separator | prev_is_word_char[:-1]
        code_points = np.where(is_separator, _SPACE, code_points)[keep_mask]
        text_idx = arrays.owners(offsets)[keep_mask]
        for start in range(0, len(code_points), _SPAN):
            span = slice(start, start + _SPAN + self.longest - 1)
            yield self._starting_in_span(code_points[span], text_idx[span])

    def _starting_in_span(
        self, code_points: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        ngram_text_idx = []
        buckets = []
        for end_offset in range(self.longest):
            hashes = (hashes[:-1] + code_points[end_offset:]) * arrays.GOLDEN_RATIO_64
            in_same_text = text_idx[: len(hashes)] == text_idx[end_offset:]
            in_same_text[_SPAN:] = False
            ngram_text_idx.append(text_idx[end_offset:][in_same_text])
            buckets.append((hashes[in_same_text] >> 64 - self.bits).view(np.int64))
        return np.concatenate(ngram_text_idx), np.concatenate(buckets)


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with n-gram ``log_probability[language, bucket]`` and a ``log_prior`` per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray
    ngrams: NGrams

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        lang_idx = np.full(len(texts), len(self.languages))
        posterior = np.zeros(len(texts))
        if self.languages:
            code_points, offsets = arrays.code_points(texts)
            has_letter = arrays.group_sums(_is_letter()[code_points], offsets) > 0
            log_joint = (self._log_likelihoods(texts) + self.log_prior)[has_letter]
            lang_idx[has_letter] = log_joint.argmax(axis=1)
            posterior[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return arrays.struct(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_idx),
            score=posterior,
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Multiply the batch's sparse count matrix by the log-probabilities."""
        bits = self.ngrams.bits
        totals = np.zeros((len(self.languages), len(texts)))
        for text_idx, bucket in self.ngrams(texts):
            cells, counts = np.unique(text_idx << bits | bucket, return_counts=True)
            text_idx, bucket = cells >> bits, cells & (1 << bits) - 1
            totals += [
                np.bincount(text_idx, counts * row[bucket], len(texts))
                for row in self.log_probability
            ]
        return totals.T


def train(
    labelled_docs: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the n-gram counts of all texts with a non-null ``lang``. Duplicate rows are each counted.

    Counts are aggregated within each task, so language skew affects neither the shuffle nor the result size.
    """
    labelled_docs = labelled_docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    num_buckets = 1 << ngrams.bits
    doc_counts = dict(
        labelled_docs.groupBy("lang")
        .count()
        .orderBy("lang")
        .take(MAX_CELLS // num_buckets + 1)
    )
    if len(doc_counts) * num_buckets > MAX_CELLS:
        raise SettingsError(
            f"{ngrams.bits} hash bits allow for at most {MAX_CELLS // num_buckets} languages"
        )
    languages = list(doc_counts)
    shape = (len(doc_counts), num_buckets)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for texts in bounded_batches(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    _BATCH_BYTES,
                ):
                    for _, buckets in ngrams(texts):
                        counts[languages.index(language)] += np.bincount(
                            buckets, minlength=num_buckets
                        )
        return counts

    counts = sum_partition_counts(labelled_docs, count_ngrams, shape)
    sizes = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages,
        np.log(sizes / sizes.sum()),
        _log_probabilities(counts, smoothing),
        ngrams,
    )


def _log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Convert n-gram counts to smoothed log-probabilities.

    Buckets unseen in every language get 0, since smoothing them would favor the language with the least text.
    """
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    result = np.zeros(counts.shape, np.float32)
    result[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return result


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return batch_column(
        lambda texts: broadcast_model.value.predict(texts),
        sanitize_text(),
        schema,
        _BATCH_BYTES,
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on each document's full text.

    Null texts and texts without letters get ``und`` and 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows get the same prediction, and empty input returns no rows.
    Texts are never truncated, so each must fit in one task.
    """
    return with_fields(docs, _prediction(docs, model), ["lang_pred", "score"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all trained languages except ``und``. Rows are returned unchanged.
    """
    allowed = (
        [language for language in model.languages if language != UNDETERMINED]
        if languages is None
        else languages
    )
    prediction = _prediction(docs, model)
    return docs.where(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )
