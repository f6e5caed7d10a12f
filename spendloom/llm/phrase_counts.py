"""Exact per-language counts of all frequent phrases (n-grams) in a corpus.

N-grams are counted one length at a time with Apriori pruning. An n-gram is at most as frequent as its (n-1)-gram
prefix and suffix, so a Bloom filter of the frequent (n-1)-grams drops most infrequent candidates before the shuffle.
The filter is bounded in size and has no false negatives; as it fills up, more rare n-grams are counted needlessly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm import arrays
from spendloom.llm.columns import bounded_record_batches, map_batches, sanitize_text
from spendloom.session import materialize

UNKNOWN_LANGUAGE = "und"
MAX_BLOOM_WORDS = 1 << 22

# Segment delimiters. A phrase never spans one of these characters.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = arrays.byte_lookup_table(_BREAKS)
_IS_WORD_BYTE = ~arrays.byte_lookup_table(_BREAKS + b" \t")

_COUNT_BATCH_BYTES = 4 << 20
_COUNTS_SCHEMA = "lang string, phrase string, n long"
_PHRASES_PER_BLOOM_WORD = 4


@dataclass(frozen=True)
class _EncodedWords:
    """A batch's words in text order, dictionary-encoded as indices into ``spellings`` and ``languages``."""

    spellings: pa.Array
    languages: pa.Array
    spelling: np.ndarray
    language: np.ndarray
    opens_piece: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _EncodedWords:
        data, offsets = arrays.buffers(pc.ascii_lower(batch["text"]))
        words, starts = arrays.split_runs(data, offsets, _IS_WORD_BYTE)
        word_offsets = np.searchsorted(starts, offsets)
        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[word_offsets] = is_boundary[
            np.searchsorted(starts, np.flatnonzero(_IS_BREAK[data]))
        ] = True
        (vocabulary, word_ids), (languages, lang_ids) = arrays.distinct(
            words
        ), arrays.distinct(batch["lang"])
        return cls(
            vocabulary,
            languages,
            word_ids,
            np.repeat(lang_ids, np.diff(word_offsets)),
            is_boundary[:-1],
        )

    def phrase_starts(self, length: int) -> np.ndarray:
        """Return the start indices of all phrases of ``length`` words that fit within one segment."""
        segment_ids = np.cumsum(self.opens_piece)
        end_segment_ids = segment_ids[length - 1 :]
        return np.flatnonzero(segment_ids[: len(end_segment_ids)] == end_segment_ids)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        word_hashes = arrays.hash_strings(self.spellings)
        hashes = arrays.hash_strings(self.languages)[self.language[starts]]
        for position in range(length):
            hashes = (
                hashes * arrays.GOLDEN_RATIO_64
                + word_hashes[self.spelling[starts + position]]
            )
        return arrays.hash_integers(hashes)

    def counts(self, starts: np.ndarray, length: int) -> dict:
        """Count the occurrences of each distinct phrase of ``length`` words at ``starts``, per language."""
        word_columns = {
            f"word_{position}": self.spelling[starts + position]
            for position in range(length)
        }
        ngrams = pa.table({"lang": self.language[starts], **word_columns})
        ngram_counts = ngrams.group_by(
            ngrams.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        lang_ids, *word_ids, n = (
            ngram_counts[name].to_numpy()
            for name in [*ngrams.column_names, "count_all"]
        )
        words = [self.spellings.take(ids) for ids in word_ids] or [
            pa.array([""] * len(n), self.spellings.type)
        ]
        phrases = pc.binary_join_element_wise(
            *words, pa.scalar(" ", self.spellings.type)
        )
        return {"lang": self.languages.take(lang_ids), "phrase": phrases, "n": n}


def _bloom_positions(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's 64-bit word index in the Bloom filter and the mask of its three bits in that word."""
    masks = reduce(
        np.bitwise_or, (np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12))
    )
    return ((hashes >> 18) % size).view(np.int64), masks.view(np.int64)


def _build_bloom_filter(
    phrases: DataFrame, length: int, max_bloom_words: int
) -> np.ndarray:
    size = min(phrases.count() // _PHRASES_PER_BLOOM_WORD + 1, max_bloom_words)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for words in map(_EncodedWords.of, bounded_record_batches(batches)):
            indices, masks = _bloom_positions(
                words.hashes(words.phrase_starts(length), length), size
            )
            yield {"word": indices, "bits": masks}

    masks_df = map_batches(
        phrases.select("lang", F.col("phrase").alias("text")),
        compute_masks,
        "word long, bits long",
    )
    merged = masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bloom_filter


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for words in map(
            _EncodedWords.of, bounded_record_batches(batches, _COUNT_BATCH_BYTES)
        ):
            yield from (
                words.counts(words.phrase_starts(1), length) for length in (0, 1)
            )

    return map_batches(texts, count_batches, _COUNTS_SCHEMA)


def _count_ngrams(texts: DataFrame, length: int, bloom_filter: np.ndarray) -> DataFrame:
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for words in map(
            _EncodedWords.of, bounded_record_batches(batches, _COUNT_BATCH_BYTES)
        ):
            starts = words.phrase_starts(length)
            for shift in (0, 1):
                indices, masks = _bloom_positions(
                    words.hashes(starts + shift, length - 1), len(bloom_broadcast.value)
                )
                starts = starts[bloom_broadcast.value[indices] & masks == masks]
            yield words.counts(starts, length)

    return map_batches(texts, count_batches, _COUNTS_SCHEMA)


def frequent_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    max_bloom_words: int = MAX_BLOOM_WORDS,
) -> DataFrame:
    """Return every phrase of up to ``max_words`` words that occurs at least ``min_count`` times in a language.

    The output columns are ``lang``, ``phrase``, the count ``n`` and ``length``. Words are split on spaces and tabs and
    ASCII-lowercased, and a phrase ends at any of ``.,;:!?`` or a line break. Overlapping occurrences are all counted.
    The empty phrase holds its language's total word count. Every subphrase of a returned phrase is also returned.
    """
    language = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(language.alias("lang"), sanitize_text().alias("text"))
    levels = []
    for length in range(1, max_words + 1):
        if levels:
            counts = _count_ngrams(
                texts,
                length,
                _build_bloom_filter(levels[-1], length - 1, max_bloom_words),
            )
        else:
            counts = _count_words(texts)
        totals = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        levels.append(materialize(totals.where(F.col("n") >= min_count)))
    return reduce(lambda acc, df: acc.union(df), levels).withColumn(
        "length", F.regexp_count("phrase", F.lit("[^ ]+"))
    )
