"""Tokenize a corpus once into shards, each with its own word dictionary.

The vocabulary is unbounded, so it cannot be broadcast. It is joined to the shard dictionaries instead, which costs one
lookup per distinct word and shard. The results are then cogrouped with each shard's texts in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import arrays
from spendloom.llm.columns import (
    map_batches,
    map_cogroups,
    enumerate_shards,
    sanitize_text,
)
from spendloom.llm.tokenization import TOKEN_ID_DTYPE, unpacked
from spendloom.session import materialize

# Words never contain whitespace, so they cannot collide with the end token.
END = "\n"
SHARD_BYTES = 16 << 20

_WORD_COLUMNS = ("entry", "word", "n")
_TEXT_COLUMNS = ("doc_id", "is_learned", "tokens")
_SHARD_ROW_SCHEMA = "shard long, entry int, word string, n long, doc_id long, is_learned boolean, tokens binary"


@dataclass(frozen=True)
class Shard:
    """A shard's ``texts``, their tokens as a ragged array of dictionary IDs, and any lookup matches (``found``)."""

    texts: pa.Table
    tokens: np.ndarray
    offsets: np.ndarray
    found: pa.Table

    def per_token(self, column: str, default: int) -> np.ndarray:
        values = np.full(
            max(self.tokens.max(), self.found["entry"].to_numpy().max(initial=0)) + 1,
            default,
        )
        values[self.found["entry"].to_numpy()] = (
            self.found[column].fill_null(default).to_numpy()
        )
        return values[self.tokens]


@dataclass(frozen=True)
class WordCorpus:
    """A tokenized corpus. ``words`` holds each shard's dictionary, with word counts ``n`` over the training texts."""

    words: DataFrame
    texts: DataFrame

    def map_shards(
        self, word_lookup: DataFrame, shard_fn: Callable[[Shard], dict], schema: str
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard, with the ``word_lookup`` rows that match its dictionary on ``word``."""

        def process_shard(texts: pa.Table, matches: pa.Table) -> dict:
            return shard_fn(
                Shard(texts, *unpacked(texts["tokens"].combine_chunks()), matches)
            )

        # Materialize the join so that its shuffle files can be freed before the shuffle by shard needs the space.
        matches = materialize(
            self.words.drop("n").join(word_lookup, "word").drop("word"),
            compression="zstd",
        )
        return map_cogroups(self.texts, matches, "shard", process_shard, schema)


def _iter_shard_rows(shard_id: int, shard: pa.RecordBatch) -> Iterator[dict]:
    words, offsets = arrays.split_words(pc.ascii_lower(shard["text"]))
    unique_words, entry_ids = arrays.distinct(words)
    dictionary = pa.concat_arrays([unique_words, pa.array([END], unique_words.type)])
    tokens = np.insert(entry_ids, offsets[1:], len(unique_words))
    offsets = offsets + np.arange(len(offsets))
    is_training = np.repeat(
        shard["is_learned"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    counts = np.bincount(tokens[is_training], minlength=len(dictionary))
    word_arrays = np.arange(len(dictionary), dtype=np.int32), dictionary, counts
    text_arrays = (
        shard["doc_id"],
        shard["is_learned"],
        arrays.to_binary_array(tokens.astype(TOKEN_ID_DTYPE), offsets),
    )
    for names, columns in ((_WORD_COLUMNS, word_arrays), (_TEXT_COLUMNS, text_arrays)):
        null_columns = dict.fromkeys(
            _WORD_COLUMNS + _TEXT_COLUMNS, pa.nulls(len(columns[0]))
        )
        yield {"shard": np.full(len(columns[0]), shard_id)} | null_columns | dict(
            zip(names, columns)
        )


def tokenize_corpus(
    docs: DataFrame,
    training_filter: Column | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> WordCorpus:
    """Tokenize each full text: lowercase ASCII letters, split on ASCII whitespace and append an end token.

    Rows matching ``training_filter`` are marked as training data; by default, all rows are. No shuffle is needed.
    """
    is_training = (
        F.lit(True) if training_filter is None else training_filter.eqNullSafe(True)
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_training.alias("is_learned"),
        sanitize_text().alias("text"),
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            rows
            for shard in enumerate_shards(batches, shard_bytes)
            for rows in _iter_shard_rows(*shard)
        )

    rows = materialize(
        map_batches(texts, tokenize_partition, _SHARD_ROW_SCHEMA), compression="zstd"
    )
    words = rows.where(F.col("entry").isNotNull())
    texts = rows.where(F.col("is_learned").isNotNull())
    return WordCorpus(
        words.select("shard", *_WORD_COLUMNS), texts.select("shard", *_TEXT_COLUMNS)
    )
