"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

Instead of applying merges, the encoder uses an Aho-Corasick automaton to find the longest token at each position.
A token is accepted only if it is compatible with the previous one; otherwise the encoder tries the next shorter
token or backtracks. The output is identical to standard BPE. No position is entered twice, so encoding runs in
linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import arrays
from spendloom.llm.byte_vocabulary import ByteVocabulary
from spendloom.llm.columns import (
    WorkerCachedBase,
    batch_column,
    sanitize_text,
    with_fields,
)
from spendloom.llm.splitter import PreTokenizer
from spendloom.llm.tokenization import TOKEN_ID_DTYPE, EncodingCache, unpacked

_PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """Encodes a single pre-tokenized piece of text into token ids."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._length = [len(token_bytes) for token_bytes in vocabulary.spelling]
        # A full pair-compatibility table would have billions of entries, so compute them lazily and cache them.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.compatible)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter: dict[int, int | None] = {}
        bytes_to_id = {
            vocabulary.spelling[token]: token for token in vocabulary.reachable
        }
        for token_bytes, token in bytes_to_id.items():
            self._automaton.add_word(token_bytes.decode("latin-1"), token)
            prefixes = (
                token_bytes[:length] for length in range(len(token_bytes) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (bytes_to_id[prefix] for prefix in prefixes if prefix in bytes_to_id),
                None,
            )
        self._automaton.make_automaton()

    def __call__(self, piece: bytes) -> list[int]:
        token_lengths = self._length
        next_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = [None] * (len(piece) + 1)
        # Matches are ordered by end position, so the last match for a given start position is the longest.
        for last_idx, token in self._automaton.iter(piece.decode("latin-1")):
            longest_match[last_idx + 1 - token_lengths[token]] = token
        tokens, dead_ends = [], set()
        position, token = 0, longest_match[0]
        while position < len(piece):
            if token is None:
                dead_ends.add(position)
                token = tokens.pop()
                position -= token_lengths[token]
            end = position + token_lengths[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = next_prefix[token]
        return tokens


class BytePairCodec(WorkerCachedBase):
    """Batch encoder and decoder that matches the ``tokenizers`` library for the tokenizer file at ``path``.

    Special tokens are recognized in the input but never added automatically. Executors do not need the file.
    """

    def __init__(self, path: str) -> None:
        self._vocabulary = ByteVocabulary(path)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        segments, _, is_special = self._vocabulary.cut_at_specials(texts)
        is_piece_start, (_, segment_offsets) = self._splitter.piece_starts(
            segments
        ), arrays.buffers(segments)
        for segment_idx in np.flatnonzero(is_special):
            is_piece_start[
                segment_offsets[segment_idx] + 1 : segment_offsets[segment_idx + 1]
            ] = False
        return arrays.to_binary_array(*self._memo.encode_cut(texts, is_piece_start))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        (ids, offsets), (table, table_offsets) = (
            unpacked(packed_ids),
            self._offset_table,
        )
        ids = np.minimum(ids, len(table_offsets) - 2)
        starts = table_offsets[ids]
        lengths = np.diff(table_offsets)[ids]
        output_offsets = arrays.lengths_to_offsets(lengths)
        data = table[
            np.repeat(starts - output_offsets[:-1], lengths)
            + np.arange(output_offsets[-1])
        ]
        byte_strings = arrays.to_binary_array(data, output_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.large_string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return arrays.struct(ids=ids, decoded=self.decode(ids))

    @cached_property
    def _offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated bytes of all tokens and their offsets. Unknown ids map to a trailing empty entry."""
        return arrays.buffers(pa.array([*self._vocabulary.spelling, b""]))

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer()

    @cached_property
    def _memo(self) -> EncodingCache:
        encoder = BacktrackingEncoder(self._vocabulary)
        special_ids = self._vocabulary.specials

        def encode_piece(piece: bytes) -> bytes:
            return np.array(
                special_ids[piece] if piece in special_ids else encoder(piece),
                TOKEN_ID_DTYPE,
            ).tobytes()

        return EncodingCache(
            lambda pieces: pa.array(
                [encode_piece(piece) for piece in pieces], pa.large_binary()
            )
        )


def _apply_codec(
    df: DataFrame,
    codec: BytePairCodec,
    method: Callable,
    column: Column,
    return_type: str,
) -> Column:
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return batch_column(
        lambda batch: method(broadcast_codec.value, batch), column, return_type
    )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of each text. Null or empty text yields no ids.

    Rows are encoded independently, including duplicates, and empty input yields empty output. Ties between merges
    are resolved leftmost first. Texts are never truncated, so each must fit in a single task.
    """
    return docs.withColumn(
        "ids",
        _apply_codec(docs, codec, BytePairCodec.encode, sanitize_text(), "binary"),
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed ``ids`` into ``decoded``. Null and unknown ids yield no text; invalid UTF-8 becomes U+FFFD."""
    ids = F.coalesce("ids", F.lit(b""))
    return df.withColumn(
        "decoded", _apply_codec(df, codec, BytePairCodec.decode, ids, "string")
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the results of `encode` and `decode` in a single Python UDF pass."""
    result = _apply_codec(
        docs,
        codec,
        BytePairCodec.round_trip,
        sanitize_text(),
        "ids binary, decoded string",
    )
    return with_fields(docs, result, ["ids", "decoded"])
