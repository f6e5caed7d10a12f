"""Tokenization with the ``tokenizers`` library, encoding once per distinct word instead of once per occurrence.

Token ids are passed as *packed* binary values: little-endian unsigned 32-bit integers unless stated otherwise.
Trainers read this format directly, and Spark moves it without per-id overhead. Use `unpack_token_ids` to get arrays.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendloom.errors import SettingsError
from spendloom.llm import arrays
from spendloom.llm.columns import WorkerCachedBase, batch_column

TOKEN_ID_DTYPE = np.dtype("<u4")

# A Unicode noncharacter that delimits words batched into a single tokenizer call.
_SEPARATOR = chr(0xFFFF)
_WORDS_PER_CALL = 64
# If encoding this text word by word changes the result, the tokenizer falls back to encoding whole texts.
_PROBE_TEXT = (
    "It's  a test: 12 345, x \n y.\n\nÉté ! (see example.com,too) at the  end "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR env variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(directory, name)


def unpacked(
    packed: pa.Array, dtype: np.dtype = TOKEN_ID_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch of packed token ids into a ragged ``(ids, offsets)`` array."""
    data, offsets = arrays.buffers(packed)
    return data.view(dtype), offsets // dtype.itemsize


def unpack_token_ids(packed: Column | str) -> Column:
    """Convert packed token ids to ``array<int>``. Null becomes an empty array."""

    def to_list_array(batch: pa.Array) -> pa.Array:
        ids, offsets = unpacked(batch)
        return pa.LargeListArray.from_arrays(offsets, ids)

    return batch_column(to_list_array, F.coalesce(packed, F.lit(b"")), "array<int>")


class EncodingCache:
    """Caches the packed token ids that ``encode`` returns for each piece of text, up to ``max_bytes``.

    Each piece hashes to a slot; on a collision, the existing entry is kept. Entry 0 is the empty piece.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], pa.Array], max_bytes: int = 64 << 20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = self._ids = pa.array([b""], pa.large_binary())
        self._entry = np.zeros(1 << 23, np.int32)

    def encode_cut(
        self, texts: pa.Array, is_piece_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``texts`` before each byte flagged in ``is_piece_start`` and return the token ids as a ragged array."""
        data, offsets = arrays.buffers(texts)
        is_boundary = np.append(is_piece_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        unique_pieces, piece_indices = arrays.distinct(
            arrays.to_binary_array(data, boundaries)
        )
        ids, id_offsets = unpacked(self._look_up(unique_pieces).take(piece_indices))
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        slots = arrays.hash_strings(pieces).view(np.int64) & len(self._entry) - 1
        entries = self._entry[slots]
        is_free = entries == 0
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(entries), pieces))
        if len(misses):
            entries[misses] = len(self._pieces) + np.arange(len(misses))
            self._entry[slots[is_free]] = entries[is_free]
            self._pieces = pa.concat_arrays(
                [self._pieces, new_pieces := pieces.take(misses)]
            )
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode(new_pieces.to_numpy(zero_copy_only=False).tolist()),
                ]
            )
        packed_ids = self._ids.take(entries)
        while (
            self._pieces.nbytes + self._ids.nbytes > self._max_bytes
            and len(self._pieces) > 1
        ):
            # Frequent pieces tend to be cached early, so evict the newest entries.
            n_retained = 3 * len(self._pieces) // 4
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
            self._entry[self._entry >= n_retained] = 0
        return packed_ids


class HuggingFaceTokenizer(WorkerCachedBase):
    """A ``tokenizer.json`` without added special tokens, truncation or padding. Executors do not need the file."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.size = max(self._load().get_vocab().values()) + 1

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts as a ragged array of token ids, appending ``end_id`` to each text if given."""
        data, _ = arrays.buffers(texts)
        ids, offsets = self._memo.encode_cut(
            texts, find_word_boundaries(data) & self._keeps_words_apart
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _load(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _separating(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer

    @cached_property
    def _memo(self) -> EncodingCache:
        return EncodingCache(self._encode_words)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        added_tokens = [
            token.content
            for token in self._separating.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [" ".join([*added_tokens, _PROBE_TEXT]).replace(_SEPARATOR, "")]
        )
        per_word_ids, _ = self._memo.encode_cut(
            probe, find_word_boundaries(arrays.buffers(probe)[0])
        )
        return np.array_equal(per_word_ids, _encode(self._separating, probe[0].as_py()))

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode words in batches, joined by a special token, to amortize the tokenizer's per-call overhead."""
        separator = _SEPARATOR.encode()
        if separator in b"".join(words):
            return pa.array(
                [_encode(self._plain, word.decode()).tobytes() for word in words],
                pa.large_binary(),
            )
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                _encode(self._separating, separator.join([*batch, b""]).decode())
                for batch in batches
            ]
        )
        is_separator = ids == self._separating.token_to_id(_SEPARATOR)
        return arrays.to_binary_array(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag spaces that definitely start a whitespace run, and periods and commas that follow an ASCII letter.

    ``data`` is UTF-8, where non-ASCII whitespace is two bytes with lead byte 0xC2, or three with 0xE1 to 0xE3.
    """
    padded = np.pad(data, (3, 0))
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    starts_whitespace = (
        (data == 0x20)
        & (prev1 > 0x20)
        & (prev2 != 0xC2)
        & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    return starts_whitespace | after_letter & ((data == ord(".")) | (data == ord(",")))
