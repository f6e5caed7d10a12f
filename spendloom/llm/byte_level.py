"""Byte-level BPE loaded from a token rank file and backed by the ``tokenizers`` library.

The library merges characters, so each byte is mapped to a printable character and the ranks are converted to
equivalent merge rules. Decoding maps token characters back to bytes. A token may contain only part of a UTF-8
character. In that case its span covers the whole character, and the decoded character is assigned to the token
that completes it.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from functools import cache, cached_property
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from spendloom.errors import SettingsError
from spendloom.llm import arrays
from spendloom.llm.columns import (
    WorkerCachedBase,
    batch_column,
    sanitize_text,
    with_fields,
)
from spendloom.llm.tokenization import (
    TOKEN_ID_DTYPE,
    EncodingCache,
    find_word_boundaries,
)

# The standard GPT-2 pre-tokenization pattern. Merges never cross the boundaries between pieces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BATCH_BYTES = 1 << 20
_WORDS_PER_CALL = 256
_LONG_WORD_THRESHOLD = 256


def _byte_table() -> np.ndarray:
    """Map each byte to a visible character: its Latin-1 code point if visible, else the next unused one from 256."""
    is_visible = np.array(
        [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    )
    return np.where(is_visible, np.arange(256), 255 + np.cumsum(~is_visible))


BYTE_TO_CHAR = _byte_table()
CHAR_TO_BYTE = np.zeros(BYTE_TO_CHAR.max() + 1, np.uint8)
CHAR_TO_BYTE[BYTE_TO_CHAR] = np.arange(256)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read and validate a rank file, which has one Base64-encoded token and its rank per line."""
    try:
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    except ValueError as error:
        raise SettingsError(f"{path} is not a file of token ranks") from error
    if len(set(ranks.values())) < len(ranks) or not all(
        bytes([byte]) in ranks for byte in range(256)
    ):
        raise SettingsError(
            f"{path} must give every byte, and every other token, a rank of its own"
        )
    return ranks


def find_last_merge(
    token: bytes, ranks: dict[bytes, int]
) -> tuple[bytes, bytes] | None:
    """Return the final pair that BPE merges to form ``token``, or None if no merge produces it.

    A token's bytes merge in the same order in context as in isolation, so no other pair can form it.
    """
    boundaries = list(range(len(token) + 1))
    while len(boundaries) > 3:
        pairs = (token[start:stop] for start, stop in zip(boundaries, boundaries[2:]))
        candidates = [
            (ranks[pair], position)
            for position, pair in enumerate(pairs, 1)
            if pair in ranks
        ]
        if not candidates:
            return None
        del boundaries[min(candidates)[1]]
    return (
        (token[: boundaries[1]], token[boundaries[1] :])
        if len(boundaries) == 3
        else None
    )


def build_hf_tokenizer(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a Hugging Face tokenizer that uses ranks as token ids. Pieces already in the vocabulary skip merging."""
    byte_to_char = dict(enumerate(BYTE_TO_CHAR.tolist()))
    token_strings = {
        token: token.decode("latin-1").translate(byte_to_char) for token in ranks
    }
    pairs = filter(
        None, (find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    )
    vocabulary = {token_strings[token]: rank for token, rank in ranks.items()}
    merges = [(token_strings[left], token_strings[right]) for left, right in pairs]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), byte_level]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


@cache
def _run_boundary_pattern() -> re.Pattern:
    """Compile a regex that matches at the end of a run of letters or digits.

    Only characters with the same major category in the oldest and newest available Unicode databases are used.
    """
    categories = {
        char: unicodedata.category(char)[0] for char in map(chr, range(1 << 16))
    }
    stable_chars = [
        char
        for char, category in categories.items()
        if unicodedata.ucd_3_2_0.category(char)[0] == category
    ]

    def build_char_class(category_codes: str) -> str:
        return re.escape(
            "".join(char for char in stable_chars if categories[char] in category_codes)
        )

    terminators = {"L": "MNPSZ", "N": "LMPSZ"}
    return re.compile(
        "|".join(
            rf"(?<=[{build_char_class(run)}])(?=[\t-\r{build_char_class(following)}])"
            for run, following in terminators.items()
        )
    )


def split_long_words(words: list[str]) -> list[str]:
    """Split long text without spaces, such as Chinese or a list of numbers, at existing `SPLIT_PATTERN` boundaries.

    This limits memory use: ``tokenizers`` needs over 100 bytes per input byte in a call.
    """
    return [
        part
        for word in words
        for part in (
            _run_boundary_pattern().split(word)
            if len(word) > _LONG_WORD_THRESHOLD
            else (word,)
        )
    ]


class ByteLevelCodec(WorkerCachedBase):
    """Encodes and decodes Arrow batches using the rank file at ``path``. Executors do not need the file.

    ``pattern`` must cover every character of any input. The ids in ``special_tokens`` decode to their strings. By
    default those strings are encoded as ordinary text, so a document cannot inject an end-of-text token. With
    ``match_special``, they are matched leftmost-longest and the segments between them are encoded independently.
    """

    def __init__(
        self,
        path: str,
        pattern: str = SPLIT_PATTERN,
        special_tokens: Mapping[str, int] | None = None,
        match_special: bool = False,
    ) -> None:
        ranks = read_ranks(path)
        self._special = dict(special_tokens or {})
        valid_ids = {
            token for text, token in self._special.items() if text and token >= 0
        } - set(ranks.values())
        if len(valid_ids) < len(self._special):
            raise SettingsError(
                "every special token needs some text, and an id that no other token has"
            )
        self._definition = build_hf_tokenizer(ranks, pattern).to_str()
        self._keeps_words_apart = pattern == SPLIT_PATTERN
        self._matched = self._special if match_special else {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids. With the default pattern, each distinct word is tokenized only once."""
        ids, offsets = self._memo.encode_cut(texts, self._word_starts(texts))
        return pa.LargeListArray.from_arrays(offsets, ids.view(np.int32))

    def encode_with_spans(self, texts: pa.Array) -> pa.StructArray:
        """Return ``ids`` and the span of characters each token overlaps, as ``starts`` and exclusive ``stops``."""
        id_lists, (data, text_offsets) = self.encode(texts), arrays.buffers(texts)
        ids, offsets = arrays.flatten(id_lists)
        byte_offsets = arrays.buffers(self._spelled(ids))[1]
        char_offsets = arrays.lengths_to_offsets(data & 0xC0 != 0x80)
        text_starts = char_offsets[text_offsets][arrays.owners(offsets)]
        spans = {
            "starts": char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
            "stops": char_offsets[byte_offsets[1:]] - text_starts,
        }
        spans = {
            name: pa.LargeListArray.from_arrays(offsets, positions)
            for name, positions in spans.items()
        }
        return arrays.struct(ids=id_lists, **spans)

    def decode_bytes(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to raw bytes, which may contain incomplete UTF-8 characters."""
        ids, offsets = arrays.flatten(id_lists)
        data, byte_offsets = arrays.buffers(self._spelled(ids))
        return arrays.to_binary_array(data, byte_offsets[offsets])

    def token_texts(self, id_lists: pa.Array) -> pa.Array:
        """Return the characters each token completes. An incomplete character at the end of a list becomes U+FFFD."""
        ids, offsets = arrays.flatten(id_lists)
        is_last = np.isin(np.arange(1, len(ids) + 1), offsets)
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        texts = map(decoder.decode, self._spelled(ids).to_pylist(), is_last.tolist())
        return pa.LargeListArray.from_arrays(offsets, pa.array(texts, pa.string()))

    def _word_starts(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the bytes before which a text can be split. A matched special token is always one word."""
        data, offsets = arrays.buffers(texts)
        is_word_start = np.append(
            find_word_boundaries(data) & self._keeps_words_apart, False
        )
        for start, stop in self._special_spans(data, offsets):
            is_word_start[start:stop] = False
            is_word_start[[start, stop]] = True
        return is_word_start[:-1]

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._matched:
            longest_first = sorted(
                map(str.encode, self._matched), key=len, reverse=True
            )
            special_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for text_bounds in pairwise(offsets.tolist()):
                yield from (
                    match.span()
                    for match in special_pattern.finditer(data.data, *text_bounds)
                )

    def _spelled(self, ids: pa.Array) -> pa.Array:
        indices = ids.fill_null(-1).to_numpy()
        token_bytes = self._token_bytes.take(
            pa.array(indices, mask=(indices < 0) | (indices >= len(self._token_bytes)))
        )
        if token_bytes.null_count:
            raise ValueError(
                f"{ids.filter(token_bytes.is_null())[0]} is not the id of a token"
            )
        return token_bytes

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Token bytes indexed by id, recovered from the vocabulary via `CHAR_TO_BYTE`. Unused ids are null."""
        vocabulary = self._library.get_vocab()
        code_points, offsets = arrays.code_points(pa.array(list(vocabulary)))
        ordinary_tokens = arrays.to_binary_array(CHAR_TO_BYTE[code_points], offsets)
        tokens = pa.concat_arrays(
            [ordinary_tokens, pa.array(list(self._special), ordinary_tokens.type)]
        )
        ids = [*vocabulary.values(), *self._special.values()]
        id_to_index = np.full(max(ids) + 1, -1)
        id_to_index[ids] = np.arange(len(ids))
        return tokens.take(pa.array(id_to_index, mask=id_to_index < 0))

    @cached_property
    def _memo(self) -> EncodingCache:
        return EncodingCache(self._encode_words, max_bytes=32 << 20)

    def _encode_ordinary(self, words: list[str]) -> list[int]:
        words = split_long_words(words) if self._keeps_words_apart else words
        token_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [words[start : start + _WORDS_PER_CALL]]
            token_ids += self._library.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        return token_ids

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode words in batches. Encoding is lossless, so word boundaries are recovered from token byte offsets."""
        token_ids = []
        for is_special, group in groupby(
            map(bytes.decode, words), self._matched.__contains__
        ):
            token_ids += (
                map(self._matched.get, group)
                if is_special
                else self._encode_ordinary(list(group))
            )
        ids = np.array(token_ids, TOKEN_ID_DTYPE)
        byte_offsets = arrays.buffers(self._token_bytes.take(ids))[1]
        return arrays.to_binary_array(
            ids,
            np.searchsorted(
                byte_offsets, arrays.lengths_to_offsets([len(word) for word in words])
            ),
        )


def _apply_codec(
    df: DataFrame,
    codec: ByteLevelCodec,
    method: Callable,
    column: Column,
    return_type: str,
) -> Column:
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return batch_column(
        lambda batch: method(broadcast_codec.value, batch),
        column,
        return_type,
        _BATCH_BYTES,
    )


def _ids_or_empty() -> Column:
    return F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))


def encode(docs: DataFrame, codec: ByteLevelCodec, spans: bool = False) -> DataFrame:
    """Add the token ``ids`` of each text and, if ``spans`` is set, their ``starts`` and ``stops`` character offsets.

    Null or empty text yields no ids. Rows are encoded independently, including duplicates, without a shuffle, and
    empty input yields empty output. Ties between equally ranked merges are resolved leftmost first. Texts are never
    truncated, so each must fit in a single task.
    """
    if not spans:
        return docs.withColumn(
            "ids",
            _apply_codec(
                docs, codec, ByteLevelCodec.encode, sanitize_text(), "array<int>"
            ),
        )
    return_type = "ids array<int>, starts array<int>, stops array<int>"
    encoded = _apply_codec(
        docs, codec, ByteLevelCodec.encode_with_spans, sanitize_text(), return_type
    )
    return with_fields(docs, encoded, ["ids", "starts", "stops"])


def decode(df: DataFrame, codec: ByteLevelCodec) -> DataFrame:
    """Decode ``ids`` into raw ``decoded_bytes`` and ``decoded`` text, in which truncated characters become U+FFFD.

    A null array is treated as empty. A null or out-of-vocabulary id fails the job.
    """
    df = df.withColumn(
        "decoded_bytes",
        _apply_codec(df, codec, ByteLevelCodec.decode_bytes, _ids_or_empty(), "binary"),
    )
    return df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def decode_by_token(df: DataFrame, codec: ByteLevelCodec) -> DataFrame:
    """Add ``token_texts``: the same text as `decode`, decoded incrementally into one string per token."""
    texts = _apply_codec(
        df, codec, ByteLevelCodec.token_texts, _ids_or_empty(), "array<string>"
    )
    return df.withColumn("token_texts", texts)


def round_trip(docs: DataFrame, codec: ByteLevelCodec) -> DataFrame:
    """Add the ``ids`` from `encode` and their ``decoded_bytes`` in a single Python UDF pass."""

    def encode_and_decode(codec: ByteLevelCodec, texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return arrays.struct(ids=ids, decoded_bytes=codec.decode_bytes(ids))

    result = _apply_codec(
        docs,
        codec,
        encode_and_decode,
        sanitize_text(),
        "ids array<int>, decoded_bytes binary",
    )
    return with_fields(docs, result, ["ids", "decoded_bytes"])
