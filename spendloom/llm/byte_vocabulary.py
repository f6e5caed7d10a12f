"""The tokens and merges of a byte-level BPE tokenizer, read from its ``tokenizer.json``."""

from __future__ import annotations

import json
import math
import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from spendloom.errors import SettingsError
from spendloom.llm import arrays

# The file format maps these bytes to themselves, and all other bytes, in order, to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256)
)

_BYTE_RANK = -1


class ByteVocabulary:
    """A byte-level BPE vocabulary. ``spelling[id]`` holds a token's bytes, ``specials`` maps added tokens to their
    ids, and ``reachable`` lists the other ids that BPE merging can produce.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise SettingsError(
                f"{path} is not a byte-level BPE tokenizer with the standard split and no normalizer"
            )
        vocab = config["model"]["vocab"]
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token: text.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
            for text, token in vocab.items()
        }
        is_reachable = {
            token: True
            for token, token_bytes in id_to_bytes.items()
            if len(token_bytes) == 1
        }
        id_to_bytes |= {
            token: token_bytes for token_bytes, token in self.specials.items()
        }
        self.spelling = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)
        ]

        self.rank = [_BYTE_RANK] * len(self.spelling)
        self.parts: list[tuple[int, int] | None] = [None] * len(self.spelling)
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left, right, token = (
                vocab[left_text],
                vocab[right_text],
                vocab[left_text + right_text],
            )
            if (
                token in is_reachable
                or left not in is_reachable
                or right not in is_reachable
            ):
                raise SettingsError(
                    f"{path} does not make each token by one merge of earlier tokens"
                )
            is_reachable[token] = (
                is_reachable[left]
                and is_reachable[right]
                and self.compatible(left, right)
            )
            self.rank[token], self.parts[token], self.merge_rank[left, right] = (
                rank,
                (left, right),
                rank,
            )
        self.reachable = [
            token for token, reachable in is_reachable.items() if reachable
        ]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of ``left`` and ``right`` encode to exactly these two tokens.

        A token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible. The check
        undoes both tokens' merges in reverse order, looking for a cross-boundary merge that would have applied first.
        """
        rank_limit = math.inf
        while self.merge_rank.get((left, right), math.inf) >= rank_limit:
            if self.rank[left] > self.rank[right]:
                rank_limit = self.rank[left]
                left = self.parts[left][1]
            elif self.rank[right] != _BYTE_RANK:
                # Merges of equal rank apply left to right, so a cross-boundary merge also wins a tie.
                rank_limit = self.rank[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def cut_at_specials(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts at special tokens. Return the segments, per-text offsets into them, and a special-token mask."""
        data, offsets = arrays.buffers(texts)
        spans, raw = [], data.tobytes()
        if any(special in raw for special in self.specials):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            )
            spans = [
                match.span()
                for bounds in zip(offsets, offsets[1:])
                for match in pattern.finditer(raw, *bounds)
            ]
        spans = np.array(spans, np.int64).reshape(-1, 2)
        boundaries = np.union1d(offsets, spans)
        segments = arrays.to_binary_array(data, boundaries).view(pa.large_string())
        return (
            segments,
            np.searchsorted(boundaries, offsets),
            np.isin(boundaries[:-1], spans[:, 0]),
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        and all(
            chr(code_point) in model["vocab"]
            for code_point in [*_PRINTABLE, *_NON_PRINTABLE_BYTES]
        )
    )
