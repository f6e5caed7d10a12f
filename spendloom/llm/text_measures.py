"""Text statistics used by the quality rules, computed lazily per batch.

Words are delimited by ASCII whitespace and lines by line feeds. Lines without any words are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm import arrays

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW_WORDS = 5


class Measures:
    """Cached batch statistics. ``measures[name]`` has one value per text, for ``text`` or any name in `MEASURES`."""

    def __init__(self, **precomputed: pa.Array | np.ndarray) -> None:
        self._known = precomputed

    def __getitem__(self, name: str) -> pa.Array | np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def compute(self, names: Iterable[str]) -> dict[str, pa.Array | np.ndarray]:
        return {name: self[name] for name in names}

    def copy(self) -> Measures:
        return Measures(**self._known)

    def where(self, mask: np.ndarray) -> Measures:
        """Filter the batch by ``mask``, preserving the measures already computed."""
        if mask.all():
            return self
        return Measures(
            **{
                name: (
                    values[mask]
                    if isinstance(values, np.ndarray)
                    else values.filter(mask)
                )
                for name, values in self._known.items()
            }
        )


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = arrays.buffers(texts)
    is_target = np.isin(np.arange(256), list(target_bytes))
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), offsets))


def _split_words(measures: Measures) -> pa.Array:
    words, offsets = arrays.split_words(measures["text"])
    return pa.LargeListArray.from_arrays(offsets, words)


def _split_lines(measures: Measures) -> pa.Array:
    lines, offsets = arrays.flatten(pc.split_pattern(measures["text"], "\n"))
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    return pa.LargeListArray.from_arrays(
        arrays.lengths_to_offsets(has_word)[offsets], lines.filter(has_word)
    )


def _count_duplicate_lines(measures: Measures) -> np.ndarray:
    """Count lines that duplicate an earlier line in the same text."""
    lines, offsets = arrays.flatten(measures["lines"])
    unique_keys = np.unique(arrays.owners(offsets) << 32 | arrays.distinct(lines)[1])
    return np.diff(offsets) - np.bincount(unique_keys >> 32, minlength=len(offsets) - 1)


def _count_repeated_window_words(measures: Measures) -> np.ndarray:
    """Count words covered by a window (word n-gram) that repeats within a text, including its first occurrence."""
    words, offsets = arrays.flatten(measures["words"])
    word_ids = arrays.distinct(words)[1]
    text_indices = arrays.owners(offsets)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + WINDOW_WORDS <= offsets[text_indices + 1]
    )
    # Extend the windows one word at a time, giving equal windows the same id and pruning those that become unique.
    window_ids = text_indices[starts]
    for position in range(WINDOW_WORDS):
        window_ids = arrays.distinct(
            pa.array(window_ids << 32 | word_ids[starts + position])
        )[1].astype(np.int64)
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return arrays.group_sums(is_covered, offsets)


def _count_consecutive_duplicate_words(measures: Measures) -> np.ndarray:
    """Count words that duplicate the immediately preceding word."""
    words, offsets = arrays.flatten(measures["words"])
    text_idx = arrays.owners(offsets)
    is_duplicate = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False) & (
        text_idx[1:] == text_idx[:-1]
    )
    return np.bincount(text_idx[1:][is_duplicate], minlength=len(offsets) - 1)


def _count_words_with_letter(measures: Measures) -> np.ndarray:
    words, offsets = arrays.flatten(measures["words"])
    unique_words, word_ids = arrays.distinct(words)
    has_letter = pc.match_substring_regex(unique_words, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return arrays.group_sums(has_letter[word_ids], offsets)


MEASURES: dict[str, Callable[[Measures], pa.Array | np.ndarray]] = {
    "words": _split_words,
    "lines": _split_lines,
    "n_words": lambda measures: pc.list_value_length(measures["words"]).to_numpy(),
    "n_lines": lambda measures: pc.list_value_length(measures["lines"]).to_numpy(),
    "n_chars": lambda measures: pc.utf8_length(measures["text"])
    .to_numpy()
    .astype(np.int64),
    "word_chars": lambda measures: measures["n_chars"]
    - _count_bytes(measures["text"], WHITE_SPACE),
    "n_symbols": lambda measures: _count_bytes(measures["text"], SYMBOLS),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_window_words,
    "n_doubled_words": _count_consecutive_duplicate_words,
    "n_letter_words": _count_words_with_letter,
}
