r"""Byte-level BPE pre-tokenization, compiled to a deterministic finite-state transducer.

It produces the same pieces (pre-tokens) as the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each transition consumes a character class and may mark the current or previous character as the start of a piece.
"""

from __future__ import annotations

import sys
from enum import IntEnum

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from spendloom.llm import arrays, prefix_scan

Kind = IntEnum(
    "Kind",
    "END SPACE OTHER_SPACE DIGIT SYMBOL APOSTROPHE LETTER S_T_M_D R_V E L UNKNOWN",
    start=0,
)
State = IntEnum(
    "State",
    "BETWEEN LETTERS DIGITS SYMBOLS SPACE OTHER_SPACE APOSTROPHE AWAITS_E AWAITS_L",
    start=0,
)

_HERE, _BEFORE = 1, 2

_NAMED_KINDS = {
    " ": Kind.SPACE,
    "'": Kind.APOSTROPHE,
    "stmd": Kind.S_T_M_D,
    "rv": Kind.R_V,
    "e": Kind.E,
    "l": Kind.L,
}
_KIND_TO_RUN_STATE = {
    Kind.SPACE: State.SPACE,
    Kind.OTHER_SPACE: State.OTHER_SPACE,
    Kind.DIGIT: State.DIGITS,
    Kind.SYMBOL: State.SYMBOLS,
    Kind.APOSTROPHE: State.SYMBOLS,
}
_CONTRACTIONS = {
    (State.APOSTROPHE, Kind.S_T_M_D): State.BETWEEN,
    (State.APOSTROPHE, Kind.R_V): State.AWAITS_E,
    (State.APOSTROPHE, Kind.L): State.AWAITS_L,
    (State.AWAITS_E, Kind.E): State.BETWEEN,
    (State.AWAITS_L, Kind.L): State.BETWEEN,
}
_WHITESPACE_STATES = (State.SPACE, State.OTHER_SPACE)
# States for a partially matched contraction. If the match fails, the letter already consumed starts a new piece.
_AWAITING_STATES = (State.AWAITS_E, State.AWAITS_L)


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the next state and the boundary flags emitted by the transition."""
    if kind == Kind.END:
        return State.BETWEEN, _BEFORE if state in _AWAITING_STATES else 0
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    if state == State.APOSTROPHE:
        return _transition(State.SYMBOLS, kind)
    if state in _AWAITING_STATES:
        next_state, flags = _transition(State.LETTERS, kind)
        return next_state, flags | _BEFORE
    run = _KIND_TO_RUN_STATE.get(kind, State.LETTERS)
    if run == state or (run in _WHITESPACE_STATES and state in _WHITESPACE_STATES):
        return run, 0
    # Split off the last character of a whitespace run. A space prefixes the next piece; any other is its own piece.
    if state == State.SPACE:
        return run, _BEFORE
    return State.APOSTROPHE if kind == Kind.APOSTROPHE else run, _HERE | (
        _BEFORE if state in _WHITESPACE_STATES else 0
    )


_NEXT_STATE, _MARKS = np.array(
    [_transition(state, kind) for state in State for kind in Kind], np.uint8
).T.copy()


def _step(states: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    transition_indices = (states * len(Kind) + kinds).astype(np.intp)
    return _NEXT_STATE.take(transition_indices), _MARKS.take(transition_indices)


class PreTokenizer:
    """Finds piece boundaries. Character classes are computed on first use and cached."""

    def __init__(self) -> None:
        self._kinds = np.full(sys.maxunicode + 1, Kind.UNKNOWN, np.uint8)
        for characters, kind in _NAMED_KINDS.items():
            self._kinds[list(characters.encode())] = kind

    def piece_starts(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask over the bytes of ``texts`` that is true where a piece starts."""
        code_points, offsets = arrays.code_points(texts)
        chunks, _ = prefix_scan.split_into_chunks(
            self._classify(code_points), offsets, Kind.END
        )
        states, _ = prefix_scan.scan(_step, chunks)
        flags = np.empty_like(chunks)
        for position, kinds in enumerate(np.ascontiguousarray(chunks.T)):
            states, flags[:, position] = _step(states, kinds)
        flags = np.append(flags, np.uint8(0))
        data, _ = arrays.buffers(texts)
        is_start = np.zeros(len(data), bool)
        is_start[data & 0xC0 != 0x80] = (flags[:-1] & _HERE | flags[1:] & _BEFORE)[
            chunks.ravel() != Kind.END.value
        ]
        return is_start

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        kinds = self._kinds[code_points]
        is_unknown = kinds == Kind.UNKNOWN.value
        for code_point in np.unique(code_points[is_unknown]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        kinds[is_unknown] = self._kinds[code_points[is_unknown]]
        return kinds


def _classify_character(character: str) -> Kind:
    """Classify a character by probing ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for prefix, kind in (
        ("a", Kind.LETTER),
        ("1", Kind.DIGIT),
        ("\t", Kind.OTHER_SPACE),
    ):
        if len(pre_tokenizer.pre_tokenize_str(prefix + character)) == 1:
            return kind
    return Kind.SYMBOL
