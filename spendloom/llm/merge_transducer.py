"""BPE merging compiled to a deterministic transducer over bytes, whose transitions emit token counts.

A token sequence is a BPE encoding if and only if all adjacent tokens are compatible. A nondeterministic automaton
can therefore guess the current token among those compatible with the previous one. The subset construction makes it
deterministic:

- A *thread* holds the byte prefix of an incomplete token and the set of candidate tokens it could still become.
- A *state* holds the last token in the encoding of the input so far, plus the active threads. Each thread carries
  the number of tokens preceding it, minus the token count of that encoding.
- A *transition* emits the change in token count: 1 for a new token, 0 for an extended one, less when tokens merge.

The full state space would not fit in memory and a corpus visits little of it, so transitions are compiled lazily on
first use. After that, each costs two table lookups.
"""

from __future__ import annotations

from array import array
from collections import defaultdict

import numpy as np

from spendloom.llm.byte_vocabulary import ByteVocabulary
from spendloom.llm.prefix_scan import START_STATE

# A symbol is a byte, plus this flag if a piece starts there. END pads texts; its byte does not occur in UTF-8.
STARTS_PIECE = 0x100
END = STARTS_PIECE | 0xFF

_NO_TOKEN, _DEAD = -1, -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
_UNCOMPILED = -1


class _Threads:
    """Assigns ids to threads and advances them one byte at a time.

    Tokens are sorted by their bytes, so those sharing a prefix form a contiguous range and any subset is a bitmask.
    """

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokens = sorted(vocabulary.reachable, key=vocabulary.spelling.__getitem__)
        self._range: dict[bytes, tuple[int, int]] = {}
        for position, token in enumerate(self._tokens):
            token_bytes = vocabulary.spelling[token]
            for prefix in (
                token_bytes[: length + 1] for length in range(len(token_bytes))
            ):
                self._range[prefix] = (
                    self._range.get(prefix, (position,))[0],
                    position + 1,
                )
        left_edges = [
            (position, *part)
            for position, token in enumerate(self._tokens)
            for part in self._edge(token, 0)
        ]
        self._edge_owner, self._edge_part, self._edge_until = np.array(
            left_edges, np.int64
        ).T.copy()
        merges = defaultdict(list)
        for (left, right), rank in vocabulary.merge_rank.items():
            merges[left, vocabulary.spelling[right][0]].append((right, rank))
        self._merges = {key: np.array(entries).T for key, entries in merges.items()}
        self._crossing_rank = np.full(len(vocabulary.spelling), _NO_MERGE_RANK + 1)
        self.forget()

    def forget(self) -> None:
        self._numbers: dict[tuple[bytes, int], int] = {}
        self._threads: list[tuple[bytes, int]] = []
        self._started: dict[int, tuple[int, int]] = {}

    def start(self, prev_token: int, byte: int) -> tuple[int, int]:
        """Start a thread with ``byte`` after ``prev_token``. Return its id and the completed token, if any."""
        key = prev_token << 8 | byte
        if key not in self._started:
            self._started[key] = self._settle(
                bytes([byte]), self._followers(prev_token, byte)
            )
        return self._started[key]

    def advance(self, thread_id: int, byte: int) -> tuple[int, int]:
        """Advance a thread by one byte. Return the next thread id and the completed token, if any."""
        prefix, candidates = self._threads[thread_id]
        next_prefix = prefix + bytes([byte])
        if next_prefix not in self._range:
            return _DEAD, _NO_TOKEN
        start, stop = self._range[next_prefix]
        return self._settle(
            next_prefix,
            candidates >> start - self._range[prefix][0] & (1 << stop - start) - 1,
        )

    def _settle(self, prefix: bytes, candidates: int) -> tuple[int, int]:
        shortest = self._tokens[self._range[prefix][0]]
        completed = _NO_TOKEN
        if candidates & 1 and self._vocabulary.spelling[shortest] == prefix:
            completed, candidates = shortest, candidates ^ 1
        if not candidates:
            return _DEAD, completed
        thread = prefix, candidates
        thread_id = self._numbers.setdefault(thread, len(self._threads))
        if thread_id == len(self._threads):
            self._threads.append(thread)
        return thread_id, completed

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Return the tokens along one side of ``token``'s merge tree, each with the rank of the merge consuming it."""
        edge = [(token, _NO_MERGE_RANK)]
        while parts := self._vocabulary.parts[token]:
            edge.append((parts[side], self._vocabulary.rank[token]))
            token = parts[side]
        return edge

    def _followers(self, prev_token: int, byte: int) -> int:
        """Return a bitmask of tokens that start with ``byte`` and can follow ``prev_token``, checked in one batch."""
        start, stop = self._range[bytes([byte])]
        allowed = np.ones(stop - start, bool)
        edges = slice(*self._edge_owner.searchsorted([start, stop]))
        for left, rank_limit in (
            self._edge(prev_token, 1) if prev_token != _NO_TOKEN else ()
        ):
            if (left, byte) in self._merges:
                right_tokens, ranks = self._merges[left, byte]
                self._crossing_rank[right_tokens] = np.where(
                    ranks < rank_limit, ranks, _NO_MERGE_RANK + 1
                )
                merges_across_boundary = (
                    self._crossing_rank[self._edge_part[edges]]
                    <= self._edge_until[edges]
                )
                allowed[self._edge_owner[edges][merges_across_boundary] - start] = False
                self._crossing_rank[right_tokens] = _NO_MERGE_RANK + 1
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


class MergeTransducer:
    """A lazily compiled BPE transducer. `trim` resets it once it exceeds ``max_states``.

    Each state uses few of the 256 byte values, so the transition table has two levels, one per nibble.
    """

    def __init__(self, vocabulary: ByteVocabulary, max_states: int) -> None:
        self._threads = _Threads(vocabulary)
        self._max_states = max_states
        self._reset()

    def trim(self) -> None:
        """Reset if over the state limit, to bound memory. This invalidates state ids, so only call it between scans."""
        if len(self._states) > self._max_states:
            self._reset()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition per lane and return the next states and the emitted counts."""
        states = states * (symbols < STARTS_PIECE)
        data = symbols & 0xFF
        slots = self._slots(states, data)
        next_states = self._next.take(slots)
        if next_states.min() == _UNCOMPILED:
            uncompiled = np.flatnonzero(next_states == _UNCOMPILED)
            for state, byte in set(
                zip(states[uncompiled].tolist(), data[uncompiled].tolist())
            ):
                self._compile(state, byte)
            slots[uncompiled] = self._slots(states[uncompiled], data[uncompiled])
            next_states[uncompiled] = self._next[slots[uncompiled]]
        return next_states, self._emitted.take(slots)

    def _reset(self) -> None:
        self._threads.forget()
        self._numbers: dict[bytes, int] = {}
        self._states: list[bytes] = []
        # Row 0 of the second level stays empty; every nibble without an allocated row points to it.
        self._row, self._rows = np.zeros(16, np.int32), 1
        self._next, self._emitted = np.full(16, _UNCOMPILED, np.int32), np.zeros(
            16, np.int16
        )
        self._number([_NO_TOKEN])
        self._store(START_STATE, END & 0xFF, START_STATE, 0)

    def _slots(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        return (self._row.take(states << 4 | data >> 4) << 4 | data & 15).astype(
            np.intp
        )

    def _compile(self, state: int, byte: int) -> None:
        last_token, *pairs = array("i", self._states[state])
        moves = [
            (*self._threads.advance(thread, byte), delta)
            for thread, delta in zip(pairs[::2], pairs[1::2])
        ]
        moves.append((*self._threads.start(last_token, byte), 0))
        # A byte sequence has exactly one encoding, so exactly one thread completes a token.
        ((last_token, emitted),) = [
            (token, delta + 1) for _, token, delta in moves if token != _NO_TOKEN
        ]
        active = [
            value
            for thread, _, delta in moves
            if thread != _DEAD
            for value in (thread, delta - emitted)
        ]
        self._store(state, byte, self._number([last_token, *active]), emitted)

    def _number(self, values: list[int]) -> int:
        state = array("i", values).tobytes()
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._row = _grow_table(self._row, 16 * len(self._states), 0)
        return state_id

    def _store(self, state: int, byte: int, next_state: int, emitted: int) -> None:
        cell = state << 4 | byte >> 4
        if not self._row[cell]:
            self._row[cell], self._rows = self._rows, self._rows + 1
            self._next = _grow_table(self._next, 16 * self._rows, _UNCOMPILED)
            self._emitted = _grow_table(self._emitted, 16 * self._rows, 0)
        slot = int(self._row[cell]) << 4 | byte & 15
        self._next[slot], self._emitted[slot] = next_state, emitted


def _grow_table(table: np.ndarray, size: int, fill_value: int) -> np.ndarray:
    return (
        table
        if len(table) >= size
        else np.pad(
            table, (0, size + size // 4 - len(table)), constant_values=fill_value
        )
    )
