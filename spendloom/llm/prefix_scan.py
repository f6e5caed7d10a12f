"""Run a deterministic transducer over all chunks of a stream in parallel instead of sequentially.

Each chunk defines a *state map* from its entry state to its exit state and output count. State maps compose
associatively, so a prefix scan of logarithmic depth gives the actual state and the running count at every
chunk. A map is evaluated only for the possible exit states of the previous chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np

from spendloom.llm import arrays

START_STATE = 0
CHUNK_SYMBOLS = 96

# Takes a state and a symbol for each lane; returns the next states and the counts that the transitions emit.
Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# A state map key packs the chunk index into the high 32 bits and the entry state into the low 32 bits.
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def split_into_chunks(
    symbols: np.ndarray, offsets: np.ndarray, end_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of fixed-size chunks and each text's row offset, padding texts with at least one ``end_symbol``."""
    lengths = np.diff(offsets)
    chunk_counts = lengths // CHUNK_SYMBOLS + 1
    run_lengths = np.column_stack(
        [lengths, chunk_counts * CHUNK_SYMBOLS - lengths]
    ).ravel()
    stream = np.full(chunk_counts.sum() * CHUNK_SYMBOLS, end_symbol, symbols.dtype)
    stream[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = symbols
    return stream.reshape(-1, CHUNK_SYMBOLS), arrays.lengths_to_offsets(chunk_counts)


def scan(step: Step, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's entry state, and the cumulative output count before each chunk and after the last."""
    if not len(chunks):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    keys, next_keys, emitted = _state_maps(step, chunks)
    # Append an end-of-stream sentinel, then compose the maps by pointer jumping, doubling the distance each round.
    successors = np.append(np.searchsorted(keys, next_keys), len(keys))
    emitted = np.append(emitted, 0)
    is_reachable = np.arange(len(successors)) == 0
    for _ in range(len(chunks).bit_length()):
        is_reachable[successors[is_reachable]] = True
        emitted += emitted[successors]
        successors = successors[successors]
    return keys[is_reachable[:-1]] & _STATE_MASK, emitted[0] - emitted[is_reachable]


def _state_maps(step: Step, chunks: np.ndarray) -> np.ndarray:
    """Return the keys, successor keys and output counts of all state map entries, sorted by key."""
    keys = np.arange(len(chunks)) << _STATE_BITS | START_STATE
    entries = np.zeros((3, 0), np.int64)
    for iteration in count(1):
        chunk_indices = keys >> _STATE_BITS
        states = keys & _STATE_MASK
        emitted = np.zeros(len(keys), np.int64)
        for symbols in np.ascontiguousarray(chunks[chunk_indices].T):
            states, counts = step(states, symbols)
            emitted += counts
        next_keys = chunk_indices + 1 << _STATE_BITS | states
        entries = np.hstack([entries, [keys, next_keys, emitted]])
        missing_keys = np.setdiff1d(next_keys, entries[0])
        # Most chunks have the same exit state for any entry state. In periodic input they do not, and a new state
        # would advance only one chunk per iteration, so also evaluate it speculatively over a growing lookahead.
        first_key_per_state = missing_keys[
            np.unique(missing_keys & _STATE_MASK, return_index=True)[1]
        ]
        lookahead = first_key_per_state[:, None] + (
            np.arange(1, iteration**2) << _STATE_BITS
        )
        keys = (
            np.setdiff1d(np.append(missing_keys, lookahead), entries[0])
            if lookahead.size
            else missing_keys
        )
        keys = keys[keys >> _STATE_BITS < len(chunks)]
        if not len(keys):
            return entries[:, np.argsort(entries[0])]
