"""Static range asymmetric numeral systems (rANS) codec for blocks of token ids, using a shared frequency table.

Token ``i`` of a block belongs to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words, so a whole row of lanes is coded in one vectorized step. Block layout (little-endian):

    header       "rANS", CRC-32 of the frequency table, token count (8 bytes), lane count
    checkpoints  one per 512-row segment: word offset (8 bytes), CRC-32 of its ids, lane states
    words        the encoded stream

Each segment can be decoded and verified independently from its checkpoint.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from spendloom.errors import SpendloomError
from spendloom.llm.tokenization import TOKEN_ID_DTYPE

SEGMENT_ROWS = 512

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIQI")
_WORD_DTYPE = np.dtype("<u4")
_MAX_LANES = 1024
_STATE_LOWER_BOUND = 1 << 31
_MIN_PRECISION = 20


class CorruptBlockError(SpendloomError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype([("word", "<u8"), ("crc", "<u4"), ("states", "<u8", (n_lanes,))])


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize ``counts`` to frequencies that sum to a power of two. Every id that occurs gets at least 1."""
    nonzero = counts > 0
    total = 1 << max(_MIN_PRECISION, int(nonzero.sum()).bit_length() + 3)
    frequencies = (counts / max(counts.sum(), 1) * (total - nonzero.sum())).astype(
        np.int64
    ) + nonzero
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class Codec:
    """Encodes and decodes blocks using the per-id ``frequencies`` returned by `scale_counts`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype("<u8")
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._precision = int(frequencies.sum()).bit_length() - 1
        self._table_crc = zlib.crc32(self._frequency)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._frequency), dtype=TOKEN_ID_DTYPE),
            self._frequency.astype(np.int64),
        )

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block. Rows are encoded in reverse so that they decode in their original order."""
        ids = ids.astype(TOKEN_ID_DTYPE)
        frequencies = self._frequency[ids]
        first_slots = self._first_slot[ids]
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        n_lanes = min(max(1, -(-len(ids) // (2 * SEGMENT_ROWS))), _MAX_LANES)
        segment_size = n_lanes * SEGMENT_ROWS
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        n_words = 0
        for start in reversed(range(0, len(ids), n_lanes)):
            frequency = frequencies[start : start + n_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> 63 - self._precision >= frequency)
            words.append(state[renorm_lanes].astype(_WORD_DTYPE))
            n_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._precision)
                + remainder
                + first_slots[start : start + n_lanes]
            )
            if start % segment_size == 0:
                checkpoints[start // segment_size] = (
                    n_words,
                    zlib.crc32(ids[start : start + segment_size]),
                    states,
                )
        checkpoints["word"] = n_words - checkpoints["word"]
        header = _HEADER.pack(_MAGIC, self._table_crc, len(ids), n_lanes)
        return b"".join([header, checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a block's token ids in ``[start, stop)``, decoding only the segments that overlap the range."""
        try:
            magic, table_crc, size, n_lanes = _HEADER.unpack_from(block)
            if (magic, table_crc) != (_MAGIC, self._table_crc):
                raise CorruptBlockError(
                    "the block was not written under this frequency table"
                )
            segment_size, stop = n_lanes * SEGMENT_ROWS, size if stop is None else stop
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(n_lanes),
                -(-size // segment_size),
                _HEADER.size,
            )
            words = np.frombuffer(
                block, _WORD_DTYPE, offset=_HEADER.size + checkpoints.nbytes
            )
            aligned_start = start - start % segment_size
            segments = [
                self._decode_segment(
                    checkpoints[position // segment_size],
                    words,
                    min(segment_size, size - position),
                )
                for position in range(aligned_start, stop, segment_size)
            ]
        except (struct.error, ArithmeticError, IndexError, ValueError) as error:
            raise CorruptBlockError(
                f"the block is cut short or damaged: {error}"
            ) from error
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *segments])[
            start - aligned_start : stop - aligned_start
        ]

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, size: int
    ) -> np.ndarray:
        states = checkpoint["states"].astype(np.uint64)
        position = int(checkpoint["word"])
        ids = np.empty(size, TOKEN_ID_DTYPE)
        for start in range(0, size, len(states)):
            state = states[: size - start]
            slot = state & (1 << self._precision) - 1
            row = ids[start : start + len(state)] = self._id_of_slot.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequency.take(row) * (state >> self._precision)
                + slot
                - self._first_slot.take(row)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["crc"]:
            raise CorruptBlockError("a segment does not match its checksum")
        return ids
