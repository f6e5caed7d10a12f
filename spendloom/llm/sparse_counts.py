"""Sparse counts by integer key, serialized for Spark as one compact binary value instead of one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_INT64_DTYPE = np.dtype("<i8")


class SparseCounts(NamedTuple):
    """Distinct ``keys`` in ascending order, and their ``counts``."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_dense(cls, counts: np.ndarray) -> SparseCounts:
        keys = np.flatnonzero(counts)
        return cls(keys, counts.flat[keys])

    @classmethod
    def added_up(cls, partial_counts: Sequence[SparseCounts]) -> SparseCounts:
        keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return cls(
            keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)
        )

    @classmethod
    def unpack(cls, packed: bytes) -> SparseCounts:
        size = int.from_bytes(packed[: _INT64_DTYPE.itemsize], "little")
        shuffled = np.frombuffer(
            pa.decompress(packed[_INT64_DTYPE.itemsize :], size, "zstd"), np.uint8
        )
        deltas, counts = (
            shuffled.reshape(_INT64_DTYPE.itemsize, -1)
            .T.copy()
            .view(_INT64_DTYPE)
            .reshape(2, -1)
        )
        return cls(np.cumsum(deltas), counts)

    def pack(self) -> bytes:
        """Serialize with delta-encoded keys and zstd. Deltas and counts are small, so byte shuffling aids compression."""
        values = np.concatenate([np.diff(self.keys, prepend=0), self.counts]).astype(
            _INT64_DTYPE
        )
        shuffled = values.view(np.uint8).reshape(-1, _INT64_DTYPE.itemsize).T.tobytes()
        return len(shuffled).to_bytes(_INT64_DTYPE.itemsize, "little") + pa.compress(
            shuffled, "zstd", asbytes=True
        )
