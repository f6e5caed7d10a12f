"""Whole-batch NumPy and Arrow helpers for the code that runs inside tasks.

A ragged array is a flat array and ``offsets``: its group ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_integers(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of integers. Each ``salt`` gives an independent hash."""
    state = (
        values.astype(np.uint64)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * GOLDEN_RATIO_64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        state ^= state >> shift
        state *= multiplier
    state ^= state >> 31
    return state


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of groups of these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """The group of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_group_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these lengths, the group of every element and its position there."""
    offsets = lengths_to_offsets(lengths)
    group = owners(offsets)
    return group, np.arange(offsets[-1]) - offsets[group]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each group of integers or flags; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries without nulls as a ragged array of bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as one binary value per group."""
    parts = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, parts)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as a ragged array of Unicode code points."""
    points = np.frombuffer(
        buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lists as their values and offsets."""
    return lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters between ASCII white space, as a ragged array."""
    parts, offsets = flatten(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    return (
        (parts, offsets)
        if is_word.all()
        else (parts.filter(is_word), lengths_to_offsets(is_word)[offsets])
    )


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that says for each byte value whether it is among ``members``."""
    return np.isin(np.arange(256), list(members))


def run_starts(is_member: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a run of flagged elements begins. No run reaches from one group into the next."""
    continues = np.append(False, is_member)
    continues[offsets] = False
    return np.flatnonzero(is_member & ~continues[:-1])


def split_runs(
    data: np.ndarray, offsets: np.ndarray, members: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The longest runs of ragged UTF-8 within a `byte_set` that has all non-ASCII bytes, and where each starts."""
    is_member = members[data]
    starts = run_starts(is_member, offsets)
    stops = len(data) - run_starts(is_member[::-1], len(data) - offsets)[::-1]
    return (
        to_binary_array(data[is_member], lengths_to_offsets(stops - starts)).view(
            pa.large_string()
        ),
        starts,
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different values, and the index of each original value among them."""
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, taken eight bytes at a time."""
    data, offsets = buffers(strings)
    lengths = np.diff(offsets)
    limb_counts = lengths // 8 + 1
    string, limb = expand_group_indices(limb_counts)
    at_any_byte = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    limbs = (
        at_any_byte[offsets[string] + 8 * limb]
        & _LOW_BYTE_MASKS[np.minimum(lengths[string] - 8 * limb, 8)]
    )
    return hash_integers(
        np.add.reduceat(
            hash_integers(limbs, limb), lengths_to_offsets(limb_counts)[:-1]
        ),
        lengths,
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger element is a slice of its own."""
    totals, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as one array of records."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
