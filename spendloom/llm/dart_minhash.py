"""Weighted shingle sets and their weighted MinHash signatures, computed with DartMinHash (Christiani, 2020).

Each element has a weight-by-time plane, on which hashing generates random points (darts) at a fixed density. A dart
hits a weighted set if it falls below the set's weight for that element. Each dart is hashed to one coordinate, and
the signature keeps the earliest hit per coordinate. The probability that two sets match in a coordinate equals their
weighted Jaccard similarity. Only early darts are generated, so the cost is about ``elements + k log k`` rather than
``elements * k``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm import arrays

# CDF of the number of darts in a region of unit area.
_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(num_darts) for num_darts in range(18)]
)
_ELEMENTS_PER_BATCH = 1 << 16


class WeightedSets(NamedTuple):
    """Weighted sets stored as parallel arrays, with one entry per distinct element of each set."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def part(self, index: slice | np.ndarray) -> WeightedSets:
        return WeightedSets(*(column[index] for column in self))


def build_shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    """Return each text's hashed shingles of ``width`` lowercase words, weighted by their frequency in that text.

    A shorter or empty text produces a single shingle containing all of its words.
    """
    words, offsets = arrays.split_words(pc.utf8_lower(texts))
    # Pad each text with zeros so that shingles do not cross text boundaries.
    hashes = np.insert(arrays.hash_strings(words), np.repeat(offsets[1:], width), 0)
    shingles = np.zeros(len(hashes) + 1, np.uint64)
    for shift in range(width):
        shingles = shingles[:-1] * arrays.GOLDEN_RATIO_64 + hashes[shift:]
    starts = offsets[:-1] + width * np.arange(len(texts))
    counts = np.maximum(np.diff(offsets) - width + 1, 1)
    ordered = np.concatenate(
        [
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]
    )
    set_ids = np.repeat(np.arange(len(texts)), counts)
    run_starts = np.flatnonzero(
        np.append(True, (ordered[1:] != ordered[:-1]) | (set_ids[1:] != set_ids[:-1]))
    )
    return WeightedSets(
        set_ids[run_starts],
        ordered[run_starts],
        np.diff(run_starts, append=len(ordered)),
    )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return each set's earliest dart time in each of ``size`` coordinates. The time identifies the dart."""
    total_weights = np.bincount(sets.owner, sets.weight)
    signatures = np.full((len(total_weights), size), np.inf)
    # By this time horizon, 95% of sets have a dart in every coordinate. The rest retry, doubling it each time.
    horizon = size * (math.log(size) + 3) / total_weights
    while len(sets.owner):
        for start in range(0, len(sets.owner), _ELEMENTS_PER_BATCH):
            set_ids, dart_hashes, times = _dart_hits(
                sets.part(slice(start, start + _ELEMENTS_PER_BATCH)), horizon
            )
            np.minimum.at(
                signatures.ravel(),
                set_ids * size + (_uniform(dart_hashes, 0) * size).astype(np.int64),
                times,
            )
        sets = sets.part(np.isinf(signatures).any(axis=1)[sets.owner])
        horizon = 2 * horizon
    return signatures


def _dart_hits(
    sets: WeightedSets, horizon: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set id, hash and time of every dart that hits a set before that set's ``horizon``.

    The weight axis is divided into strips 0-1, 1-2, 2-4, 4-8 and so on. Each strip is divided along the time axis
    into regions of unit area.
    """
    entry_idx, strip = arrays.expand_group_indices(
        1 + np.ceil(np.log2(np.maximum(sets.weight, 1))).astype(np.int64)
    )
    lower_bound = (1 << strip) >> 1
    height = np.maximum(lower_bound, 1)
    set_ids = sets.owner[entry_idx]
    coverage = (sets.weight[entry_idx] - lower_bound) / height
    num_regions = horizon[set_ids] * height

    strip_idx, time_slot = arrays.expand_group_indices(
        np.ceil(num_regions).astype(np.int64)
    )
    region_hashes = arrays.hash_integers(
        arrays.hash_integers(sets.element[entry_idx], strip)[strip_idx], time_slot
    )
    region_idx, dart_idx = arrays.expand_group_indices(
        np.searchsorted(_POISSON_CDF, _uniform(region_hashes, 0))
    )
    dart_hashes = arrays.hash_integers(region_hashes[region_idx], dart_idx + 1)
    strip_idx = strip_idx[region_idx]

    scaled_time = time_slot[region_idx] + _uniform(dart_hashes, 1)
    is_hit = (scaled_time < num_regions[strip_idx]) & (
        _uniform(dart_hashes, 2) < coverage[strip_idx]
    )
    return (
        set_ids[strip_idx[is_hit]],
        dart_hashes[is_hit],
        scaled_time[is_hit] / height[strip_idx[is_hit]],
    )


def _uniform(hashes: np.ndarray, salt: int) -> np.ndarray:
    return (arrays.hash_integers(hashes, salt) >> 11).view(np.int64) * 2.0**-53


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one hash per band."""
    hashes = arrays.hash_integers(
        signatures.view(np.uint64), np.arange(signatures.shape[1])
    )
    return hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def pairwise_jaccard(sets: WeightedSets, columns_at_once: int = 8192) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity of a small number of sets with integer weights."""
    # With one column per unit of weight, the dot product of two rows is the sum of their sets' minimum weights.
    entry_idx, unit_idx = arrays.expand_group_indices(sets.weight)
    unit_hashes = arrays.hash_integers(sets.element[entry_idx], unit_idx)
    order = np.argsort(unit_hashes)
    is_duplicate = np.pad(unit_hashes[order[1:]] == unit_hashes[order[:-1]], 1)
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    row = sets.owner[entry_idx[order[is_shared]]]
    column = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    total_weights = np.bincount(sets.owner, sets.weight)
    intersection = np.zeros((len(total_weights), len(total_weights)))
    for start in range(0, column.max(initial=-1) + 1, columns_at_once):
        chunk = slice(*column.searchsorted([start, start + columns_at_once]))
        incidence = np.zeros(
            (len(total_weights), column[chunk][-1] - start + 1), np.float32
        )
        incidence[row[chunk], column[chunk] - start] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, total_weights)
    return intersection / (total_weights[:, None] + total_weights - intersection)
