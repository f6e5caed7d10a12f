"""Exchange clustering for vocabularies of any size: fit word classes to a corpus under a class bigram model.

Each iteration moves every word to the class with the largest likelihood gain, given the previous assignments.
Simultaneous moves can conflict, so an iteration is accepted only if the recomputed likelihood does not decrease;
otherwise a smaller fraction of the words may move in the next one (Uszkoreit and Brants, 2008).

Bigrams are counted once, by word ID. Words are assigned round-robin to *blocks*, and each block's classes and context
counts form one table row. To limit skew, a frequent word's neighbours are spread over tasks and pre-aggregated by
class before the shuffle. Neighbour classes are broadcast one bounded *range* of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import arrays
from spendloom.llm.columns import (
    batch_column,
    bounded_batches,
    map_batches,
    sum_partition_counts,
)
from spendloom.llm.exchange_gains import (
    FOLLOWS,
    ITSELF,
    PRECEDES,
    SIDES,
    compute_move_gains,
    log_likelihood,
)
from spendloom.llm.sparse_counts import SparseCounts
from spendloom.llm.tokenization import unpacked
from spendloom.session import materialize

_NEIGHBOUR_COLUMNS = "range long, block long, counts binary"
_STATE_COLUMNS = (
    "block long, classes array<smallint>, contexts binary, transitions binary"
)
_COUNT_BUFFER_BYTES = 8 << 20
_ENTRY_BATCH_SIZE = 1 << 20
_WORD_BATCH_SIZE = 256


@dataclass(frozen=True)
class VocabularyLayout:
    """Maps zero-based word ranks to IDs. The first ``fixed_words`` each get a fixed class, after the free classes."""

    words: int
    fixed_words: int
    free_classes: int
    block_words: int
    range_blocks: int

    @property
    def classes(self) -> int:
        return self.free_classes + self.fixed_words

    @property
    def blocks(self) -> int:
        return -(-self.words // self.block_words)

    @property
    def range_words(self) -> int:
        return min(self.blocks, self.range_blocks) * self.block_words

    @property
    def ranges(self) -> int:
        return -(-self.blocks // self.range_blocks)

    @property
    def number_type(self) -> np.dtype:
        """The dtype used to pack a text's word IDs."""
        return np.dtype("<i4" if self.blocks * self.block_words < 2**31 else "<i8")

    def number(self, rank: Column | int) -> Column | int:
        """Return the word ID for ``rank``. Ranks are assigned round-robin to balance frequent words across blocks."""
        position = (
            F.floor(rank / self.blocks)
            if isinstance(rank, Column)
            else rank // self.blocks
        )
        return rank % self.blocks * self.block_words + position

    def first_classes(self, block: Column) -> Column:
        """Return a block's initial classes. Non-fixed words are assigned to the free classes round-robin by rank."""

        def get_initial_class(position: Column) -> Column:
            rank = position * self.blocks + block
            free_class = (rank - self.fixed_words) % self.free_classes
            return (
                F.when(rank < self.fixed_words, self.free_classes + rank)
                .otherwise(free_class)
                .cast("smallint")
            )

        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(self.block_words - 1)),
            get_initial_class,
        )

    def no_contexts(self) -> np.ndarray:
        return np.zeros((self.block_words, len(SIDES), self.classes), np.int64)

    def count_neighbours(self, word_ids: np.ndarray) -> dict:
        """Count the bigrams in a cyclic ID sequence under both of their words, with one row per range and block."""
        prev_ids = np.roll(word_ids, 1)
        rows = {"range": [], "block": [], "counts": []}
        differs = word_ids != prev_ids
        forward_keys = prev_ids * len(SIDES) + np.where(differs, FOLLOWS, ITSELF)
        side_keys = np.append(forward_keys, word_ids[differs] * len(SIDES) + PRECEDES)
        neighbour_ids = np.append(word_ids, prev_ids[differs])
        range_ids = neighbour_ids // self.range_words
        keys_per_block = self.block_words * len(SIDES) * self.range_words
        bigram_keys = side_keys * self.range_words + neighbour_ids % self.range_words
        for range_id in np.flatnonzero(np.bincount(range_ids)):
            keys, counts = np.unique(
                bigram_keys[range_ids == range_id], return_counts=True
            )
            boundaries = np.flatnonzero(np.diff(keys // keys_per_block)) + 1
            for block_keys, block_counts in zip(
                np.split(keys, boundaries), np.split(counts, boundaries)
            ):
                rows["range"].append(range_id)
                rows["block"].append(block_keys[0] // keys_per_block)
                rows["counts"].append(
                    SparseCounts(block_keys % keys_per_block, block_counts).pack()
                )
        return rows


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _count_neighbours(texts: DataFrame, layout: VocabularyLayout) -> DataFrame:
    """Count bigrams by range and block. Each task merges into size-limited rows, so a bigram may span several rows."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for packed_ids in (
            chunk
            for batch in batches
            for chunk in bounded_batches(batch["numbers"], _COUNT_BUFFER_BYTES)
        ):
            yield layout.count_neighbours(
                unpacked(packed_ids, layout.number_type)[0].astype(np.int64)
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (range_id, block), rows in groupby(
            _rows(batches), itemgetter("range", "block")
        ):
            pending = (SparseCounts.unpack(row["counts"]) for row in rows)
            for first in pending:
                parts, num_entries = [first], len(first.keys)
                while num_entries < _ENTRY_BATCH_SIZE and (part := next(pending, None)):
                    parts.append(part)
                    num_entries += len(part.keys)
                yield {
                    "range": [range_id],
                    "block": [block],
                    "counts": [SparseCounts.added_up(parts).pack()],
                }

    neighbours = map_batches(texts.select("numbers"), count_bigrams, _NEIGHBOUR_COLUMNS)
    rebalanced = neighbours.hint("rebalance", "range", "block").sortWithinPartitions(
        "range", "block"
    )
    return materialize(map_batches(rebalanced, merge_counts, _NEIGHBOUR_COLUMNS))


def _broadcast_range_classes(
    classes: DataFrame, layout: VocabularyLayout, range_id: int
) -> Broadcast:
    first_block = range_id * layout.range_blocks
    range_table = (
        classes.where(
            F.col("block").between(first_block, first_block + layout.range_blocks - 1)
        )
        .toArrow()
        .sort_by("block")
    )
    return classes.sparkSession.sparkContext.broadcast(
        range_table["classes"].combine_chunks().flatten().to_numpy()
    )


def _count_range_contexts(
    neighbours: DataFrame, classes: DataFrame, layout: VocabularyLayout, range_id: int
) -> DataFrame:
    """Count each block's neighbours in one range by class, returning partial counts per task."""
    class_lookup = _broadcast_range_classes(classes, layout, range_id)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block, rows in groupby(_rows(batches), itemgetter("block")):
            contexts = layout.no_contexts().ravel()
            for keys, counts in (SparseCounts.unpack(row["counts"]) for row in rows):
                side_keys, neighbour_indices = np.divmod(keys, layout.range_words)
                np.add.at(
                    contexts,
                    side_keys * layout.classes + class_lookup.value[neighbour_indices],
                    counts,
                )
            yield {
                "block": [block],
                "contexts": [SparseCounts.of_dense(contexts).pack()],
            }

    return map_batches(
        neighbours.where(F.col("range") == range_id),
        count_contexts,
        "block long, contexts binary",
    )


def _add_packed_counts(dense: np.ndarray, packed: bytes) -> np.ndarray:
    keys, counts = SparseCounts.unpack(packed)
    dense.ravel()[keys] += counts
    return dense


def _recompute_counts(
    neighbours: DataFrame, classes: DataFrame, layout: VocabularyLayout
) -> tuple[DataFrame, np.ndarray]:
    """Return each block's ``classes`` with its recomputed ``contexts``, and the global class bigram counts."""
    partials = (
        _count_range_contexts(neighbours, classes, layout, range_id)
        for range_id in range(layout.ranges)
    )
    # Materialize multiple ranges sequentially, so that only one broadcast is needed at a time.
    contexts = reduce(
        lambda left, right: left.union(right),
        map(materialize, partials) if layout.ranges > 1 else partials,
    )
    shape = (layout.classes, layout.classes)

    def build_block_state(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block, rows in groupby(_rows(batches), itemgetter("block")):
            block_classes = next(rows)["classes"]
            counts = reduce(
                _add_packed_counts,
                (row["contexts"] for row in rows),
                layout.no_contexts(),
            )
            transitions = np.zeros(shape, np.int64)
            np.add.at(
                transitions, block_classes, counts[:, FOLLOWS] + counts[:, ITSELF]
            )
            contexts, transitions = (
                SparseCounts.of_dense(dense).pack() for dense in (counts, transitions)
            )
            yield {
                "block": [block],
                "classes": [block_classes],
                "contexts": [contexts],
                "transitions": [transitions],
            }

    def sum_transitions(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return reduce(
            _add_packed_counts,
            (row["transitions"] for row in _rows(batches)),
            np.zeros(shape, np.int64),
        )

    by_block = classes.unionByName(contexts, allowMissingColumns=True).repartition(
        "block"
    )
    classes_first = by_block.sortWithinPartitions("block", F.col("classes").isNull())
    state = materialize(map_batches(classes_first, build_block_state, _STATE_COLUMNS))
    return state, sum_partition_counts(
        state.select("transitions"), sum_transitions, shape
    ).astype(float)


def _reassign_classes(
    state: DataFrame,
    transitions: np.ndarray,
    layout: VocabularyLayout,
    move_fraction: float,
    seed: int,
) -> DataFrame:
    """Reassign a random ``move_fraction`` of the words to their best classes. Ties go to the lowest class ID."""

    def reassign_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _rows(batches):
            classes = np.array(row["classes"], np.int16)
            contexts = _add_packed_counts(layout.no_contexts(), row["contexts"])
            ranks = np.arange(len(classes)) * layout.blocks + row["block"]
            is_sampled = arrays.hash_integers(ranks, seed) <= move_fraction * 2.0**64
            candidates = np.flatnonzero(
                is_sampled & (classes < layout.free_classes) & contexts.any(axis=(1, 2))
            )
            for start in range(0, len(candidates), _WORD_BATCH_SIZE):
                indices = candidates[start : start + _WORD_BATCH_SIZE]
                classes[indices] = compute_move_gains(
                    transitions, classes[indices], contexts[indices]
                )[:, : layout.free_classes].argmax(1)
            yield {"block": [row["block"]], "classes": [classes]}

    return materialize(
        map_batches(
            state.drop("transitions"),
            reassign_words,
            "block long, classes array<smallint>",
        )
    )


@dataclass(frozen=True)
class Clustering:
    """Per-block class assignments and the resulting class bigram counts."""

    layout: VocabularyLayout
    classes: DataFrame
    transitions: np.ndarray

    def by_number(self) -> DataFrame:
        """Return the ``word_class`` for each word ID (``number``)."""
        exploded = self.classes.select(
            "block", F.posexplode("classes").alias("turn", "word_class")
        )
        return exploded.selectExpr(
            f"block * {self.layout.block_words} + turn AS number", "word_class"
        )

    def sum_over_classes(
        self,
        texts: DataFrame,
        score_fn: Callable[[np.ndarray], np.ndarray],
        output_column: str,
    ) -> DataFrame:
        """Replace each text's ``numbers`` with the sum of its token scores, without a shuffle.

        ``score_fn`` maps a cyclic sequence of class IDs to one score per token.
        """
        layout = self.layout

        def classify_range(
            class_lookup: Broadcast, range_id: int, packed_ids: pa.Array
        ) -> pa.Array:
            # Words in processed ranges are stored as the bitwise complement of their class, which is negative.
            word_ids, offsets = unpacked(packed_ids, layout.number_type)
            in_range = word_ids // layout.range_words == range_id
            word_ids = word_ids.copy()
            word_ids[in_range] = ~class_lookup.value[
                word_ids[in_range] % layout.range_words
            ]
            if range_id < layout.ranges - 1:
                return arrays.to_binary_array(word_ids, offsets)
            return pa.array(np.add.reduceat(score_fn(~word_ids), offsets[:-1]))

        def build_range_column(range_id: int, return_type: str) -> Column:
            class_lookup = _broadcast_range_classes(self.classes, layout, range_id)
            return batch_column(
                partial(classify_range, class_lookup, range_id),
                F.col("numbers"),
                return_type,
            )

        for range_id in range(layout.ranges - 1):
            texts = materialize(
                texts.withColumn("numbers", build_range_column(range_id, "binary")),
                compression="zstd",
            )
        return texts.withColumn(
            output_column, build_range_column(layout.ranges - 1, "double")
        ).drop("numbers")


def run_exchange_clustering(
    texts: DataFrame, layout: VocabularyLayout, max_iterations: int
) -> Clustering:
    """Cluster the words in ``texts``. Every text's packed word IDs (``numbers``) must end with the same token."""
    blocks = texts.sparkSession.range(layout.blocks).toDF("block")
    neighbours = _count_neighbours(texts, layout)
    move_fraction = 1.0
    initial_classes = blocks.withColumn("classes", layout.first_classes(F.col("block")))
    state, transitions = _recompute_counts(neighbours, initial_classes, layout)
    for iteration in range(max_iterations):
        new_state, new_transitions = _recompute_counts(
            neighbours,
            _reassign_classes(state, transitions, layout, move_fraction, iteration),
            layout,
        )
        if move_fraction == 1 and np.array_equal(new_transitions, transitions):
            break
        if log_likelihood(new_transitions) >= log_likelihood(transitions):
            state = new_state
            transitions = new_transitions
            move_fraction = min(1.0, 1.25 * move_fraction)
        else:
            move_fraction /= 2
    return Clustering(layout, state.select("block", "classes"), transitions)
