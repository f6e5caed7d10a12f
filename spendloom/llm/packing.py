"""Pack documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing. Nearly
full bins are final. The others become the items of the next round, which merges sibling groups, and so on up to
the root of the tree. Only item ids and lengths are shuffled during these rounds, never the token ids.

No two bins in a group fit together, so at most one is half empty, and only that one can merge into a sibling's bin. A
round therefore consumes at most one bin per sibling, and an emptier bin fits wherever a fuller one would. Each group
carries over just enough of its emptiest bins for the remaining rounds, which keeps every task within one group's size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.errors import SettingsError
from spendloom.llm import arrays
from spendloom.llm.columns import (
    bounded_record_batches,
    map_batches,
    map_groups,
    sanitize_text,
)
from spendloom.llm.tokenization import HuggingFaceTokenizer
from spendloom.session import materialize

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer: HuggingFaceTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each row into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and the packed ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one single-token chunk. Only documents
    longer than ``capacity`` are split; the first chunk holds the remainder and all later ones are full. Duplicate
    rows are chunked independently, and empty input returns no rows. Each text must fit in one task.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in bounded_record_batches(batches):
            token_ids, offsets = broadcast_tokenizer.value(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            doc_idx, chunk_idx = arrays.expand_group_indices(
                -(-doc_lengths // capacity)
            )
            stop = (doc_lengths[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
            length = np.minimum(stop, capacity)
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx,
                "start": stop - length,
                "length": length,
                "ids": arrays.to_binary_array(
                    token_ids, arrays.lengths_to_offsets(length)
                ),
            }

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts,
        chunk_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough space. Return each item's bin and offset within it.

    A bin is identified by the position of its first item.
    """
    bins, offsets = [], []
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    for position, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, position
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bins, offsets


def _pack_round(
    items: DataFrame, capacity: int, fill_threshold: float, max_carryover: int
) -> DataFrame:
    """Pack each ``group`` of items.

    A bin takes the id of its first item. That item's ``filled`` is non-null if the bin carries over to the next round.
    """

    def pack_group(group: pa.Table) -> dict:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"]
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        filled = np.bincount(bins, lengths, len(bins)).astype(np.int64)
        underfull = np.flatnonzero((filled > 0) & (filled < fill_threshold * capacity))
        carryover_bins = underfull[
            np.argsort(filled[underfull], kind="stable")[:max_carryover]
        ]
        filled = pa.array(filled, mask=~np.isin(np.arange(len(bins)), carryover_bins))
        return {
            "group": group["group"],
            "item": item_ids,
            "bin": item_ids.take(bins),
            "offset": offsets,
            "filled": filled,
        }

    schema = "group long, item long, bin long, offset long, filled long"
    return materialize(map_groups(items, ["group"], pack_group, schema))


def _merge_fan_in(num_groups: int, group_size: int) -> int:
    """Return the number of groups to merge at a time, so that each can carry over one bin per sibling per round."""
    candidates = (
        n
        for n in range(math.isqrt(group_size), 2, -1)
        if n * n * math.ceil(math.log(num_groups, n)) <= group_size
    )
    return next(candidates, 2)


def _assign_bins(
    items: DataFrame, capacity: int, group_size: int, fill_threshold: float
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of every ``item``."""
    num_groups = max(1, math.ceil(items.count() / group_size))
    fan_in = _merge_fan_in(num_groups, group_size)
    rounds = []
    items = items.withColumn("group", F.xxhash64("item"))
    while True:
        items = items.withColumn("group", F.pmod("group", F.lit(num_groups)))
        rounds.append(
            _pack_round(items, capacity, fill_threshold, math.ceil(group_size / fan_in))
        )
        if num_groups == 1:
            break
        items = (
            rounds[-1].select("group", "item", F.col("filled").alias("length")).dropna()
        )
        num_groups = math.ceil(num_groups / fan_in)
    assignments = rounds.pop().select("item", "bin", "offset")
    for prev_round in reversed(rounds):
        assignments = prev_round.join(
            assignments.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("outer_offset", F.lit(0))).alias("offset"),
        )
    return assignments


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 25_000,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks, each of which must have a ``length`` from 1 to ``capacity``.

    Every row, including duplicates, is assigned exactly once, and sequences are filled contiguously from offset 0.
    Each task holds about ``group_size`` lengths. Bins filled to at least ``fill_threshold`` of capacity are excluded
    from later rounds. Chunks of equal length are assigned in row order, so which of them share a sequence depends on
    the input partitioning. Empty input returns no rows.
    """
    indexed = materialize(
        chunks.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
        )
    )
    items = indexed.select("item", F.col("row.length").cast("long").alias("length"))
    if not items.where(~F.coalesce("length", F.lit(0)).between(1, capacity)).isEmpty():
        raise SettingsError(f"every piece needs a length from 1 to {capacity}")
    assignments = _assign_bins(
        items.where(F.col("length") < capacity), capacity, group_size, fill_threshold
    )
    row = F.col("row").withField("sequence_id", F.coalesce("bin", "item"))
    row = row.withField("offset", F.coalesce("offset", F.lit(0)))
    return (
        indexed.join(assignments, "item", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
    )
