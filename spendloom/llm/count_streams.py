"""Sort-merge join of phrase counts to the counts of their prefixes, suffixes and extensions (Heafield et al., 2013).

Each phrase length has a stream of counts. In *prefix order* a phrase sorts after all of its prefixes and immediately
before its extensions. When the streams are merged in that order, with one cursor each, the cursors of the shorter
phrase lengths therefore always point to the prefixes of the current phrase. *Suffix order* reverses the words to find
the suffixes in the same way. No key lookups are needed.

Spark sorts the streams and range-partitions them into evenly sized *slices* with arbitrary boundaries, so the
phrases of a frequent word or language are spread over many tasks. A task holds only one batch and the entries at its
cursors. Only two values per stream cross a slice boundary, and they are propagated in a separate step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm import arrays
from spendloom.llm.columns import broadcast_if_small, map_batches
from spendloom.session import materialize


def prefix_order() -> Column:
    # The trailing space keeps "a" and its extensions contiguous, even if there is a word such as "a\x01".
    return F.when(F.col("length") > 0, F.concat("phrase", F.lit(" "))).otherwise("")


def suffix_order() -> Column:
    reversed_phrase = F.array_join(F.reverse(F.split("phrase", " ")), " ")
    return F.when(F.col("length") > 0, F.concat(reversed_phrase, F.lit(" "))).otherwise(
        ""
    )


def merge_streams(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[dict]:
    """Scan one sorted slice, adding each entry's prefix or suffix counts (``parts``) and maximum ``extension`` count.

    The cursors start at zero-count placeholders, which represent the entries left open by earlier slices. Entries
    still at a cursor when the slice ends are marked ``is_open``, since later slices may extend them.
    """
    open_entries = None
    for batch in filter(len, batches):
        if open_entries is None:
            placeholders = [{"length": length, "n": 0} for length in range(max_words)]
            open_entries = pa.RecordBatch.from_pylist(placeholders, batch.schema)
            extension = np.zeros(max_words, np.int64)
        entries = pa.concat_batches([open_entries, batch])
        length, n, extension = (
            entries["length"].to_numpy(),
            entries["n"].to_numpy(),
            np.pad(extension, (0, len(batch))),
        )
        in_stream = length == np.arange(max_words)[:, None]
        cursors = np.maximum.accumulate(in_stream * np.arange(len(entries)), axis=1)

        entry_idx, stream_idx = arrays.expand_group_indices(length)
        parts = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(length), n[cursors[stream_idx, entry_idx]]
        )
        nonempty = np.flatnonzero(length)
        np.maximum.at(extension, cursors[length[nonempty] - 1, nonempty], n[nonempty])

        is_open = np.isin(np.arange(len(entries)), cursors[: length[-1] + 1, -1])
        joined = pa.record_batch(
            _columns_by_name(entries)
            | {"parts": parts, "extension": extension, "is_open": is_open}
        )
        yield _columns_by_name(joined.filter(~is_open))
        open_entries = entries.filter(is_open)
        extension = extension[is_open]
    if open_entries is not None:
        yield _columns_by_name(joined.filter(is_open))


def _columns_by_name(batch: pa.RecordBatch) -> dict:
    return dict(zip(batch.column_names, batch.columns))


def _resolve_slice_boundaries(merged: DataFrame) -> DataFrame:
    """Return, per slice and stream, the placeholder's actual count and the open entry's maximum later extension."""
    is_placeholder = F.col("n") == 0
    boundaries = (
        merged.where(is_placeholder | F.col("is_open"))
        .groupBy("slice", "length")
        .agg(
            F.max(F.when(~is_placeholder, F.col("n"))).alias("open_count"),
            F.max(F.when(is_placeholder, F.col("extension"))).alias("owed"),
        )
    )
    preceding_slices = (
        Window.partitionBy("length")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_entry = F.when(
        F.col("open_count").isNotNull(), F.struct("slice", "open_count")
    )
    boundaries = boundaries.withColumn(
        "owner", F.last(open_entry, ignorenulls=True).over(preceding_slices)
    )
    # All slices up to the next open entry extend the same entry: the one left open just before the first of them.
    max_extension = F.max("owed").over(Window.partitionBy("length", "owner"))
    later_max = F.lead(max_extension).over(
        Window.partitionBy("length").orderBy("slice")
    )
    carried = boundaries.select(
        "slice",
        F.struct("length", "owner.open_count", later_max.alias("later")).alias(
            "carried"
        ),
    )
    return carried.groupBy("slice").agg(
        F.sort_array(F.collect_list("carried")).alias("carried")
    )


def merge_join(
    counts: DataFrame,
    sort_key: Column,
    max_words: int,
    num_slices: int,
    parts_col: str,
    extension_col: str,
) -> DataFrame:
    """Add sub-phrase counts and the maximum extension count to each phrase.

    ``counts`` must have ``lang``, ``phrase``, ``length`` and ``n`` columns, and a row for every sub-phrase.

    With `prefix_order`, element ``k`` of ``parts_col`` is the count of the phrase's first ``k`` words, and
    ``extension_col`` is the maximum count of the phrase with one word appended, or 0. With `suffix_order` they refer
    to its last ``k`` words and to one word prepended. ``slice`` is the id of the row's range partition.
    """
    counts = counts.drop("slice")
    keyed = counts.withColumn("key", sort_key)
    streams = (
        keyed.repartitionByRange(num_slices, "lang", "key")
        .sortWithinPartitions("lang", "key")
        .drop("key")
    )
    schema = f"{counts.schema.toNullable().toDDL()}, parts array<long>, extension long, is_open boolean"
    merged = map_batches(
        streams, lambda batches: merge_streams(batches, max_words), schema
    )
    merged = materialize(merged.withColumn("slice", F.spark_partition_id()))

    carried = F.col("carried")
    part_counts = F.transform(
        "parts",
        lambda n, length: F.when(n > 0, n).otherwise(carried[length]["open_count"]),
    )
    later_max = F.when(F.col("is_open"), carried[F.col("length")]["later"])
    return (
        merged.where(F.col("n") > 0)
        .join(
            broadcast_if_small(materialize(_resolve_slice_boundaries(merged))), "slice"
        )
        .select(
            *counts.columns,
            "slice",
            part_counts.alias(parts_col),
            F.greatest("extension", later_max).alias(extension_col),
        )
    )
