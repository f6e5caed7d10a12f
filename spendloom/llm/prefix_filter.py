"""Split oversized buckets of texts without losing matches, using prefix filtering (Xiao et al., 2008).

A bucket becomes oversized when many texts are moderately similar, such as pages built from one template. Shingles are
sorted in a global order, rarest first. The overlap of two texts cannot exceed either one's suffix starting at their
first shared shingle. This gives an upper bound on the size of a matching text, stored as ``reach``.

A pair's first shared shingle is either rare or frequent. The few texts containing a rare shingle form a new, small
bucket. For frequent shingles the original buckets are kept, but ``reach`` excludes all rare shingles and is usually too
small for any match. This runs once per text, on ids and hashes, regardless of how many buckets contain the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm import dart_minhash
from spendloom.llm.columns import (
    bounded_record_batches,
    map_batches,
    materialize_lookup,
)
from spendloom.operators.ranking import top_k_per_group
from spendloom.session import materialize

# A text's ``load`` is the fraction of a block it occupies, and two blocks are compared at a time.
MAX_TILE_LOAD = 2

_EPSILON = 1e-9


def _compute_overlap_bounds(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each text's ``size`` and its ``reach`` per rare ``shingle``. Frequent shingles are grouped under null."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in bounded_record_batches(batches):
            row_indices, hashes, weights = dart_minhash.build_shingle_sets(
                batch["text"], shingle_words
            )
            sizes = np.bincount(row_indices, weights).astype(np.int64)[row_indices]
            passthrough = {
                name: batch[name].take(row_indices) for name in ("node", "root", "load")
            }
            yield passthrough | {
                "size": sizes,
                "shingle": hashes.view(np.int64),
                "weight": weights,
            }

    shingles = map_batches(
        texts,
        extract_shingles,
        "node long, root long, load double, size long, shingle long, weight long",
    )
    # A shingle found in only one cluster cannot produce a new match, so it is treated as the rarest and dropped.
    spans_clusters = F.min("root") != F.max("root")
    shingle_stats = shingles.groupBy("shingle").agg(
        F.sum("load").alias("holders"), spans_clusters.alias("links")
    )
    is_rare = F.col("holders") <= MAX_TILE_LOAD
    rare_keys = [
        F.when(is_rare, F.col(name)).alias(name) for name in ("holders", "shingle")
    ]
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc_nulls_first("holders"), F.desc("shingle")
    )
    suffix_weight = F.sum("weight").over(suffix_window)
    size = F.col("size")
    return (
        shingles.join(materialize_lookup(shingle_stats.where("links")), "shingle")
        .groupBy("node", "root", "load", size, *rare_keys)
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "reach", F.floor(suffix_weight * (1 + 1 / threshold + _EPSILON)) - size
        )
        .where(F.col("reach") >= size * (threshold - _EPSILON))
        .drop("holders", "weight")
    )


def _filter_candidates(members: DataFrame) -> DataFrame:
    """Keep members compatible with the minimum ``size`` and maximum ``reach`` of the other clusters in their bucket."""
    by_cluster = members.groupBy("bucket", "root").agg(
        F.array(F.min("size"), -F.max("reach")).alias("bounds")
    )
    bounds = by_cluster.select(
        "bucket", "root", F.posexplode("bounds").alias("bound", "value")
    )
    top_two = top_k_per_group(bounds, ["bucket", "bound"], [F.asc("value")], 2, "rank")
    bucket_bounds = top_two.groupBy("bucket").agg(
        F.collect_list(F.struct("root", "bound", "value")).alias("best")
    )

    def min_over_other_clusters(bound: int) -> Column:
        others = F.filter(
            "best",
            lambda other: (other["bound"] == bound) & (other["root"] != F.col("root")),
        )
        return F.array_min(others["value"])

    is_candidate = (min_over_other_clusters(0) <= F.col("reach")) & (
        -min_over_other_clusters(1) >= F.col("size")
    )
    return (
        members.join(materialize_lookup(bucket_bounds), "bucket")
        .where(is_candidate)
        .drop("best")
    )


def split_buckets(
    oversized_buckets: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Split oversized buckets so that similar texts from different clusters that shared a bucket still share one.

    Bucket members with the same ``camp`` need not be compared. ``camp`` is the member's cluster, or null if it can only
    match a smaller text, since two such members can never match each other.
    """
    nodes = materialize_lookup(
        oversized_buckets.select("node", "root", "load").distinct()
    )
    bounds = materialize(
        _compute_overlap_bounds(texts.join(nodes, "node"), shingle_words, threshold)
    )
    is_rare = F.col("shingle").isNotNull()
    frequent_members = oversized_buckets.select("bucket", "node").join(
        bounds.where(~is_rare), "node"
    )
    rare_members = bounds.where(is_rare).withColumn("bucket", F.col("shingle"))
    members = materialize(
        _filter_candidates(frequent_members.unionByName(rare_members))
    )

    # Texts that share one rare shingle usually share many, so merge buckets that have the same minimum node.
    min_node = F.min("node").over(Window.partitionBy("shingle"))
    merged = (
        members.where(is_rare)
        .withColumn("bucket", F.xxhash64(min_node))
        .union(members.where(~is_rare))
    )
    exclusion_group = F.when(F.bool_or(F.col("reach") >= F.col("size")), F.col("root"))
    return merged.groupBy("bucket", "node", "root", "load").agg(
        exclusion_group.alias("camp")
    )
