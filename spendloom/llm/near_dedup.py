"""Near-duplicate clustering: connected components of texts with high weighted shingle similarity.

1. Identical texts are deduplicated into one *node*. Each node's DartMinHash signature is split into bands, and nodes
   with a matching band share an LSH *bucket*.
2. Nodes are grouped by the lowest node they share a bucket with, and these neighbourhoods are compared exactly. This
   sends each text to at most two tiles and resolves nearly every bucket, regardless of the number of duplicates.
3. If a bucket still contains several clusters, the nodes outside its largest cluster are compared with all others.
   Oversized buckets are first split by `spendloom.llm.prefix_filter`, which preserves every edge.

Comparisons run on bounded-size groups (*tiles*), which return spanning edges rather than all pairs. Buckets are never
truncated: two similar texts that share a bucket always end up in one cluster, and every edge uses exact similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import arrays, bloom, dart_minhash, prefix_filter
from spendloom.llm.columns import (
    batch_column,
    broadcast_if_small,
    map_groups,
    materialize_lookup,
    sanitize_text,
)
from spendloom.llm.components import connected_components
from spendloom.llm.prefix_filter import MAX_TILE_LOAD
from spendloom.session import materialize

_SKETCH_BATCH_BYTES = 1 << 16
_EPSILON = 1e-12


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are near-duplicates if the weighted Jaccard similarity of their shingle counts is at least ``threshold``.

    A pair at the default threshold shares no bucket with probability ``(1 - 0.8 ** 5) ** 25``, 1 in 20,000.
    A block (half a tile) holds about ``block_texts`` texts or ``block_shingles`` shingles, whichever is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_texts: int = 400
    block_shingles: int = 400_000


def mark_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` (the lowest id in its cluster) and ``class_size``.

    Matching ignores case and the type of whitespace. Texts shorter than a shingle match only if their words are
    equal, so all null, empty and blank texts form one cluster. Duplicate rows are counted individually, and
    ``class_id`` is null only if all ids in the cluster are null. Empty input returns no rows. Each text must fit
    into a single task.
    """
    digests_df, clusters_df = _find_clusters(docs_df, similarity)
    return digests_df.join(broadcast_if_small(clusters_df), "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row with the lowest ``doc_id`` per `mark_near_duplicates` cluster, preserving all columns.

    Rows to drop are identified by id and digest. A Bloom filter then lets unique, retained rows bypass the join.
    Empty input returns no rows.
    """
    digests_df, clusters_df = _find_clusters(docs_df, similarity)
    is_canonical = F.col("has_keeper") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    members = (
        digests_df.groupBy("doc_id", "digest")
        .count()
        .join(broadcast_if_small(clusters_df), "digest")
    )
    duplicates_df = members.where(~is_canonical | (F.col("count") > 1))
    duplicates_df = materialize(
        duplicates_df.select(
            _join_key("doc_id", F.col("digest")), is_canonical.alias("stays")
        )
    )
    passthrough_df, candidates_df = _split_by_membership(docs_df, duplicates_df)
    retained_df = candidates_df.join(
        broadcast_if_small(duplicates_df.where("not stays")), "row_key", "left_anti"
    )
    return passthrough_df.union(retained_df.select("document.*"))


def _digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _join_key(doc_id: str, digest: Column) -> Column:
    """Build a null-safe composite join key. Including the id avoids the skew of joining duplicates on digest alone."""
    return F.struct(F.col(doc_id).alias("doc_id"), digest).alias("row_key")


def _split_by_membership(
    docs_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those definitely not in ``keys_df`` and possible matches, one ``document`` per ``row_key``."""
    unmatched_df, candidates_df = bloom.build_key_filter(
        keys_df, F.col("row_key.doc_id")
    ).split(docs_df, F.col("doc_id"))
    keyed_df = candidates_df.select(
        _join_key("doc_id", _digest()), F.struct("*").alias("document")
    )
    return unmatched_df, keyed_df.dropDuplicates(["row_key"])


def _lookup_node_texts(nodes_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Look up the ``text`` of each ``node`` from its first document. Duplicates are filtered out during the scan."""
    node_keys_df = materialize(
        nodes_df.select(_join_key("first_id", F.col("digest")), "node")
    )
    _, candidates_df = _split_by_membership(
        docs_df.select("doc_id", "text"), node_keys_df
    )
    matched_df = candidates_df.join(broadcast_if_small(node_keys_df), "row_key")
    return materialize(
        matched_df.select("node", sanitize_text("document.text").alias("text"))
    )


def _find_clusters(
    docs_df: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` of every document and the cluster of each digest, excluding single-document clusters."""
    sketches_df = materialize(
        docs_df.select("doc_id", _digest(), _sketch(similarity).alias("sketch"))
    )
    nodes_df = materialize(
        sketches_df.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    banded_df = nodes_df.select(
        "node", "sketch.load", F.explode("sketch.buckets").alias("bucket")
    )
    buckets_df = banded_df.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    members = materialize(
        banded_df.join(
            materialize_lookup(buckets_df.where("size > 1").drop("size")), "bucket"
        )
    )

    anchors_df = materialize(
        members.groupBy("node").agg(
            F.min("anchor").alias("anchor"), F.max("load").alias("load")
        )
    )
    texts = _lookup_node_texts(
        nodes_df.join(broadcast_if_small(anchors_df), "node", "left_semi"), docs_df
    )

    neighbourhoods_df = _neighbourhood_tiles(anchors_df)
    roots_df = connected_components(
        _links(neighbourhoods_df.withColumn("root", F.col("node")), texts, similarity)
    )
    unresolved_df = materialize(
        _unresolved_members(members, neighbourhoods_df, roots_df)
    )
    if not unresolved_df.isEmpty():
        edges_df = _links(
            _bucket_tiles(_split_oversized_buckets(unresolved_df, texts, similarity)),
            texts,
            similarity,
        )
        roots_df = connected_components(edges_df.union(roots_df))
    return sketches_df.select("doc_id", "digest"), materialize(
        _label_clusters(nodes_df, roots_df)
    )


def _sketch(similarity: SimilaritySettings) -> Column:
    """Compute each text's LSH ``buckets`` and its ``load``, the fraction of a block it occupies."""

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        shingles = dart_minhash.build_shingle_sets(texts, similarity.shingle_words)
        signatures = dart_minhash.compute_signatures(
            shingles, similarity.bands * similarity.band_rows
        )
        band_keys = dart_minhash.band_keys(signatures, similarity.bands)
        load = np.bincount(shingles.owner, shingles.weight) / similarity.block_shingles
        buckets = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), similarity.bands)
        return arrays.struct(
            buckets=buckets, load=load.clip(1 / similarity.block_texts, 1)
        )

    return batch_column(
        sketch_batch,
        sanitize_text(),
        "buckets array<long>, load double",
        _SKETCH_BATCH_BYTES,
    )


def _with_root(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(roots_df), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _neighbourhood_tiles(anchors_df: DataFrame) -> DataFrame:
    """Assign one tile per neighbourhood. Oversized ones are hash-partitioned with two seeds so their tiles overlap."""
    sizes_df = (
        anchors_df.groupBy("anchor")
        .agg(F.ceil(F.sum("load")).alias("tiles"))
        .where(F.col("tiles") > MAX_TILE_LOAD)
    )
    salts = [
        F.pmod(F.xxhash64("node", F.lit(seed)), F.coalesce("tiles", F.lit(1)))
        for seed in range(2)
    ]
    tile_ids = F.array_distinct(F.array([F.xxhash64("anchor", salt) for salt in salts]))
    return anchors_df.join(materialize_lookup(sizes_df), "anchor", "left").select(
        "node", tile_ids.alias("tiles")
    )


def _unresolved_members(
    members: DataFrame, neighbourhoods_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return the members of buckets whose nodes span several clusters and were not all compared in one tile."""
    lookup_df = materialize_lookup(
        _with_root(neighbourhoods_df, roots_df).select(
            "node", "root", F.col("tiles")[0].alias("tile")
        )
    )
    members = members.join(lookup_df, "node")
    is_unresolved = (F.min("root") != F.max("root")) & (F.min("tile") != F.max("tile"))
    buckets_df = members.groupBy("bucket").agg(
        is_unresolved.alias("is_open"),
        (F.sum("load") > MAX_TILE_LOAD).alias("is_crowded"),
    )
    return members.join(materialize_lookup(buckets_df.where("is_open")), "bucket").drop(
        "anchor", "tile", "is_open"
    )


def _split_oversized_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Split buckets larger than a tile and add ``camp``, a group whose members need no comparison with each other."""
    oversized_df = members.where("is_crowded")
    regular_df = members.where("not is_crowded").select(
        "bucket", "node", "root", "load", F.col("root").alias("camp")
    )
    if oversized_df.isEmpty():
        return regular_df
    split_df = prefix_filter.split_buckets(
        oversized_df, texts, similarity.shingle_words, similarity.threshold
    )
    return materialize(regular_df.unionByName(split_df))


def _bucket_tiles(members: DataFrame) -> DataFrame:
    """Partition each bucket into blocks and pair them into tiles, skipping pairs within its largest ``camp``."""
    group_loads_df = members.groupBy("bucket", "camp").agg(F.sum("load").alias("load"))
    layout_df = group_loads_df.groupBy("bucket").agg(
        F.max_by("camp", "load").alias("main_camp"),
        F.ceil(F.max("load")).alias("main_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
    )
    is_main = F.col("camp").eqNullSafe(F.col("main_camp"))
    n_main = F.col("main_blocks")
    n_other = F.col("other_blocks")
    block = F.when(is_main, n_other + F.pmod(F.xxhash64("node"), n_main)).otherwise(
        F.pmod(F.xxhash64("node"), n_other)
    )
    paired_blocks = F.sequence(
        F.lit(0).cast("long"), F.when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    tile_ids = F.transform(
        F.array_remove(paired_blocks, block),
        lambda paired_block: F.xxhash64(
            "bucket", F.least(block, paired_block), F.greatest(block, paired_block)
        ),
    )
    return members.join(
        materialize_lookup(layout_df.where(n_other > 0)), "bucket"
    ).select("node", "root", tile_ids.alias("tiles"))


def _links(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare the nodes within each tile and return an edge from each ``root`` to the lowest root connected to it."""

    def compute_tile_edges(tile: pa.Table) -> dict:
        roots = tile["root"].to_numpy()
        shingles = dart_minhash.build_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        adjacency = (
            dart_minhash.pairwise_jaccard(shingles) >= similarity.threshold - _EPSILON
        ) | (roots[:, None] == roots)
        labels, prev_labels = roots, None
        while not np.array_equal(labels, prev_labels):
            labels, prev_labels = (
                np.where(adjacency, labels, roots.max()).min(axis=1),
                labels,
            )
        return {"node": roots[labels < roots], "lower": labels[labels < roots]}

    # Explode tiles after the join so that the join shuffles each text only once.
    tiled_df = texts.join(members.hint("merge"), "node").select(
        F.explode("tiles").alias("tile"), "root", "text"
    )
    return map_groups(tiled_df, ["tile"], compute_tile_edges, "node long, lower long")


def _label_clusters(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``has_keeper`` (true for the canonical text) for each ``digest``."""
    nodes_df = _with_root(nodes_df.drop("sketch"), roots_df)
    canonical = F.min(F.struct(F.isnull("first_id"), "first_id", "node"))
    clusters_df = nodes_df.groupBy("root").agg(
        canonical.alias("keeper"), F.sum("copies").alias("class_size")
    )
    return nodes_df.join(
        materialize_lookup(clusters_df.where("class_size > 1")), "root"
    ).select(
        "digest",
        F.col("keeper.first_id").alias("class_id"),
        "class_size",
        (F.col("node") == F.col("keeper.node")).alias("has_keeper"),
    )
