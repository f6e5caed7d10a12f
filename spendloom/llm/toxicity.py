"""Toxicity scoring with a recurrent network, trained on a bounded sample and applied to every window of each text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm import window_network
from spendloom.llm.columns import batch_column, sanitize_text
from spendloom.llm.window_network import TrainingConfig, WindowNetwork
from spendloom.session import materialize

THRESHOLD = 0.3


def sample_training_data(
    docs: DataFrame, labels: DataFrame, texts_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Sample distinct texts and their ``toxic`` labels by hash, capping the text count and total bytes per label.

    Null labels are ignored. A document or text with conflicting labels is treated as toxic.
    """
    doc_labels = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(texts_per_label)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    sampled = materialize(
        sampled.withColumns({"key": F.xxhash64("text"), "size": F.octet_length("text")})
    )
    texts = (
        sampled.where(F.col("size") <= bytes_per_label)
        .groupBy("key", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("key"))
    within_budget = texts.withColumn("so_far", cumulative_bytes).where(
        F.col("so_far") <= bytes_per_label
    )
    return (
        sampled.select("key", "text")
        .join(F.broadcast(within_budget), "key")
        .select("text", "toxic")
        .distinct()
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 3000,
    bytes_per_label: int = 16 << 20,
    schedule: TrainingConfig = TrainingConfig(),
) -> WindowNetwork:
    """Train a network on the output of `sample_training_data`. The result is independent of input partitioning.

    With only one label present, every text scores close to that label; with no labels, close to 0.
    """
    sample = (
        sample_training_data(docs, labels, texts_per_label, bytes_per_label)
        .toArrow()
        .sort_by("text")
    )
    return window_network.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), schedule
    )


def _score(docs: DataFrame, network: WindowNetwork) -> Column:
    # Safe to broadcast: the hashed embedding tables fix the network's size at 17 MB.
    network_bc = docs.sparkSession.sparkContext.broadcast(network)
    return batch_column(
        lambda texts: pa.array(network_bc.value.score(texts)), sanitize_text(), "double"
    )


def score(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """Add a ``score`` column with each text's maximum window toxicity (0 to 1). Null, empty or blank text scores 0.

    Rows are scored independently, including duplicates, and empty input gives empty output. Texts are never
    truncated, so each must fit in a single task.
    """
    return docs.withColumn("score", _score(docs, network))


def filter_toxic_documents(
    docs: DataFrame, network: WindowNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose `score` is strictly below ``threshold``, with their columns unchanged."""
    return docs.where(_score(docs, network) < threshold)
