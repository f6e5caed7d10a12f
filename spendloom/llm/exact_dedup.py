"""Two-pass exact deduplication with a Bloom filter, using only built-in DataFrame functions.

The first pass counts hits on the cells of a blocked Bloom filter and keeps the cells hit at least twice. A text that
maps to any other cell is guaranteed to be unique and skips the shuffle in the second pass. Only the remaining
candidates (true duplicates plus about 0.1% of unique texts) are shuffled and compared by SHA-256.

The filter grows with the number of duplicated texts, up to ``max_broadcast_words``. Beyond about four duplicated
texts per filter word, the false positive rate rises and more unique texts are compared. Probing the filter never
requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.bloom import MAX_BROADCAST_WORDS, build_duplicate_filter
from spendloom.session import materialize

# Maximum number of salt buckets that the duplicates of one text are spread across.
_NUM_SALTS = 4096


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def split_unique(
    df: DataFrame, key: Column, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is guaranteed to be unique and rows that may be duplicates."""
    return build_duplicate_filter(df, key, max_broadcast_words).split(df, key)


def mark_duplicates(
    docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they match exactly, with null treated as empty. Exactly one row per group is kept: one
    with the largest ``doc_id``, even if that row is itself duplicated. A null ``doc_id`` sorts lowest. Texts are read
    once and hashed in full regardless of length. Empty input returns no rows.
    """
    hashed_df = materialize(
        docs.select(
            "doc_id",
            F.sha2(_text_or_empty(), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
            (F.spark_partition_id() % _NUM_SALTS).alias("salt"),
        )
    )
    unique_df, candidates_df = split_unique(
        hashed_df, F.col("text_sha256"), max_broadcast_words
    )
    digest_window = Window.partitionBy("text_sha256")
    groups_df = (
        candidates_df.groupBy("text_sha256", "salt")
        .agg(
            F.max(F.struct("doc_id", "row")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        .withColumn("keeper", F.max("keeper").over(digest_window))
        .withColumn("group_size", F.sum("group_size").over(digest_window))
    )
    marked_df = candidates_df.join(groups_df, ["text_sha256", "salt"]).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
    )
    singletons_df = unique_df.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    return marked_df.union(singletons_df.select(marked_df.columns))


def drop_duplicates(
    docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return the documents that `mark_duplicates` keeps, with all their columns. Empty input returns no rows.

    With map-side aggregation, each task shuffles only one row per text, however many duplicates there are.
    """
    unique_df, candidates_df = split_unique(docs, _text_or_empty(), max_broadcast_words)
    deduplicated_df = (
        candidates_df.select(
            F.sha2(_text_or_empty(), 256).alias("digest"),
            F.struct("*").alias("document"),
        )
        .groupBy("digest")
        .agg(F.max_by("document", F.struct("document.doc_id")).alias("document"))
    )
    return unique_df.union(deduplicated_df.select("document.*"))
