"""Compressed storage for a corpus's token ids, in ascending ``doc_id`` order.

    frequencies/  the frequency table used to encode every block: one row per token id
    blocks/       one file per shard (a range of documents); one row per block, with its document ids, document
                  lengths and binary payload (see `spendloom.llm.rans`)
    shards/       each shard's offset in the global token stream; written last, so it marks the store as complete

Parquet is only the container format. It lets Spark's committer discard the output of failed tasks and lets readers
skip blocks by ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.llm import arrays, rans
from spendloom.llm.columns import (
    batch_column,
    bounded_batches,
    broadcast_if_small,
    map_batches,
    sum_partition_counts,
    sanitize_text,
)
from spendloom.llm.tokenization import TOKEN_ID_DTYPE, HuggingFaceTokenizer, unpacked
from spendloom.session import new_scratch_path

BLOCK_TOKENS = 1 << 20

_BLOCKS_SCHEMA = (
    "shard int, start_in_shard long, n_tokens long, first_doc_id long, last_doc_id long,"
    " doc_ids array<long>, doc_tokens array<long>, payload binary"
)
# Payloads are already compressed, and large enough that the writer must check its buffer size after every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: HuggingFaceTokenizer,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to the new directory ``path``.

    Null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort first; rows with duplicate ids are
    all stored, ordered by content hash. Documents are never split across blocks. A block holds at most
    ``block_tokens`` tokens unless a single document is longer, in which case that document must fit in a single
    task. Empty input produces a readable, empty store.
    """
    spark = docs.sparkSession
    vocab_size = max(tokenizer.size, end_id + 1)
    dtype = np.dtype("<u2") if vocab_size <= 1 << 16 else TOKEN_ID_DTYPE
    tokenized = _tokenize(docs, tokenizer, end_id, dtype)

    frequencies = rans.scale_counts(_count_ids(tokenized, vocab_size, dtype))
    frequency_table = pa.table({"id": np.arange(vocab_size), "frequency": frequencies})
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    sort_keys = ["doc_id", F.xxhash64("ids")]
    sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = _encode_shards(sorted_docs, rans.Codec(frequencies), dtype, block_tokens)
    blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")

    # An unpartitioned window is safe here because there is only one row per file.
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shards.withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(preceding), F.lit(0))
    ).write.parquet(f"{path}/shards")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``ids``.

    ``doc_ids`` selects an inclusive range; only the blocks and segments that overlap it are decoded.
    A corrupt block fails the read.
    """
    frequencies = (
        spark.read.parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("id")["frequency"]
        .to_numpy()
    )
    codec_bc = spark.sparkContext.broadcast(rans.Codec(frequencies))

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            block_doc_ids = block["doc_ids"].values
            doc_lengths = block["doc_tokens"].values.to_numpy()
            doc_slice = (
                slice(0, len(block_doc_ids))
                if doc_ids is None
                else _positions_between(block_doc_ids, *doc_ids)
            )
            offsets = arrays.lengths_to_offsets(doc_lengths)[
                doc_slice.start : doc_slice.stop + 1
            ]
            ids = codec_bc.value.decode(
                block["payload"].as_py(), offsets[0], offsets[-1]
            )
            yield {
                "doc_id": block_doc_ids[doc_slice],
                "start": block["start"].as_py() + offsets[:-1],
                "n_tokens": doc_lengths[doc_slice],
                "ids": arrays.to_binary_array(ids, offsets - offsets[0]),
            }

    blocks = _read_blocks(spark, path)
    if doc_ids is not None:
        blocks = blocks.where(
            (F.col("last_doc_id") >= doc_ids[0]) & (F.col("first_doc_id") <= doc_ids[1])
        )
    shards = broadcast_if_small(
        spark.read.parquet(f"{path}/shards").select("shard", "start")
    )
    blocks_with_offsets = blocks.join(shards, "shard").select(
        (F.col("start") + F.col("start_in_shard")).alias("start"),
        "doc_ids",
        "doc_tokens",
        "payload",
    )
    return map_batches(
        blocks_with_offsets,
        decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _positions_between(doc_ids: pa.Array, first: int, last: int) -> slice:
    non_null = doc_ids.drop_null().to_numpy()
    return slice(
        doc_ids.null_count + non_null.searchsorted(first),
        doc_ids.null_count + non_null.searchsorted(last, "right"),
    )


def _tokenize(
    docs: DataFrame, tokenizer: HuggingFaceTokenizer, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Tokenize once and persist to shared storage, since counting, range sampling and sorting all read the ids."""
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer_bc.value(texts, end_id)
        return arrays.to_binary_array(ids.astype(dtype), offsets)

    df = docs.select(
        F.col("doc_id").cast("long"),
        batch_column(tokenize, sanitize_text(), "binary").alias("ids"),
    )
    scratch_path = new_scratch_path(spark, "token-ids")
    df.write.parquet(scratch_path, compression="zstd")
    return spark.read.schema(df.schema).parquet(scratch_path)


def _count_ids(tokenized: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for packed in (
            packed for batch in batches for packed in bounded_batches(batch["ids"])
        ):
            counts += np.bincount(unpacked(packed, dtype)[0], minlength=vocab_size)
        return counts

    return sum_partition_counts(tokenized.select("ids"), count_partition, (vocab_size,))


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream of documents into blocks with at most ``block_bytes`` of token ids."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        blocks = [
            rows[span]
            for span in arrays.slices_by_size(
                pc.binary_length(rows["ids"]).to_numpy(), block_bytes
            )
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _encode_shards(
    sorted_docs: DataFrame, codec: rans.Codec, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    codec_bc = sorted_docs.sparkSession.sparkContext.broadcast(codec)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        start = 0
        for docs in _group_into_blocks(batches, block_tokens * dtype.itemsize):
            ids, offsets = unpacked(docs["ids"], dtype)
            yield {
                "shard": [TaskContext.get().partitionId()],
                "start_in_shard": [start],
                "n_tokens": [len(ids)],
                "first_doc_id": [pc.min(docs["doc_id"]).as_py()],
                "last_doc_id": [pc.max(docs["doc_id"]).as_py()],
                "doc_ids": [docs["doc_id"].to_pylist()],
                "doc_tokens": [np.diff(offsets)],
                "payload": [codec_bc.value.encode(ids)],
            }
            start += len(ids)

    return map_batches(sorted_docs, encode_partition, _BLOCKS_SCHEMA)
