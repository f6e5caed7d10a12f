"""An inverted index with impact-ordered posting lists, split into shards of bounded text size.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A term's *impact* in a
document is the term-frequency saturation component of BM25, stored in integer millionths so that scores sum exactly
in any order. Shards are built within each partition, without a shuffle, and posting lists are bounded by shard size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.errors import SettingsError
from spendloom.llm import arrays, stored
from spendloom.llm.columns import (
    batch_column,
    bounded_record_batches,
    map_batches,
    enumerate_shards,
    sum_partition_counts,
    sanitize_text,
)
from spendloom.session import materialize

SHARD_BYTES = 8 << 20
# Postings refer to documents by shard-local index. Both indices and impacts are packed as this dtype.
POSTING_DTYPE = np.dtype("<i4")

# Sentinel term for the row that lists every document in a shard, each with its impact at a term frequency of 1.
ALL_DOCUMENTS_TERM = ""

_IS_TERM_BYTE = arrays.byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_ARTIFACT_KIND = "impact index"
_POSTINGS_SCHEMA = "shard long, term string, size int, documents binary, impacts binary, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term-frequency saturation ``k1`` in tenths and length normalization ``b`` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise SettingsError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def norms(
        self, lengths: np.ndarray, total_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length norm, in percent of the mean. The intermediate product may exceed 64 bits."""
        scaled_lengths = (
            lengths.astype(object)
            * (self.b_percent * total_docs)
            // max(total_terms, 1)
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class ImpactIndex:
    """Posting ``lists``, one row per ``shard`` and ``term``, and the number of ``documents`` with at least one term."""

    lists: DataFrame
    documents: int

    def save(self, path: str) -> None:
        """Write the index to the new directory ``path`` for use in later sessions."""
        stored.write(self.lists, path, _ARTIFACT_KIND, documents=self.documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImpactIndex:
        """Load a saved index. Searching it does not read the source documents."""
        posting_lists, metadata = stored.read(spark, path, _ARTIFACT_KIND)
        return cls(posting_lists, **metadata)

    def weight(self, doc_freq: Column) -> Column:
        """Return the inverse document frequency, in integer thousandths, of a term found in ``doc_freq`` documents."""
        return F.floor(
            1000 * F.log(F.lit(2.0 * self.documents + 2) / (2 * doc_freq + 1))
        )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split a batch of texts into a ragged array of terms, returned as values and offsets."""
    data, offsets = arrays.buffers(pc.ascii_lower(texts))
    terms, starts = arrays.split_runs(data, offsets, _IS_TERM_BYTE)
    return terms, np.searchsorted(starts, offsets)


def extract_terms(text: Column | str = "text") -> Column:
    """Return all terms in the text, including duplicates. Null text yields an empty array."""

    def to_term_lists(texts: pa.Array) -> pa.Array:
        terms, offsets = split_terms(texts)
        return pa.LargeListArray.from_arrays(offsets, terms)

    return batch_column(to_term_lists, sanitize_text(text), "array<string>")


def _corpus_size(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(2, np.int64)
    for batch in bounded_record_batches(batches):
        data, offsets = arrays.buffers(batch["text"])
        lengths = np.diff(
            np.searchsorted(arrays.run_starts(_IS_TERM_BYTE[data], offsets), offsets)
        )
        totals += np.count_nonzero(lengths), lengths.sum()
    return totals


def _build_posting_lists(
    shard: pa.RecordBatch, scoring: Bm25, total_docs: int, total_terms: int
) -> dict:
    """Build the posting lists for one shard. Documents are indexed in ``doc_id`` order, which also breaks ties."""
    shard, num_docs = shard.sort_by("doc_id"), len(shard)
    occurrences, offsets = split_terms(shard["text"])
    terms, term_idx = arrays.distinct(occurrences)
    pairs, term_freqs = np.unique(
        term_idx.astype(np.int64) * num_docs + arrays.owners(offsets),
        return_counts=True,
    )
    term_idx, doc_idx = np.divmod(pairs, num_docs)
    norms = scoring.norms(np.diff(offsets), total_docs, total_terms)
    # Impacts are below 2^20, so term, descending impact and document can be packed into one sort key.
    max_impact = (1 << 20) - 1
    keys = np.sort(
        (term_idx << 20 | max_impact - scoring.impacts(term_freqs, norms[doc_idx]))
        * num_docs
        + doc_idx
    )
    rank, doc_idx = np.divmod(keys, num_docs)

    sizes = np.append(num_docs, np.bincount(term_idx))
    postings = np.append(np.arange(num_docs), doc_idx), np.append(
        scoring.impacts(1, norms), max_impact - (rank & max_impact)
    )
    doc_ids = pa.LargeListArray.from_arrays(
        np.append(0, np.full(len(sizes), num_docs)), shard["doc_id"]
    )
    packed = [
        arrays.to_binary_array(
            values.astype(POSTING_DTYPE), arrays.lengths_to_offsets(sizes)
        )
        for values in postings
    ]
    all_terms = pa.concat_arrays([pa.array([ALL_DOCUMENTS_TERM], terms.type), terms])
    return {
        "term": all_terms,
        "size": sizes,
        "documents": packed[0],
        "impacts": packed[1],
        "doc_ids": doc_ids,
    }


def build_index(
    docs: DataFrame, scoring: Bm25 = Bm25(), shard_bytes: int = SHARD_BYTES
) -> ImpactIndex:
    """Index the full text of every document and materialize the index on shared storage for reuse across searches.

    Each row is a separate document, even if it is a duplicate or its ``doc_id`` is null. Null and empty texts have
    no terms and are not counted. A text longer than ``shard_bytes`` gets its own shard and must fit in one task.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    total_docs, total_terms = sum_partition_counts(
        texts.select("text"), _corpus_size, (2,)
    ).tolist()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard_id, shard in enumerate_shards(batches, shard_bytes):
            posting_lists = _build_posting_lists(
                shard, scoring, total_docs, total_terms
            )
            yield {
                "shard": np.full(len(posting_lists["term"]), shard_id),
                **posting_lists,
            }

    return ImpactIndex(
        materialize(map_batches(texts, index_partition, _POSTINGS_SCHEMA)), total_docs
    )
