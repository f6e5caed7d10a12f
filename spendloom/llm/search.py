"""Exact top-k search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

The posting lists of a query's terms are scanned in descending impact order. A document's lower bound is its score so
far, and its upper bound adds the next impact of every list that could still contain it. The scan continues until every
document either cannot reach the k-th highest lower bound or has equal lower and upper bounds, so membership, ties and
scores are all exact.

Each task processes its shards sequentially, using the k-th best score so far as the pruning threshold for the next
shard. Only documents that meet the threshold are emitted. Queries are broadcast in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.errors import SettingsError
from spendloom.llm import arrays
from spendloom.llm.columns import map_batches
from spendloom.llm.impact_index import (
    ALL_DOCUMENTS_TERM,
    POSTING_DTYPE,
    ImpactIndex,
    extract_terms,
)
from spendloom.llm.tokenization import unpacked
from spendloom.operators.ranking import top_k_per_group
from spendloom.session import materialize, new_scratch_path
from spendloom.sources.tables import Table

QUERY_BLOCK_BYTES = 32 << 20

# Per-term overhead in a query block, excluding the term's text.
_TERM_BYTES = 32
_HITS_SCHEMA = "query long, doc_id long, score long"
_READ_GROWTH = 3


class ShardResult(NamedTuple):
    """A shard's top ``documents``, their ``scores``, and the number of postings read to find them."""

    documents: np.ndarray
    scores: np.ndarray
    entries_read: int


@dataclass(frozen=True)
class Shard:
    """Posting lists as a ragged array, sorted by descending impact. ``least`` is each document's minimum impact."""

    documents: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray
    least: np.ndarray

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, bar: int = 1
    ) -> ShardResult:
        """Return the top ``k`` documents scoring at least ``bar`` over ``list_ids``, breaking ties by document order.

        A posting list is *open* for a document until its head drops below that document's minimum impact. The upper
        bound adds the heads of all open lists and subtracts those where the document was already seen. Only those
        postings are tracked, so working memory scales with the postings read, regardless of the number of query terms.
        """
        cursors = self.offsets[list_ids]
        ends = self.offsets[list_ids + 1]
        min_impacts = np.maximum(self.least, 1)
        lower = np.zeros(len(min_impacts), np.int64)
        is_candidate = np.ones(len(min_impacts), bool)
        candidates = np.arange(len(min_impacts))
        read_size = k
        seen_docs = seen_lists = np.zeros(0, np.int64)
        while True:
            heads = np.where(
                cursors < ends, self.impacts[np.minimum(cursors, ends - 1)], 0
            )
            head_scores = weights * heads
            head_order = np.argsort(heads)
            n_closed = np.searchsorted(heads[head_order], min_impacts[candidates])
            still_open = np.flatnonzero(
                is_candidate[seen_docs] & (heads[seen_lists] >= min_impacts[seen_docs])
            )
            seen_docs = seen_docs[still_open]
            seen_lists = seen_lists[still_open]
            upper = lower.copy()
            upper[candidates] += (
                head_scores.sum()
                - arrays.lengths_to_offsets(head_scores[head_order])[n_closed]
            )
            np.subtract.at(upper, seen_docs, head_scores[seen_lists])

            if len(candidates) >= k:
                bar = max(bar, np.partition(lower[candidates], -k)[-k])
            is_candidate[candidates] = can_qualify = upper[candidates] >= bar
            candidates = candidates[can_qualify]
            open_counts = np.zeros(len(list_ids), np.int64)
            open_counts[head_order] = np.bincount(
                n_closed[can_qualify], minlength=len(list_ids) + 1
            ).cumsum()[:-1]
            needs_read = open_counts > np.bincount(
                seen_lists[is_candidate[seen_docs]], minlength=len(list_ids)
            )
            if not needs_read.any():
                top_docs = candidates[np.argsort(-lower[candidates], kind="stable")[:k]]
                return ShardResult(
                    top_docs,
                    lower[top_docs],
                    int((cursors - self.offsets[list_ids]).sum()),
                )

            lengths = np.minimum(read_size, ends - cursors) * needs_read
            term_indices, positions = arrays.expand_group_indices(lengths)
            posting_indices = cursors[term_indices] + positions
            documents = self.documents[posting_indices]
            np.add.at(
                lower, documents, weights[term_indices] * self.impacts[posting_indices]
            )
            seen_docs = np.append(seen_docs, documents)
            seen_lists = np.append(seen_lists, term_indices)
            cursors = cursors + lengths
            read_size = read_size * _READ_GROWTH


@dataclass(frozen=True)
class _QueryBlock:
    """A block of ``queries``, stored as a ragged array of indices into the distinct ``terms`` and their ``weights``."""

    queries: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    terms: pa.Array
    weights: np.ndarray

    def search(self, shards: Iterator[pa.RecordBatch], k: int) -> Iterator[dict]:
        top_scores = [np.zeros(0, np.int64)] * len(self.queries)
        for batch in shards:
            (documents, offsets), (impacts, _) = (
                unpacked(batch[name], POSTING_DTYPE)
                for name in ("documents", "impacts")
            )
            shard = Shard(documents, impacts, offsets, least=impacts[: offsets[1]])
            list_ids, hits = (
                pc.index_in(self.terms, batch["term"]).fill_null(0).to_numpy(),
                [],
            )
            for query_index, scores in enumerate(top_scores):
                term_ids = self.places[
                    self.offsets[query_index] : self.offsets[query_index + 1]
                ]
                term_ids = term_ids[
                    (list_ids[term_ids] > 0) & (self.weights[term_ids] > 0)
                ]
                hits.append(
                    shard.best(
                        list_ids[term_ids],
                        self.weights[term_ids],
                        k,
                        scores[0] if len(scores) == k else 1,
                    )
                )
                top_scores[query_index] = np.sort(np.append(scores, hits[-1].scores))[
                    -k:
                ]
            yield {
                "query": np.repeat(
                    self.queries, [len(result.scores) for result in hits]
                ),
                "doc_id": batch["doc_ids"][0].values.take(
                    np.concatenate([result.documents for result in hits])
                ),
                "score": np.concatenate([result.scores for result in hits]),
            }


def _batch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into one batch per shard. The input must be sorted by shard."""

    def split_runs() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
            yield from (
                batch[start:stop]
                for start, stop in zip(starts, [*starts[1:], len(batch)])
            )

    return (
        pa.concat_batches(list(parts))
        for _, parts in groupby(split_runs(), lambda run: run["shard"][0].as_py())
    )


def _search_block(index: ImpactIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each shard's top-``k`` candidates for a block of queries that is small enough to broadcast."""
    spark = queries.sparkSession
    query_table = queries.select("query", "terms").toArrow()
    flat_terms, offsets = arrays.flatten(query_table["terms"].combine_chunks())
    terms, term_ids = arrays.distinct(flat_terms)
    terms_df = spark.createDataFrame(
        pa.table({"term": [ALL_DOCUMENTS_TERM, *terms.to_pylist()]})
    )
    posting_lists = index.lists.join(F.broadcast(terms_df), "term", "left_semi")

    term_weights = (
        posting_lists.groupBy("term")
        .agg(index.weight(F.sum("size")).alias("weight"))
        .toArrow()
    )
    weights = (
        term_weights["weight"]
        .take(pc.index_in(terms, term_weights["term"]))
        .fill_null(0)
        .to_numpy()
    )
    block = spark.sparkContext.broadcast(
        _QueryBlock(query_table["query"].to_numpy(), term_ids, offsets, terms, weights)
    )
    by_shard = posting_lists.repartition("shard").sortWithinPartitions("shard", "term")
    return map_batches(
        by_shard,
        lambda batches: block.value.search(_batch_by_shard(batches), k),
        _HITS_SCHEMA,
    )


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int = 50,
    key: str = "item_id",
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each query's full ``text``, as ``key``, ``rank``, ``doc_id`` and ``score``.

    The score is the sum of weight times impact over the query's distinct terms, and only positive scores are returned.
    Ties are broken by ascending ``doc_id``, nulls last. Rows with the same key, including null, form one query, so
    duplicate rows have no effect. A query without terms, an empty index or an empty query table produces no rows.
    """
    if k < 1:
        raise SettingsError("a search must ask for at least one document")
    query_terms = materialize(
        queries.select(
            F.col(key).alias("key"), F.explode(extract_terms()).alias("term")
        )
        .distinct()
        .groupBy("key")
        .agg(
            F.collect_list("term").alias("terms"),
            F.sum(F.octet_length("term") + _TERM_BYTES).alias("bytes"),
        )
        .withColumn("query", F.monotonically_increasing_id())
    )
    n_blocks = math.ceil(
        (query_terms.agg(F.sum("bytes")).first()[0] or 0) / block_bytes
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = Table(
        query_terms.sparkSession,
        new_scratch_path(query_terms.sparkSession, "hits"),
        f"{_HITS_SCHEMA}, rank long",
    )
    for block_index in range(n_blocks):
        block = query_terms.where(
            F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block_index
        )
        if not block.isEmpty():
            ranked.append(
                top_k_per_group(
                    _search_block(index, block, k), ["query"], order, k, "rank"
                )
            )
    hits = ranked.read().join(query_terms.select("query", "key"), "query")
    return hits.select(
        F.col("key").alias(key), F.col("rank").cast("int"), "doc_id", "score"
    )
