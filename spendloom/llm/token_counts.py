"""Count byte-level BPE tokens with finite-state transducers, without materializing the tokens.

The tokenizer is compiled to two deterministic transducers: `spendloom.llm.splitter` marks piece boundaries, and
`spendloom.llm.merge_transducer` emits token counts. Both are vectorized across all chunks of a batch, and
`spendloom.llm.prefix_scan` composes the per-chunk state maps.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.llm import arrays, prefix_scan
from spendloom.llm.byte_vocabulary import ByteVocabulary
from spendloom.llm.columns import WorkerCachedBase, batch_column, sanitize_text
from spendloom.llm.merge_transducer import END, STARTS_PIECE, MergeTransducer
from spendloom.llm.splitter import PreTokenizer


class TokenCounter(WorkerCachedBase):
    """Counts tokens, matching the ``tokenizers`` library for the file at ``path``. Executors do not need the file.

    A special token in the text counts as one token, and no special tokens are added. A worker resets its state
    cache once it has compiled more than ``max_states`` states.
    """

    def __init__(self, path: str, max_states: int = 400_000) -> None:
        self._vocabulary = ByteVocabulary(path)
        self._max_states = max_states

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokenizer, merge_transducer = self._machines
        merge_transducer.trim()
        segments, segment_offsets, is_special = self._vocabulary.cut_at_specials(texts)
        data, offsets = arrays.buffers(segments)
        symbols = data | pre_tokenizer.piece_starts(segments) * np.uint16(STARTS_PIECE)
        chunks, chunk_offsets = prefix_scan.split_into_chunks(symbols, offsets, END)
        _, cumulative_counts = prefix_scan.scan(merge_transducer.step, chunks)
        counts = np.where(is_special, 1, np.diff(cumulative_counts[chunk_offsets]))
        return pa.array(arrays.group_sums(counts, segment_offsets))

    @cached_property
    def _machines(self) -> tuple[PreTokenizer, MergeTransducer]:
        return PreTokenizer(), MergeTransducer(self._vocabulary, self._max_states)


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count (0 for null or empty text), without a shuffle.

    Rows are counted independently, including duplicates, and empty input gives empty output. Texts are never
    truncated, so each must fit in a single task.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(counter)
    return docs.withColumn(
        "n_tokens",
        batch_column(lambda texts: counter_bc.value(texts), sanitize_text(), "long"),
    )
