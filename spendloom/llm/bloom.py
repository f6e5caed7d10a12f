"""Blocked Bloom filters built from native DataFrame functions, used to prune most rows before a shuffle.

Each key hashes to one 64-bit word and sets one bit in each of its 16-bit lanes. A filter is folded (by word index
modulo its size) into at most ``max_words`` words of ten bytes each, so it can be broadcast regardless of table size.
There are no false negatives. The false positive rate is about 1% at 4 keys per word, 5% at 8, and nearly 100% at 60.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.session import materialize

MAX_BROADCAST_WORDS = 8_000_000

_LANES, _LANE_CELLS = 4, 16
_ROWS_PER_COUNTING_WORD = 2
# Words are broadcast in pages, because one row per word would take five times the memory of the word itself.
_PAGE_WORDS = 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with keys hashed into ``words`` words, folded into ``folded_words`` and stored in ``pages``."""

    pages: DataFrame
    words: int
    folded_words: int

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` is definitely absent and possible matches, without a shuffle."""
        pages = F.broadcast(self.pages)
        word_idx = _word_index(key, self.words) % self.folded_words
        matched_bits = pages["cells"][word_idx % _PAGE_WORDS].bitwiseAND(
            reduce(Column.bitwiseOR, _cell_masks(key))
        )
        might_contain = (pages["page"] == _page_index(word_idx)) & (
            F.bit_count(matched_bits) == _LANES
        )
        return df.join(pages, might_contain, "left_anti"), df.join(
            pages, might_contain, "left_semi"
        )


def build_key_filter(
    df: DataFrame, key: Column, max_words: int = MAX_BROADCAST_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every ``key`` in ``df``. Null is treated as a regular key."""
    num_words = max(1, min(df.count(), max_words))
    masks_df = df.select(
        _word_index(key, num_words).alias("word"),
        reduce(Column.bitwiseOR, _cell_masks(key)).alias("cells"),
    )
    return BloomFilter(_build_pages(masks_df, num_words), num_words, num_words)


def build_duplicate_filter(
    df: DataFrame, key: Column, max_words: int = MAX_BROADCAST_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every duplicate ``key`` in ``df``.

    Only bits set by at least two rows are kept, so only those contribute to the filter's size.
    """
    num_words = df.count() // _ROWS_PER_COUNTING_WORD + 1
    lanes = [
        F.shiftright("cells", _LANE_CELLS * lane).bitwiseAND((1 << _LANE_CELLS) - 1)
        for lane in range(_LANES)
    ]
    duplicate_masks_df = materialize(
        df.select(
            _word_index(key, num_words).alias("word"),
            F.array(_cell_masks(key)).alias("cells"),
        )
        .select("word", F.explode("cells").alias("cell"))
        .groupBy("word", "cell")
        .count()
        .where(F.col("count") > 1)
        .groupBy("word")
        .agg(F.bit_or("cell").alias("cells"))
        .where(F.least(*lanes) > 0)
    )
    folded_words = max(1, min(duplicate_masks_df.count(), max_words))
    return BloomFilter(
        _build_pages(duplicate_masks_df, folded_words), num_words, folded_words
    )


def _word_index(key: Column, num_words: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 4 * _LANES) % num_words


def _cell_masks(key: Column) -> list[Column]:
    """Return a single-bit mask per lane for ``key``, derived from the hash bits that `_word_index` does not use."""
    lane_offsets = [
        F.shiftright(F.xxhash64(key), 4 * lane).bitwiseAND(_LANE_CELLS - 1)
        for lane in range(_LANES)
    ]
    bit_positions = [
        (_LANE_CELLS * lane + offset).cast("int")
        for lane, offset in enumerate(lane_offsets)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]


def _page_index(word_idx: Column) -> Column:
    return F.floor(word_idx / _PAGE_WORDS)


def _build_pages(masks_df: DataFrame, folded_words: int) -> DataFrame:
    """OR together the ``cells`` masks by ``word`` modulo ``folded_words``, and group the words into pages."""
    word_idx = F.col("word") % folded_words
    words = [
        F.bit_or(F.when(word_idx % _PAGE_WORDS == i, F.col("cells")).otherwise(0))
        for i in range(_PAGE_WORDS)
    ]
    return materialize(
        masks_df.groupBy(_page_index(word_idx).alias("page")).agg(
            F.array(words).alias("cells")
        )
    )
