"""Extract collocations (phrases of strongly associated words) for each language.

A phrase with count ``a`` can be split in two at any word boundary. If the parts have counts ``l`` and ``r``, the
split scores ``a * a / (l * r)``: the product of each part's conditional probability given the other. A phrase's
score is its minimum split score. `spendloom.llm.phrase_counts` builds the count streams, and
`spendloom.llm.count_streams` joins them in suffix order for the right parts and in prefix order for the left parts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.errors import SettingsError
from spendloom.llm import stored
from spendloom.llm.count_streams import merge_join, prefix_order, suffix_order
from spendloom.llm.phrase_counts import frequent_phrases
from spendloom.operators.ranking import top_k_per_group

SCORE_SCALE = 1_000_000

_SCORE_COLUMNS = ("phrase", "a", "l", "r", "n", "score")
_SLICES_RANKED_TOGETHER = 64
_ARTIFACT_KIND = "phrase counts"


@dataclass(frozen=True)
class CollocationSettings:
    """Candidate phrases have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped as a fragment if a longer candidate accounts for at least ``fragment_percent`` of its
    occurrences. Each task joins about ``slice_phrases`` counts.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    slice_phrases: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.fragment_percent, self.slice_phrases) < 1
        ):
            raise SettingsError(
                "collocations need at least two words, and positive counts and shares"
            )


@dataclass(frozen=True)
class CountedCorpus:
    """Precomputed `frequent_phrases`, usable in place of the corpus with the same or stricter settings.

    Counting scans the corpus once per phrase length, while scoring needs only the counts. Reuse them when tuning
    thresholds.
    """

    counts: DataFrame
    max_words: int
    min_count: int

    @classmethod
    def of(
        cls, docs: DataFrame, settings: CollocationSettings = CollocationSettings()
    ) -> CountedCorpus:
        limits = settings.max_words, settings.min_count
        return cls(frequent_phrases(docs, *limits), *limits)

    def save(self, path: str) -> None:
        """Write the counts to a new directory at ``path``."""
        stored.write(
            self.counts,
            path,
            _ARTIFACT_KIND,
            max_words=self.max_words,
            min_count=self.min_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CountedCorpus:
        counts, metadata = stored.read(spark, path, _ARTIFACT_KIND)
        return cls(counts, **metadata)

    def under(self, settings: CollocationSettings) -> DataFrame:
        """Filter the counts to those that recounting the corpus with ``settings`` would produce."""
        if settings.max_words > self.max_words or settings.min_count < self.min_count:
            raise SettingsError(
                f"only phrases of up to {self.max_words} words seen {self.min_count} times are counted"
            )
        return self.counts.where(
            (F.col("length") <= settings.max_words) & (F.col("n") >= settings.min_count)
        )


# Documents with ``lang`` and ``text`` columns, or their precomputed phrase counts.
Corpus = DataFrame | CountedCorpus


def split_score(count: Column, left: Column, right: Column) -> Column:
    """Return a split's score in millionths, rounded down. The result is exact for counts below 10^16."""
    count, left, right = (
        column.cast("decimal(19,0)") for column in (count, left, right)
    )
    return F.call_function("div", count * count * SCORE_SCALE, left * right)


def _score_candidates(
    docs: Corpus, settings: CollocationSettings
) -> tuple[DataFrame, int]:
    counts = (
        docs.under(settings)
        if isinstance(docs, CountedCorpus)
        else CountedCorpus.of(docs, settings).counts
    )
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    max_words = settings.max_words
    num_slices = max(parallelism, math.ceil(counts.count() / settings.slice_phrases))
    counts = merge_join(
        counts, suffix_order(), max_words, num_slices, "endings", "extended_before"
    )
    counts = merge_join(
        counts, prefix_order(), max_words, num_slices, "beginnings", "extended_after"
    )
    count, length = F.col("n"), F.col("length")

    def score_split_at(position: Column) -> Column:
        left = F.col("beginnings")[position]
        right = F.col("endings")[length - position]
        return F.struct(
            split_score(count, left, right).alias("score"),
            position,
            left.alias("l"),
            right.alias("r"),
        )

    is_fragment = (
        100 * F.greatest("extended_before", "extended_after")
        >= settings.fragment_percent * count
    )
    min_split = F.array_min(
        F.transform(F.sequence(F.lit(1), length - 1), score_split_at)
    )
    candidates = counts.where((length >= 2) & ~is_fragment).withColumn("cut", min_split)
    score_cols = (
        count.alias("a"),
        "cut.l",
        "cut.r",
        F.col("beginnings")[0].alias("n"),
        "cut.score",
    )
    num_slices = (counts.agg(F.max("slice")).first()[0] or 0) + 1
    return candidates.select("slice", "lang", "phrase", *score_cols), num_slices


def score_phrases(
    docs: Corpus, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return one row per ``lang`` and non-fragment candidate ``phrase``, using the full ``text`` of all rows.

    ``a`` is the phrase count and ``n`` is the language's total word count. ``l``, ``r`` and ``score`` describe the
    lowest-scoring split, with ties going to the first. A null ``lang`` becomes ``und``. Null and empty texts are
    ignored, duplicate rows are counted each time, and empty input returns no rows. A text can be any length that
    fits in one task.
    """
    return _score_candidates(docs, settings)[0].drop("slice")


def top_collocations(
    docs: Corpus, k: int = 2000, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top ``k`` rows of `score_phrases` for each language, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by ascending byte order. Slices are ranked independently and then
    merged in a tree reduction, so no single task has to process all phrases of a language.
    """
    order_by = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored, num_slices = _score_candidates(docs, settings)
    top_k = top_k_per_group(scored, ["lang", "slice"], order_by, k, "rank")
    while num_slices > 1:
        num_slices = math.ceil(num_slices / _SLICES_RANKED_TOGETHER)
        top_k = top_k_per_group(
            top_k.withColumn("slice", F.col("slice") % num_slices),
            ["lang", "slice"],
            order_by,
            k,
            "rank",
        )
    return top_k.select("lang", "rank", *_SCORE_COLUMNS)
