"""Heuristic quality rules, run as a cascade that short-circuits at the first rule a text fails.

`plan_cascade` measures each rule's cost and selectivity on a sample and sorts the rules by rejections
per second. The order affects performance, but never whether a text is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.llm import arrays
from spendloom.llm.columns import (
    batch_column,
    bounded_record_batches,
    map_batches,
    sanitize_text,
    with_fields,
)
from spendloom.llm.text_measures import Measures

_BATCH_BYTES = 1 << 19
_PROFILING_TASKS = 4


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` maps a batch's measures to a boolean mask of the texts that fail."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 10)
REPEATED_PASSAGES = Rule(
    "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)

RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("doubled_words", lambda m: 100 * m["n_doubled_words"] > 35 * m["n_words"]),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 12 * m["n_words"]),
    Rule("few_letters", lambda m: 100 * m["n_letter_words"] < 60 * m["n_words"]),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's estimated rejection rate and CPU time per text."""

    rule: Rule
    selectivity: float
    seconds: float

    @property
    def rejections_per_second(self) -> float:
        return self.selectivity / max(self.seconds, 1e-12)


@dataclass(frozen=True)
class Cascade:
    """Rules in execution order, and the counts to ``report`` for every text, including rejected ones."""

    rules: Sequence[Rule]
    report: Sequence[str] = ()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        measures = Measures(text=texts)
        reported = measures.compute(self.report)
        active_rows = np.arange(len(texts))
        failed_rule = np.full(len(texts), len(self.rules))
        for rule_index, rule in enumerate(self.rules):
            if not len(active_rows):
                break
            rejected = rule.rejects(measures)
            failed_rule[active_rows[rejected]] = rule_index
            active_rows = active_rows[~rejected]
            measures = measures.where(~rejected)
        names = pa.array([*(rule.name for rule in self.rules), None], pa.string())
        return arrays.struct(
            **reported,
            kept=failed_rule == len(self.rules),
            rejected_by=names.take(failed_rule),
        )


def estimate_rules(
    sample: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> list[RuleEstimate]:
    """Profile each rule separately on ``sample``. Timings exclude the ``report`` counts, which are always computed."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for texts in (
            batch["text"] for batch in bounded_record_batches(batches, _BATCH_BYTES)
        ):
            base_measures = Measures(text=texts)
            base_measures.compute(report)
            for rule_index, rule in enumerate(rules):
                measures = base_measures.copy()
                start_time = time.thread_time()
                rejected = int(rule.rejects(measures).sum())
                seconds = time.thread_time() - start_time
                yield {
                    "rule": [rule_index],
                    "texts": [len(texts)],
                    "rejected": [rejected],
                    "seconds": [seconds],
                }

    texts = sample.select(sanitize_text().alias("text")).repartition(_PROFILING_TASKS)
    timings = map_batches(
        texts, profile, "rule int, texts long, rejected long, seconds double"
    )
    totals = timings.groupBy("rule").sum("texts", "rejected", "seconds").collect()
    stats = {
        rule_index: (rejected / n_texts, seconds / n_texts)
        for rule_index, n_texts, rejected, seconds in totals
    }
    return [
        RuleEstimate(rule, *stats.get(rule_index, (0.0, 0.0)))
        for rule_index, rule in enumerate(rules)
    ]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> Cascade:
    """Sort ``rules`` by rejections per second on about ``sample_size`` random documents, cheapest first on ties."""
    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    estimates = estimate_rules(sample, rules, report)
    estimates.sort(
        key=lambda estimate: (-estimate.rejections_per_second, estimate.seconds)
    )
    return Cascade([estimate.rule for estimate in estimates], report)


def apply_cascade(docs: DataFrame, cascade: Cascade) -> DataFrame:
    """Add the reported counts, ``kept``, and ``rejected_by`` (the first rule in the cascade that the text fails).

    Each text is evaluated independently and in full, so it must fit in one task. Null and empty texts have counts of 0,
    so the default rules reject them. Duplicate rows get the same result, and empty input gives empty output. A planned
    order depends on timings, so ``rejected_by`` can vary between runs if a text fails several rules; ``kept`` cannot.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in cascade.report),
            "kept boolean",
            "rejected_by string",
        ]
    )
    result = batch_column(cascade, sanitize_text(), schema, _BATCH_BYTES)
    return with_fields(docs, result, [*cascade.report, "kept", "rejected_by"])
