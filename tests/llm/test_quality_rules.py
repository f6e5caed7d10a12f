import re
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import quality_rules, queries
from spendloom.llm.quality_rules import RULES, Cascade, Rule
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    with_extra_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
CLEAN_TEXT = "one two three four five six seven eight nine ten"


def reference_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é# ", "\n", " ", "\r"]), max_size=40
        ),
        min_size=1,
    )
)
def test_counts_match_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    actual = Cascade([], COUNT_COLUMNS)(pa.array(texts)).to_pylist()
    assert [[row[name] for name in COUNT_COLUMNS] for row in actual] == [
        reference_counts(text) for text in texts
    ]


def plainly_kept(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = reference_counts(text)
    words = WORD_PATTERN.findall(text or "")
    n_lines = sum(map(bool, map(WORD_PATTERN.search, (text or "").split("\n"))))
    n_doubled = sum(first == second for first, second in zip(words, words[1:]))
    n_non_alpha = sum(not any(map(str.isalpha, word)) for word in words)
    limits = [
        (n_repeat_words, 20, n_words),
        (n_dup_lines, 50, n_lines),
        (n_doubled, 35, n_words),
    ]
    limits += [(n_symbols, 10, n_words), (n_non_alpha, 40, n_words)]
    within_limits = all(
        100 * count <= max_percent * total for count, max_percent, total in limits
    )
    return n_words >= 10 and 2 * n_words <= word_chars <= 12 * n_words and within_limits


def test_cascade_matches_reference_rules(spark, sample_documents):
    texts = [
        *(document["text"] for document in sample_documents.values()),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_docs_df(spark, texts)
    kept_flags = [
        row.kept
        for row in quality_rules.apply_cascade(
            docs_df, quality_rules.plan_cascade(docs_df)
        ).collect()
    ]
    assert kept_flags == list(map(plainly_kept, texts)) and len(set(kept_flags)) == 2


def test_each_rule_rejects_its_violation_regardless_of_order():
    cases = {
        CLEAN_TEXT: None,
        CLEAN_TEXT.removesuffix(" ten"): "too_short",
        f"{CLEAN_TEXT} {CLEAN_TEXT}": "repeated_passages",
        CLEAN_TEXT + "\nmenu" * 4: "repeated_lines",
        " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()): "doubled_words",
        f"{CLEAN_TEXT} a#b#": "many_symbols",
        "a b c d e f g h i j": "short_words",
        f"{CLEAN_TEXT} {'x' * 120}": "long_words",
        f"{CLEAN_TEXT} 11 22 33 44 55 66 77": "few_letters",
    }
    for rules in (RULES, RULES[::-1]):
        assert Cascade(rules)(pa.array(list(cases))).field(
            "rejected_by"
        ).to_pylist() == list(cases.values())


def test_rejected_texts_skip_later_rules():
    seen_texts = []

    def spy(metrics):
        seen_texts.extend(metrics["text"].to_pylist())
        return metrics["n_words"] < 0

    Cascade([quality_rules.TOO_SHORT, Rule("spy", spy)])(
        pa.array(["short", CLEAN_TEXT, ""])
    )
    assert seen_texts == [CLEAN_TEXT]


def test_rules_are_ordered_by_rejections_per_second(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.3
        while time.thread_time() < deadline:
            pass
        return metrics["n_words"] < 95

    never_rule = Rule("never", lambda m: m["n_words"] < 0)
    quick_rule = Rule("quick", lambda m: m["n_words"] < 60)
    rules = [never_rule, Rule("slow", slow_predicate), quick_rule]
    cascade = quality_rules.plan_cascade(
        make_docs_df(spark, ["w " * n for n in range(100)]), rules, ["n_words"]
    )
    assert [rule.name for rule in cascade.rules] == ["quick", "slow", "never"]


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = with_extra_columns(
        make_docs_df(spark, EDGE_CASE_TEXTS), "kept", "n_words"
    )
    rows = quality_rules.apply_cascade(
        docs_df.union(docs_df),
        quality_rules.plan_cascade(docs_df, report=COUNT_COLUMNS),
    ).collect()
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == [
        reference_counts(text) for text in EDGE_CASE_TEXTS
    ] * 2
    assert rows[0].kept is False
    empty_df = make_docs_df(spark, [])
    assert (
        quality_rules.apply_cascade(
            empty_df, quality_rules.plan_cascade(empty_df)
        ).collect()
        == []
    )


def test_verdicts_agree_with_quality_labels(spark, tables):
    verdicts = collect_by_doc_id(queries.quality_verdicts(spark, tables))
    assert not any(row.base_failed and row.kept for row in verdicts.values())
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (label["quality"], verdicts[label["doc_id"]].kept) for label in labels
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
