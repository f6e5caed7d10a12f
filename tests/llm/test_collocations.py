import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendloom.errors import SettingsError
from spendloom.llm import collocations, count_streams, phrase_counts
from spendloom.llm.collocations import CollocationSettings, CountedCorpus
from spendloom.sources.schemas import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, with_extra_columns


def make_multilingual_df(spark, rows):
    return create_local_df(
        spark,
        "lang string, text string",
        [dict(zip(("lang", "text"), row)) for row in rows],
    ).coalesce(3)


def make_synthetic_rows():
    """Generate rows from a small vocabulary to force tied counts. Some words sort between a word and its extensions."""
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "a",
        "A",
        "a\x01",
        "ab",
        "É",
        "é",
        "😀",
        "￮",
        "new york city",
        "b,",
        "c\n",
        "\t",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(150)]
    rows = [
        (rng.choice(["en", "en", "en a", "und", "", None]), text)
        for text in [*texts, *EDGE_CASE_TEXTS]
    ]
    return rows + rows[:20]


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            spans = (
                (start, size)
                for start in range(len(words))
                for size in range(min(max_words, len(words) - start) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *words[start : start + size])
                for start, size in spans
            )
    return counts


def reference_collocations(rows, settings):
    counts = reference_counts(rows, settings.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= settings.min_count
    }
    fragments = {
        subphrase
        for (lang, *words), count in candidates.items()
        for size in range(2, len(words))
        for subphrase in (
            (lang, *words[start : start + size])
            for start in range(len(words) - size + 1)
        )
        if 100 * count >= settings.fragment_percent * counts[subphrase]
    }
    scored = []
    for lang, *words in candidates.keys() - fragments:
        count = counts[lang, *words]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * count * count // (pair[0] * pair[1])
        )
        scored.append(
            (
                lang,
                b" ".join(words).decode(),
                count,
                left,
                right,
                counts[lang,],
                10**6 * count * count // (left * right),
            )
        )
    return sorted(scored, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode()))


@pytest.mark.parametrize(
    "sieve_words", [1, phrase_counts.MAX_BLOOM_WORDS], ids=["full sieve", "roomy sieve"]
)
def test_frequent_phrases_match_reference_counts(spark, sieve_words):
    rows = make_synthetic_rows()
    result_df = phrase_counts.frequent_phrases(
        make_multilingual_df(spark, rows), 3, 4, sieve_words
    )
    counts = reference_counts(rows, 3).items()
    expected = [
        (lang, b" ".join(words).decode(), n, len(words))
        for (lang, *words), n in counts
        if n >= 4
    ]
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("batch_rows", [1, 2, 7, 10_000])
def test_merge_streams_preserves_state_across_batches(batch_rows):
    counts = reference_counts(make_synthetic_rows()[:15], 3)
    keys = sorted(counts)
    entries = [
        {"at": index, "length": len(key) - 1, "n": counts[key]}
        for index, key in enumerate(keys)
    ]
    batches = pa.Table.from_pylist(entries).to_batches(batch_rows)
    merged = pa.concat_tables(
        map(pa.table, count_streams.merge_streams(iter(batches), 3))
    )
    actual = [
        (keys[row["at"]], row["parts"], row["extension"])
        for row in merged.to_pylist()
        if row["n"]
    ]
    extensions = {
        key: max((n for longer, n in counts.items() if longer[:-1] == key), default=0)
        for key in keys
    }
    assert sorted(actual) == [
        (key, [counts[key[:k]] for k in range(1, len(key))], extensions[key])
        for key in keys
    ]


def test_scores_match_brute_force_across_slice_boundaries(spark):
    rows = make_synthetic_rows()
    settings = CollocationSettings(
        4, min_count=4, fragment_percent=40, slice_phrases=25
    )
    docs = with_extra_columns(
        make_multilingual_df(spark, rows),
        "phrase",
        "n",
        "length",
        "slice",
        "key",
        "rank",
        "a.b",
    )
    assert sorted(collocations.score_phrases(docs, settings).collect()) == sorted(
        reference_collocations(rows, settings)
    )


def test_ranks_match_brute_force_after_multiple_merge_rounds(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_SLICES_RANKED_TOGETHER", 2)
    rows = make_synthetic_rows()
    settings = CollocationSettings(min_count=2)
    ranks, expected = Counter(), []
    for lang, *fields in reference_collocations(rows, settings):
        ranks[lang] += 1
        expected.append((lang, ranks[lang], *fields))
    result_df = collocations.top_collocations(
        make_multilingual_df(spark, rows), 60, settings
    )
    assert max(ranks.values()) > 60 and sorted(result_df.collect()) == [
        row for row in expected if row[1] <= 60
    ]


def test_drops_phrase_with_half_its_occurrences_in_longer_phrase(spark):
    texts = (
        ["New York City."] * 10
        + ["new york"] * 10
        + ["york city"] * 11
        + ["nine times"] * 9
    )
    result_df = collocations.top_collocations(
        make_multilingual_df(spark, [(None, text) for text in texts])
    )
    assert sorted(result_df.collect()) == [
        ("und", 1, "york city", 21, 31, 21, 90, 677_419),
        ("und", 2, "new york city", 10, 20, 21, 90, 238_095),
    ]


def test_saved_counts_accept_stricter_settings_and_reject_looser_ones(spark, tmp_path):
    rows = make_synthetic_rows()
    path = str(tmp_path / "counts")
    CountedCorpus.of(
        make_multilingual_df(spark, rows), CollocationSettings(4, min_count=2)
    ).save(path)
    saved_counts = CountedCorpus.load(spark.newSession(), path)
    stricter = CollocationSettings(3, 5, fragment_percent=30)
    expected = reference_collocations(rows, stricter)
    assert expected and sorted(
        collocations.score_phrases(saved_counts, stricter).collect()
    ) == sorted(expected)
    for looser in (
        CollocationSettings(5, min_count=2),
        CollocationSettings(4, min_count=1),
    ):
        with pytest.raises(SettingsError, match="up to 4 words seen 2 times"):
            collocations.top_collocations(saved_counts, settings=looser)


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**15, 10**15, 10**15 + 1),
        (10**15, 10**15, 10**15),
        (3 * 10**12 + 1, 7 * 10**13, 9 * 10**14 + 5),
    ]
    scores = [collocations.split_score(*map(F.lit, case)) for case in cases]
    assert list(spark.range(1).select(scores).first()) == [
        10**6 * count * count // (left * right) for count, left, right in cases
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("en", ""), ("en", "one. " * 20)]],
    ids=["no rows", "no phrases"],
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert (
        collocations.top_collocations(make_multilingual_df(spark, rows)).collect() == []
    )


def test_rejects_max_words_below_two():
    with pytest.raises(SettingsError):
        CollocationSettings(max_words=1)
