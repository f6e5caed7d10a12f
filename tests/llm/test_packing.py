import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendloom.errors import SettingsError
from spendloom.llm import packing, queries
from spendloom.llm.tokenization import HuggingFaceTokenizer, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, make_docs_df, with_extra_columns


def count_gapless_sequences(rows, capacity=2048):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def items(spark, lengths):
    return spark.createDataFrame([(length,) for length in lengths], "length long")


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_linear_scan_of_bins(lengths):
    fills, expected = [], []
    for length in lengths:
        best_fill = max((fill for fill in fills if fill + length <= 20), default=0)
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
        expected.append(best_fill)
    assert packing.pack_best_fit(lengths, 20)[1] == expected


def test_later_rounds_merge_underfilled_bins(spark):
    lengths = np.random.default_rng(0).integers(1, 120, 3000).tolist()
    packed_df = packing.pack(
        with_extra_columns(items(spark, lengths), "item", "bin", "row", "offset"),
        group_size=20,
    )
    rows = packed_df.collect()
    assert Counter((row.length, row.item, row.bin) for row in rows) == Counter(
        (n, "extra", "extra") for n in lengths
    )
    assert count_gapless_sequences(rows) < 0.9 * len(lengths) / 20


def reference_fills(lengths):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max((fill for fill in fills if fill + length <= 2048), default=0)
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return fills


def test_rounds_match_reference_tree_merge_of_all_underfilled_bins(spark):
    lengths = np.random.default_rng(1).integers(1, 400, 1000).tolist()
    hashed_df = (
        items(spark, lengths)
        .coalesce(1)
        .selectExpr("*", "xxhash64(monotonically_increasing_id()) AS hash")
    )
    pending, expected_fills = [
        (row.hash, row.length) for row in hashed_df.collect()
    ], []
    for num_groups in (25, 9, 3, 1):
        groups = [
            [length for key, length in pending if key % num_groups == group_id]
            for group_id in range(num_groups)
        ]
        bins = [
            (group_id, fill)
            for group_id, group in enumerate(groups)
            for fill in reference_fills(group)
        ]
        pending = [
            (group_id, fill)
            for group_id, fill in bins
            if fill < 0.99 * 2048 and num_groups > 1
        ]
        expected_fills += [
            fill for _, fill in (Counter(bins) - Counter(pending)).elements()
        ]
    sequences_df = (
        packing.pack(hashed_df, group_size=40).groupBy("sequence_id").sum("length")
    )
    assert sorted(fill for _, fill in sequences_df.collect()) == sorted(expected_fills)


def test_final_round_merges_items_across_groups(spark):
    packed_df = packing.pack(items(spark, [1000, *[1500] * 300, 1048]), group_size=20)
    assert count_gapless_sequences(packed_df.collect()) == 301


def test_items_too_large_to_combine_get_separate_sequences(spark):
    assert (
        count_gapless_sequences(
            packing.pack(items(spark, [1100] * 200 + [2048]), group_size=10).collect()
        )
        == 201
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(SettingsError):
        packing.pack(items(spark, [5, length]))


def test_sequences_preserve_all_tokens_for_edge_cases(spark, byte_library):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "no id",
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 90, 90, None, 91, 92, 93]
    expected = Counter()
    for doc_id, text in zip(doc_ids, texts):
        token_ids = [*byte_library.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *reversed(range(len(token_ids), 0, -2048))]
        expected.update(
            (doc_id, n, a, *token_ids[a:b])
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        )

    docs_df = with_extra_columns(make_docs_df(spark, texts, doc_ids), "length", "ids")
    packed_df = packing.pack(
        packing.chunk_documents(
            docs_df,
            HuggingFaceTokenizer(resolve_tokenizer_path(queries.BYTE_TOKENIZER)),
            end_id=0,
        )
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(rows) == len(sequences)
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in rows
    )


def test_empty_input_produces_empty_packing_plan(spark):
    assert queries.packing_plan(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, tables):
    rows = queries.packed_pieces(spark, tables).collect()
    assert count_gapless_sequences(rows) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 2048
    )
