import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendloom.errors import SettingsError
from spendloom.llm import bpe, prefix_scan, queries, token_counts
from spendloom.llm.splitter import PreTokenizer
from spendloom.llm.tokenization import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    make_docs_df,
    sha256,
    with_extra_columns,
)

BATCHES = st.lists(TEXT_STRATEGY, min_size=1, max_size=5)
PARTIAL_CONTRACTIONS = [
    "'r",
    "we'v",
    "I'l",
    "x" * (prefix_scan.CHUNK_SYMBOLS - 2) + "'r",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def build_tokenizers(byte_library, directory, merges):
    """Build a reference tokenizer, codec and counter from the byte tokens, ``merges`` and the special token."""
    definition = json.loads(byte_library.to_str())
    tokens = [
        *(text for text in definition["model"]["vocab"] if len(text) == 1),
        *map("".join, merges),
    ]
    definition["model"] |= {
        "vocab": {text: token_id for token_id, text in enumerate(tokens)},
        "merges": merges,
    }
    definition["added_tokens"][0]["id"] = len(tokens)
    path = directory / "tokenizer.json"
    path.write_text(json.dumps(definition))
    return [
        load(str(path))
        for load in (Tokenizer.from_file, bpe.BytePairCodec, token_counts.TokenCounter)
    ]


def assert_matches_library(hf_tokenizer, codec, counter, texts):
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        pack_ids(ids) for ids in expected
    ]
    assert counter(pa.array(texts)).to_pylist() == [len(ids) for ids in expected]


@settings(deadline=None, max_examples=300)
@given(texts=BATCHES)
@example(texts=PARTIAL_CONTRACTIONS)
def test_pre_tokenizer_matches_hf_tokenizer(byte_library, texts):
    lengths = [
        len(piece)
        for text in texts
        for piece, _ in byte_library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert (
        np.flatnonzero(PreTokenizer().piece_starts(pa.array(texts))).tolist()
        == np.cumsum([0, *lengths])[:-1].tolist()
    )


@settings(deadline=None, max_examples=200)
@given(texts=BATCHES)
def test_ids_and_counts_match_hf_tokenizer(byte_library, codec, counter, texts):
    assert_matches_library(byte_library, codec, counter, texts)


def test_handles_text_ending_in_partial_contraction(byte_library, tmp_path):
    texts = [
        *PARTIAL_CONTRACTIONS,
        *(f"{text}<|endoftext|>e" for text in PARTIAL_CONTRACTIONS),
    ]
    assert_matches_library(
        *build_tokenizers(byte_library, tmp_path, [["'", letter] for letter in "rvl"]),
        texts,
    )


@pytest.mark.parametrize("seed", range(8))
def test_random_two_letter_merges_match_hf_tokenizer(byte_library, tmp_path, seed):
    """Two-letter vocabularies exercise ties, long backtracking chains and tokens unreachable by merging."""
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 40:
        pair = rng.choices(tokens, k=2)
        if (merged := "".join(pair)) not in tokens and len(merged) < 9:
            tokens.append(merged)
            merges.append(pair)
    texts = ["".join(rng.choices("aab", k=length)) for length in range(0, 400, 7)]
    assert_matches_library(*build_tokenizers(byte_library, tmp_path, merges), texts)


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decoding_arbitrary_ids_matches_hf_tokenizer(byte_library, codec, ids):
    assert codec.decode(pa.array([pack_ids(ids)])).to_pylist() == [
        byte_library.decode(ids, skip_special_tokens=False)
    ]


def test_prefix_scan_matches_sequential_run_of_non_synchronizing_automaton():
    def step(states, symbols):
        return (3 * states + symbols) % 7, states * symbols

    chunks = np.random.default_rng(0).integers(0, 5, (300, 4))
    state = prefix_scan.START_STATE
    entry_states = []
    prefix_sums = [0]
    for chunk in chunks:
        entry_states.append(state)
        prefix_sums.append(prefix_sums[-1])
        for symbol in chunk:
            state, emitted = step(state, symbol)
            prefix_sums[-1] += emitted
    assert [part.tolist() for part in prefix_scan.scan(step, chunks)] == [
        entry_states,
        prefix_sums,
    ]


def test_counts_are_unchanged_when_automaton_is_recompiled(counter):
    capped_counter = token_counts.TokenCounter(
        resolve_tokenizer_path(queries.BYTE_TOKENIZER), max_states=1
    )
    assert [
        capped_counter(pa.array([text]))[0] for text in EDGE_CASE_TEXTS[1:]
    ] == list(counter(pa.array(EDGE_CASE_TEXTS[1:])))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(SettingsError, match="not a byte-level BPE"):
        bpe.BytePairCodec(resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_handles_edge_case_rows_and_empty_input(spark, byte_library, codec, counter):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs = with_extra_columns(
        make_docs_df(spark, texts, [None] * len(texts)), "ids", "decoded", "n_tokens"
    )
    result_df = token_counts.count_tokens(
        bpe.decode(bpe.encode(docs, codec), codec), counter
    )
    for row, text in zip(result_df.collect(), texts, strict=True):
        ids = byte_library.encode(text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded, row.n_tokens) == (
            pack_ids(ids),
            text or "",
            len(ids),
        )
    assert (
        token_counts.count_tokens(
            bpe.round_trip(make_docs_df(spark, []), codec), counter
        ).collect()
        == []
    )


def test_sample_corpus_matches_hf_tokenizer(
    spark, tables, sample_documents, byte_library
):
    digests, counts = [], []
    for doc_id, document in sorted(sample_documents.items()):
        ids = byte_library.encode(document["text"], add_special_tokens=False).ids
        data = document["text"].encode()
        digests.append((doc_id, len(ids), sha256(pack_ids(ids)), sha256(data)))
        counts.append((doc_id, len(data), len(ids), len(ids) > 1024))
    assert sorted(queries.bpe_round_trip(spark, tables).collect()) == digests
    assert sorted(queries.document_token_counts(spark, tables).collect()) == counts
