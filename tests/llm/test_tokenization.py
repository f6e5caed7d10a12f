import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from spendloom.llm.tokenization import (
    HuggingFaceTokenizer,
    EncodingCache,
    resolve_tokenizer_path,
    unpack_token_ids,
)
from tests.llm.samples import EDGE_CASE_TEXTS, TEXT_STRATEGY


def as_lists(ids, offsets):
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def both(request):
    return HuggingFaceTokenizer(
        resolve_tokenizer_path(request.param)
    ), Tokenizer.from_file(resolve_tokenizer_path(request.param))


def assert_same_ids(tokenizer, reference, texts):
    assert as_lists(*tokenizer(pa.array(texts))) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_per_word_encoding_matches_reference_for_edge_cases(both):
    for text in EDGE_CASE_TEXTS[1:]:
        assert_same_ids(*both, [text, text])


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_for_arbitrary_texts(both, texts):
    assert_same_ids(*both, texts)


def test_prepend_normalizer_falls_back_to_whole_text_encoding(byte_library, tmp_path):
    config = json.loads(byte_library.to_str()) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config))
    assert_same_ids(
        HuggingFaceTokenizer(str(path)),
        Tokenizer.from_file(str(path)),
        ["one two three", "four five"],
    )


def test_cache_evicts_newest_entries_without_changing_results():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return pa.array(
            [np.uint32(piece[0]).tobytes() for piece in pieces], pa.large_binary()
        )

    cache = EncodingCache(encode, max_bytes=100)
    for _ in range(2):
        assert as_lists(*cache.encode_cut(pa.array(["aabcde"]), np.ones(6, bool))) == [
            list(b"aabcde")
        ]
    assert b"".join(cache_misses) == b"abcdede"


def test_packed_ids_unpack_to_arrays(spark):
    packed_df = spark.createDataFrame(
        [(np.array([1, 70_000], "<u4").tobytes(),), (None,)], "ids binary"
    )
    assert [row[0] for row in packed_df.select(unpack_token_ids("ids")).collect()] == [
        [1, 70_000],
        [],
    ]
