import zlib
from collections import Counter

import numpy as np
import pytest

from spendloom.llm import queries, rans, token_store
from spendloom.llm.tokenization import HuggingFaceTokenizer, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, make_docs_df, with_extra_columns


def make_skewed_ids(size):
    return np.random.default_rng(size).zipf(1.3, size) % 70_000


def make_codec(ids):
    return rans.Codec(rans.scale_counts(np.bincount(ids, minlength=1)))


@pytest.fixture(scope="module")
def tokenizer():
    return HuggingFaceTokenizer(resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 1025, 50_001, 2_200_000])
def test_blocks_round_trip(size):
    for ids in (make_skewed_ids(size), np.full(size, 3)):
        codec = make_codec(ids)
        assert np.array_equal(codec.decode(codec.encode(ids)), ids)


def test_encoded_size_is_close_to_entropy_bound():
    ids = make_skewed_ids(500_000)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        len(make_codec(ids).encode(ids))
        < 1.03 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


def test_corruption_is_detected_and_isolated_to_its_segment():
    ids = make_skewed_ids(20_480)
    codec = make_codec(ids)
    block = codec.encode(ids)
    # Flip one bit in the first of the two segments.
    corrupted = block[:2000] + bytes([block[2000] ^ 1]) + block[2001:]
    assert np.array_equal(codec.decode(corrupted, 10_240, 15_000), ids[10_240:15_000])
    for decoder, payload in (
        (codec, corrupted),
        (codec, block[:-40]),
        (codec, b"rA"),
        (make_codec(ids[:99]), block),
    ):
        with pytest.raises(rans.CorruptBlockError):
            decoder.decode(payload)


def test_edge_cases_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer, word_library
):
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) - 3, -3, -1), 5, 5, None]
    docs_df = with_extra_columns(make_docs_df(spark, texts, doc_ids), "ids", "start")
    path = str(tmp_path / "store")
    token_store.write_tokens(docs_df, path, tokenizer, end_id=2, block_tokens=64)

    stored_rows = token_store.read_tokens(spark, path).orderBy("start").collect()
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in stored_rows
    ) == Counter(
        (doc_id, *word_library.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in zip(doc_ids, texts)
    )
    assert [row.doc_id for row in stored_rows] == [None, *sorted(doc_ids[:-1])]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
    rows_in_range = (
        token_store.read_tokens(spark, path, doc_ids=(3, 9)).orderBy("start").collect()
    )
    assert rows_in_range == [row for row in stored_rows[1:] if 3 <= row.doc_id <= 9]


def test_empty_input_writes_empty_store(spark, tmp_path, tokenizer):
    token_store.write_tokens(
        make_docs_df(spark, []), str(tmp_path / "store"), tokenizer, end_id=2
    )
    assert token_store.read_tokens(spark, str(tmp_path / "store")).collect() == []


def test_sample_corpus_tokens_match_reference_tokenizer(
    spark, tables, sample_documents, word_library
):
    expected, start = [], 0
    for doc_id in sorted(sample_documents):
        ids = [
            *word_library.encode(
                sample_documents[doc_id]["text"], add_special_tokens=False
            ).ids,
            2,
        ]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(queries.stored_token_ids(spark, tables).collect()) == expected
