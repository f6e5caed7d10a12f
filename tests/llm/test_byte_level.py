import base64
import random
import sys
from itertools import accumulate

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from spendloom.errors import SettingsError
from spendloom.llm import byte_level, queries
from spendloom.llm.byte_level import ByteLevelCodec
from spendloom.llm.tokenization import resolve_tokenizer_path
from spendloom.sources.schemas import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    make_docs_df,
    sha256,
    with_extra_columns,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
# Synthetic special tokens containing characters that normally act as word boundaries.
SPECIAL_TOKENS = {"<end>": 50_256, "<new page, é.>": 50_300}


def load_tiktoken_encoding(path, pattern=byte_level.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "ranks",
        pat_str=pattern,
        mergeable_ranks=byte_level.read_ranks(path),
        special_tokens={},
    )


def write_rank_file(directory, tokens):
    path = directory / "ranks.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def codec(path):
    return ByteLevelCodec(path)


@pytest.fixture(scope="module")
def expected(path):
    return load_tiktoken_encoding(path)


@pytest.fixture(scope="module")
def library(path):
    return byte_level.build_hf_tokenizer(byte_level.read_ranks(path))


def test_byte_table_matches_hf_alphabet():
    assert set(map(chr, byte_level.BYTE_TO_CHAR)) == set(ByteLevel.alphabet())
    assert byte_level.CHAR_TO_BYTE[byte_level.BYTE_TO_CHAR].tolist() == list(range(256))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_round_trips_and_matches_reference_ids_and_spans(
    codec, expected, library, texts
):
    encoded = codec.encode_with_spans(pa.array(texts))
    assert codec.decode_bytes(encoded.field("ids")).to_pylist() == [
        text.encode() for text in texts
    ]
    for text, actual in zip(texts, encoded.to_pylist()):
        assert actual["ids"] == expected.encode_ordinary(text)
        assert (
            list(zip(actual["starts"], actual["stops"])) == library.encode(text).offsets
        )


def test_character_classes_match_tiktoken(tmp_path):
    """The vocabulary merges a letter, a digit or a tab with any byte, so the ids reveal pre-token boundaries."""
    path = write_rank_file(
        tmp_path,
        [
            *BYTE_TOKENS,
            *(prefix + byte for prefix in (b"a", b"1", b"\t") for byte in BYTE_TOKENS),
        ],
    )
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    probes = [
        f"a{character}\n1{character}!\t{character}\t!"
        for character in map(chr, code_points)
    ]
    texts = ["".join(probes[start : start + 64]) for start in range(0, len(probes), 64)]
    actual = ByteLevelCodec(path).encode(pa.array(texts)).to_pylist()
    encoding = load_tiktoken_encoding(path)
    assert [
        hex(ord(text[1]))
        for text, ids in zip(texts, actual)
        if ids != encoding.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_random_two_letter_ranks_match_tiktoken(tmp_path, seed):
    """Two-letter vocabularies exercise ties, tokens ranked before their parts and tokens unreachable by merging."""
    rng = random.Random(seed)
    tokens = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(50)
        )
    )
    path = write_rank_file(tmp_path, [*BYTE_TOKENS, *map(str.encode, tokens)])
    texts = [
        *tokens,
        *("".join(rng.choices("aab", k=length)) for length in range(0, 200, 3)),
    ]
    assert ByteLevelCodec(path).encode(pa.array(texts)).to_pylist() == list(
        map(load_tiktoken_encoding(path).encode_ordinary, texts)
    )


@pytest.mark.parametrize(
    "phrase",
    ["漢字かな、", "12345+", "ΟΔΟΣ's\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}", "٣٤٥—"],
)
def test_text_without_spaces_is_split_into_short_chunks(codec, expected, phrase):
    text = phrase * 5000
    assert max(map(len, byte_level.split_long_words([text]))) <= len(phrase)
    assert codec.encode(pa.array([text])).to_pylist() == [
        expected.encode_ordinary(text)
    ]


def test_long_words_are_split_only_at_pre_token_boundaries(library):
    characters = (
        chr(code_point)
        for code_point in range(1 << 16)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(
        f"a{character}!1{character}a{character}1" for character in characters
    )
    piece_ends = {stop for _, (_, stop) in library.pre_tokenizer.pre_tokenize_str(text)}
    assert set(accumulate(map(len, byte_level.split_long_words([text])))) <= piece_ends


def test_custom_split_pattern_allows_merges_across_words(tmp_path):
    path = write_rank_file(tmp_path, [*BYTE_TOKENS, b"a ", b"a b"])
    pattern = r"[^\n]+|\n"
    texts = ["a b a\nb a b", ""]
    actual = ByteLevelCodec(path, pattern).encode(pa.array(texts)).to_pylist()
    assert (
        actual
        == list(map(load_tiktoken_encoding(path, pattern).encode_ordinary, texts))
        and actual[0][0] == 257
    )


@settings(deadline=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_255)), min_size=1, max_size=4
    )
)
def test_decoding_arbitrary_ids_matches_tiktoken(codec, expected, lists):
    batch = pa.array(lists, pa.list_(pa.int32()))
    assert codec.decode_bytes(batch).to_pylist() == list(
        map(expected.decode_bytes, lists)
    )
    assert list(map("".join, codec.token_texts(batch).to_pylist())) == list(
        map(expected.decode, lists)
    )


def test_handles_multibyte_character_split_across_tokens(spark, tmp_path):
    codec = ByteLevelCodec(write_rank_file(tmp_path, BYTE_TOKENS))
    ids = list("a€".encode())
    assert byte_level.encode(make_docs_df(spark, ["a€"]), codec, spans=True).first()[
        2:
    ] == (ids, [0, 1, 1, 1], [1, 2, 2, 2])
    ids_df = create_local_df(
        spark,
        "ids array<long>",
        [{"ids": part} for part in (ids, ids[:3], ids[3:], None)],
    )
    assert [
        row[1:]
        for row in byte_level.decode_by_token(
            byte_level.decode(ids_df, codec), codec
        ).collect()
    ] == [
        (bytes(ids), "a€", ["a", "", "", "€"]),
        (bytes(ids[:3]), "a�", ["a", "", "�"]),
        (bytes(ids[3:]), "�", ["�"]),
        (b"", "", []),
    ]


@pytest.mark.parametrize("token", [-1, 10**6, None])
def test_rejects_unknown_token_id(codec, token):
    with pytest.raises(ValueError, match="not the id of a token"):
        codec.decode_bytes(pa.array([[1, token]]))


@pytest.fixture(scope="module")
def with_special(path):
    """Return a codec that matches special tokens, one that only decodes them, and the reference tiktoken encoding."""
    ranks = byte_level.read_ranks(path)
    pattern = byte_level.SPLIT_PATTERN
    codecs = [
        ByteLevelCodec(path, special_tokens=SPECIAL_TOKENS, match_special=match)
        for match in (True, False)
    ]
    return *codecs, tiktoken.Encoding(
        "special", pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(
        st.lists(TEXT_STRATEGY | st.sampled_from([*SPECIAL_TOKENS, "<en", "d>", "  "])),
        min_size=1,
        max_size=4,
    )
)
def test_special_tokens_are_matched_only_when_enabled(with_special, parts):
    (matching_codec, decoding_codec, expected), texts = with_special, list(
        map("".join, parts)
    )
    encoded = matching_codec.encode_with_spans(pa.array(texts))
    assert decoding_codec.encode(pa.array(texts)).to_pylist() == list(
        map(expected.encode_ordinary, texts)
    )
    assert decoding_codec.decode_bytes(encoded.field("ids")).to_pylist() == list(
        map(str.encode, texts)
    )
    for text, actual in zip(texts, encoded.to_pylist()):
        assert actual["ids"] == expected.encode(text, allowed_special="all")
        matched_special = {
            (text[start:stop], token)
            for token, start, stop in zip(*actual.values())
            if token > 50_255
        }
        assert matched_special <= SPECIAL_TOKENS.items()


def test_special_tokens_use_longest_match_within_each_text(tmp_path):
    codec = ByteLevelCodec(
        write_rank_file(tmp_path, BYTE_TOKENS),
        special_tokens={"ab": 300, "abc": 301},
        match_special=True,
    )
    assert codec.encode(pa.array(["abcab", "a", "b", ""])).to_pylist() == [
        [301, 300],
        [97],
        [98],
        [],
    ]


@pytest.mark.parametrize(
    "special", [{"<a>": 7}, {"<a>": 300, "<b>": 300}, {"": 300}, {"<a>": -1}]
)
def test_rejects_invalid_or_conflicting_special_tokens(tmp_path, special):
    with pytest.raises(SettingsError):
        ByteLevelCodec(write_rank_file(tmp_path, BYTE_TOKENS), special_tokens=special)


def test_rejects_invalid_rank_files(tmp_path):
    for path in (
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        write_rank_file(tmp_path, BYTE_TOKENS[1:]),
    ):
        with pytest.raises(SettingsError):
            ByteLevelCodec(path)


def test_handles_edge_case_rows_and_empty_input(spark, codec, expected):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "long " * 300_000]
    docs = with_extra_columns(
        make_docs_df(spark, texts, [None] * len(texts)),
        "ids",
        "starts",
        "decoded",
        "decoded_bytes",
    )
    result_df = byte_level.decode(byte_level.encode(docs, codec), codec)
    for row, text in zip(result_df.collect(), texts, strict=True):
        assert (row.ids, row.decoded, row.starts) == (
            expected.encode_ordinary(text or ""),
            text or "",
            "extra",
        )
    assert byte_level.round_trip(make_docs_df(spark, []), codec).collect() == []


def test_sample_corpus_matches_tiktoken(spark, tables, sample_documents, expected):
    digests = []
    for doc_id, document in sorted(sample_documents.items()):
        ids = expected.encode_ordinary(document["text"])
        digests.append(
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids)).encode()),
                sha256(document["text"].encode()),
            )
        )
    assert sorted(queries.multilingual_round_trip(spark, tables).collect()) == digests
