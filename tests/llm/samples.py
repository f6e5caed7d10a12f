"""Small synthetic corpora and shared helpers for the tests."""

import hashlib
import random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.sources.schemas import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "1234 5678 !?",
    "It's they're we've I'm he'll she'd 'tis 'r 'l ''s ?'ll 'Re",
    "two  spaces   three\n\nlines \n mixed\t\ttabs  ",
    "<|endoftext|>",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n <|startoftext|> <|endoftext",
    "Ünïcödé ßtraße ΟΔΟΣ İstanbul 漢字かな 😀👍🏽 e\N{COMBINING ACUTE ACCENT} ٣٤ ½",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} wide\N{LINE SEPARATOR} x\x85 y \x1c \x1f z\x00 \x0b\x0c",
    "a noncharacter " + chr(0xFFFF) + " and the last code point " + chr(0x10FFFF),
    "b" + "a" * 5001,
    "-" * 3000 + " " * 700 + "abc" * 900,
    "the quick brown fox jumps over the lazy dog. " * 3000,
]

_FRAGMENTS = [
    *"''   \n\tstrevmld1é.",
    "\N{NO-BREAK SPACE}",
    "the",
    "ing",
    "aaaa",
    "====",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=2), max_size=60
).map("".join)


def make_docs_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_local_df(spark, "doc_id long, text string", rows).coalesce(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in names})


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ten ru sa po vel di nu"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
