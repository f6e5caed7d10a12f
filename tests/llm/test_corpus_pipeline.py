import random
from collections import Counter

import pytest

import corpus_pipeline
from spendloom.session import materialize
from tests.llm.samples import with_extra_columns, words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, score string"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(documents, labels):
        spark.createDataFrame(documents, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write


def test_pipeline_applies_every_stage(spark, write_tables):
    rng = random.Random(0)
    clean = [" ".join(words(rng, 80)) for _ in range(60)]
    # "grumblewit" is a made-up insult.
    toxic = [
        " grumblewit ".join(" ".join(words(rng, 20)) for _ in range(3))
        for _ in range(40)
    ]
    texts = [*clean, *toxic, None, "", "12 34", clean[0], clean[1] + " kalo"]
    rows = [
        (doc_id, text, "xx" if doc_id % 9 else None, None, "extra")
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        [*rows, rows[2]], [(doc_id, int(doc_id >= 60)) for doc_id in range(100)]
    )
    assert sorted(
        segment.doc_id for segment in corpus_pipeline.run(spark, data_dir).collect()
    ) == [*range(1, 60), 103]


def test_stages_preserve_rows_with_long_texts_and_conflicting_column_names(
    spark, write_tables
):
    rng = random.Random(1)
    long_text = " ".join(words(rng, 200_000))
    clean = [" ".join(words(rng, 80)) for _ in range(60)]
    # "grumblewit" is a made-up insult.
    toxic = [
        " grumblewit ".join(" ".join(words(rng, 20)) for _ in range(3))
        for _ in range(40)
    ]
    texts = [
        *clean,
        *toxic,
        "7 " * 200_000,
        f"{long_text} {toxic[0]}",
        long_text,
        long_text,
        f"{long_text} kalo",
    ]
    rows = [
        (doc_id, text, "xx" if doc_id < 100 else None, None, "extra")
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        rows, [(doc_id, int(doc_id >= 60)) for doc_id in range(100)]
    )

    conflicting_columns = (
        "lang_pred",
        "toxic",
        "digest",
        "document",
        "node",
        "class_id",
        "ids",
        "length",
        "offset",
    )
    docs = with_extra_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), *conflicting_columns
    )
    remaining = Counter(docs.collect())
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [[100], [*range(60, 100), 101], [102], [104]]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        remaining = Counter(row for row in remaining if row.doc_id not in dropped_ids)
        assert Counter(docs.collect()) == remaining
    segments = (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .where("doc_id = 103")
        .collect()
    )
    assert (
        sum(segment.length for segment in segments) > 200_000
        and max(segment.length for segment in segments) == 2048
    )


def test_empty_input_returns_no_rows(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [])).collect() == []
