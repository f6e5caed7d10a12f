"""Ready-made queries over a folder with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import (
    bpe,
    byte_level,
    class_model,
    collocations,
    exact_dedup,
    impact_index,
    language,
    near_dedup,
    packing,
    quality_rules,
    search,
    token_counts,
    token_store,
    toxicity,
)
from spendloom.llm.tokenization import (
    TOKEN_ID_DTYPE,
    HuggingFaceTokenizer,
    resolve_tokenizer_path,
)
from spendloom.llm.window_network import WindowNetwork
from spendloom.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def statement(name: str) -> str:
    """Load a DuckDB SQL statement bundled with this package. It expects a ``documents`` view."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null ``doc_id`` are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_classifier_holdout() -> Column:
    return _is_held_out(2, 4)


def language_identifier(spark: SparkSession, folder: str) -> language.LanguageModel:
    """Train the language identification model on the 75% training split."""
    return language.train(documents(spark, folder).where(~_is_classifier_holdout()))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document."""
    predictions = language.identify(
        documents(spark, folder), language_identifier(spark, folder)
    )
    return predictions.select(
        "doc_id", _is_classifier_holdout().alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the size and canonical member of its exact-duplicate group."""
    return exact_dedup.mark_duplicates(documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    encoded = bpe.round_trip(
        documents(spark, folder),
        bpe.BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER)),
    )
    return encoded.select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_classifier(spark: SparkSession, folder: str) -> WindowNetwork:
    """Train the toxicity classifier on the labelled documents in the training split."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.train(
        documents(spark, folder), labels.where(~_is_classifier_holdout())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return toxicity.score(
        documents(spark, folder), toxicity_classifier(spark, folder)
    ).select(
        "doc_id",
        _is_classifier_holdout().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = documents(spark, folder)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.apply_cascade(
        docs, quality_rules.plan_cascade(docs, report=count_columns)
    )
    base_failed = quality_rules.TOO_SHORT.rejects(
        results
    ) | quality_rules.REPEATED_PASSAGES.rejects(results)
    return results.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset and token id checksum."""
    store_path = new_scratch_path(spark, "token-store")
    tokenizer = HuggingFaceTokenizer(resolve_tokenizer_path(WORD_TOKENIZER))
    token_store.write_tokens(documents(spark, folder), store_path, tokenizer, end_id=2)
    stored_tokens = token_store.read_tokens(spark, store_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its near-duplicate cluster and whether it has the cluster's canonical id."""
    clustered = near_dedup.mark_near_duplicates(documents(spark, folder))
    return clustered.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a class bigram model fitted on the 90% training split."""
    held_out = _is_held_out(0, 10)
    model = class_model.train(documents(spark, folder), learn_from=~held_out)
    return class_model.score_training_corpus(model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence, offset and token id checksum of each chunk of ``docs``."""
    chunks = packing.chunk_documents(
        docs, HuggingFaceTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER)), end_id=0
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan for chunking all documents and packing them into 2,048-token sequences."""
    return packing_plan(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counter = token_counts.TokenCounter(resolve_tokenizer_path(BYTE_TOKENIZER))
    return token_counts.count_tokens(documents(spark, folder), counter).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"),
    )


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return collocations.top_collocations(documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item, as candidates for benchmark contamination."""
    index = impact_index.build_index(documents(spark, folder))
    return search.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))


def multilingual_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes, using the multilingual vocabulary."""
    codec = byte_level.ByteLevelCodec(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return byte_level.round_trip(documents(spark, folder), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )
