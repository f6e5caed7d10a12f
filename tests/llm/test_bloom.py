import pytest
from pyspark.sql import functions as F

from spendloom.llm import bloom

NUM_KEYS = 4000


@pytest.mark.parametrize(
    ("keys_per_word", "most_wrong"), [(1, 0.002), (4, 0.015), (8, 0.07), (NUM_KEYS, 1)]
)
def test_filter_has_bounded_size_and_no_false_negatives_at_any_load(
    spark, keys_per_word, most_wrong
):
    df = spark.range(10 * NUM_KEYS).select(
        "id", F.nullif("id", F.lit(0)).alias("key"), F.lit("extra").alias("page")
    )
    key_filter = bloom.build_key_filter(
        df.where(F.col("id") < NUM_KEYS), F.col("key"), NUM_KEYS // keys_per_word
    )
    absent, candidates = (
        set(part.toArrow()["id"].to_pylist())
        for part in key_filter.split(df, F.col("key"))
    )
    assert key_filter.pages.count() <= NUM_KEYS // keys_per_word // 32 + 1
    assert (
        candidates >= set(range(NUM_KEYS))
        and absent == set(range(10 * NUM_KEYS)) - candidates
    )
    assert len(candidates) - NUM_KEYS <= most_wrong * 9 * NUM_KEYS


def test_probe_avoids_shuffle_when_duplicates_outnumber_filter_words(spark, capsys):
    df = spark.range(11 * NUM_KEYS).select((F.col("id") % (10 * NUM_KEYS)).alias("key"))
    unique_df, candidates_df = bloom.build_duplicate_filter(
        df, F.col("key"), NUM_KEYS // 4
    ).split(df, F.col("key"))
    assert unique_df.where(F.col("key") < NUM_KEYS).isEmpty()
    assert 2 * NUM_KEYS <= candidates_df.count() <= 2 * NUM_KEYS + 0.03 * 9 * NUM_KEYS
    unique_df.union(candidates_df).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
