"""Tests for session defaults and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from spendloom.errors import SettingsError
from spendloom.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    run_concurrently,
    new_scratch_path,
    tune_session,
)


def make_fake_cluster_session(**settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        **{CHECKPOINT_DIR_KEY: "hdfs:///scratch/"}
    )
    assert new_scratch_path(configured_session, "rows").startswith(
        "hdfs:///scratch/rows-"
    )
    with pytest.raises(SettingsError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_fake_cluster_session(), "rows")


def test_materialized_dataframe_reads_from_scratch_dir(spark):
    scratch_dir = (
        new_scratch_path(spark, "any").rpartition("/")[0].removeprefix("file:")
    )
    df = materialize(spark.range(3))
    assert df.count() == 3 and all(scratch_dir in path for path in df.inputFiles())


def test_tune_session_preserves_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert tune_session(session).conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
