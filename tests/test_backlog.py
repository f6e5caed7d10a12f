"""Tests that streaming a file backlog rebuilds each day once and leaves no day stale."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.streaming import billing
from spendloom.streaming.inbox import FileSource
from tests.builders import collect_daily_costs, make_export_df, item, october, stop


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileSource(f"{tmp_path}/inbox", max_files=1)


def drop(spark, inbox, minute, *items):
    path = f"{inbox.folder}/{minute}.parquet"
    mtime = 1_760_000_000 + 60 * minute
    pq.write_table(make_export_df(spark, *items).toArrow(), path)
    os.utime(path, (mtime, mtime))


def drain_backlog(warehouse, inbox):
    rebuilt_days = []
    stages = [*SUMMARY_ONLY, lambda _, days: rebuilt_days.append(days)]
    billing.stream_billing_export(warehouse, inbox, stages).awaitTermination()
    return rebuilt_days


def test_backlog_and_late_arriving_file_each_trigger_one_rebuild(
    spark, warehouse, inbox
):
    drop(spark, inbox, 1, item(1, 1), item(2, 2))
    drop(spark, inbox, 2, item(1, 10, arrives=3), item(3, 3))
    assert drain_backlog(warehouse, inbox) == [[october(1), october(2), october(3)]]

    drop(spark, inbox, 0, item(1, 100))
    assert drain_backlog(warehouse, inbox) == [[october(1)]]
    assert collect_daily_costs(warehouse) == {
        october(1): 111,
        october(2): 2,
        october(3): 3,
    }


def test_restart_after_failure_rebuilds_days_from_earlier_batches(
    spark, warehouse, inbox
):
    drop(spark, inbox, 1, item(1, 1))
    drop(spark, inbox, 2, item(2, 2))
    with pytest.raises(StreamingQueryException, match="out of quota"):
        billing.stream_billing_export(warehouse, inbox, [stop]).awaitTermination()
    assert drain_backlog(warehouse, inbox) == [[october(1), october(2)]]
    assert collect_daily_costs(warehouse) == {october(1): 1, october(2): 2}
