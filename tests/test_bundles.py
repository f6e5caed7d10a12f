"""Tests that wide rows are shuffled once as compressed bundles, with bounded partition sizes and no data loss."""

from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendloom import bundles
from spendloom.operators import summary
from spendloom.plans import detail, refresh
from spendloom.queries import labels
from spendloom.sources.tables import Table
from tests.builders import (
    data_files,
    make_export_df,
    item,
    make_items_df,
    october,
    values,
)

DAY_EXPR_TEMPLATE = "date_add(DATE'2025-10-01', CAST({} AS int)) AS day"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_only_bundles(df):
    downstream, *upstream = get_physical_plan(df).split("Exchange")
    return (
        len(upstream) == 1
        and "bundle#" in upstream[0].splitlines()[1]
        and "Sort" not in upstream[0]
        and "Agg" not in downstream
    )


def count_rows_per_partition(df):
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_summary_write_shuffles_once_without_sorting_line_items(spark, warehouse):
    summary_df = summary.daily_summary(make_items_df(spark, item(1), item(2)))
    assert shuffles_only_bundles(warehouse.daily_summary._arranged(summary_df))


def test_sum_by_day_matches_group_by_with_null_keys_and_skew(spark, monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(bundles, "_BYTES_AT_ONCE", 1000)
    df = spark.range(60_000, numPartitions=2).selectExpr(
        DAY_EXPR_TEMPLATE.format(
            "CASE WHEN id % 101 = 0 THEN nullif(id % 7, 0) ELSE 0 END"
        ),
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE CAST(id % 20000 AS string) END AS name",
        "CAST(id / 7 AS decimal(18,6)) AS cost",
    )
    actual_df = bundles.sum_by_day(
        df, "day", ["day", "name"], {"cost": DecimalType(28, 6)}
    )
    assert values(actual_df) == values(df.groupBy("day", "name").sum("cost"))
    assert max(count_rows_per_partition(actual_df)) <= 5000


@pytest.mark.parametrize("digits", [26, 38])
def test_sum_by_day_raises_on_decimal_overflow(spark, digits):
    df = (
        spark.range(4, numPartitions=1)
        .selectExpr(DAY_EXPR_TEMPLATE.format(0))
        .withColumn("cost", F.lit(Decimal("9" * digits)))
    )
    with pytest.raises(PythonException, match="does not fit"):
        bundles.sum_by_day(
            df, "day", ["day"], {"cost": DecimalType(digits, 0)}
        ).collect()


def test_repartition_by_day_preserves_complex_types_and_values(spark):
    df = spark.range(12, numPartitions=2).selectExpr(
        DAY_EXPR_TEMPLATE.format("nullif(id % 3, 0)"),
        "IF(id % 2 = 0, named_struct('required', 1, 'list', array(named_struct('n', id), NULL)), NULL) AS `a.b`",
        "IF(id % 4 = 0, NULL, map('k', IF(id > 5, named_struct('n', 1), NULL))) AS entries",
        "IF(id % 4 = 1, NULL, parse_json(CAST(id AS string))) AS loose",
        "timestamp_micros(id * 1234567) AS moment",
        "CAST(id * 1e-12 AS decimal(38,12)) AS hash",
    )
    actual_df = bundles.repartition_by_day(df, "day")
    assert actual_df.dtypes == df.dtypes and sorted(
        actual_df.toJSON().collect()
    ) == sorted(df.toJSON().collect())
    assert bundles.repartition_by_day(df.where("false"), "day").count() == 0


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_line_item_write_limits_rows_per_task(spark, warehouse, monkeypatch, adaptive):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    export_df = make_export_df(
        session, item(1), item(None, arrives=1), *[item(2, cost) for cost in range(350)]
    )
    detail.reload(warehouse, export_df, october(22))
    assert len(data_files(warehouse.usage_detail)) == 1 + 1 + 4
    assert values(warehouse.usage_detail.read(), "cost") == values(export_df, "cost")


def test_full_refresh_writes_wide_rows_in_bounded_tasks_and_compresses_row_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 100)
    refresh.full_refresh(
        warehouse,
        make_export_df(spark, *[item(2, project=f"p{i}") for i in range(250)]),
    )
    wide_table = warehouse.wide_summary
    assert wide_table.read().count() == 250 and shuffles_only_bundles(
        wide_table._arranged(wide_table.read())
    )
    assert {
        name.split(".")[-2] for name in data_files(warehouse.label_tables["tag_table"])
    } == {"zstd"}


def test_summary_by_key_matches_daily_summary_with_one_bundled_shuffle(spark):
    items_df = make_items_df(
        spark,
        item(1, 2, credits=[("DISCOUNT", -1), ("PROMOTION", -1)]),
        item(1, 3),
        item(2, None),
    )
    by_key_df = summary.summary_by_key(items_df, "total_cost", "total_credits")
    assert shuffles_only_bundles(by_key_df)
    assert values(by_key_df) == values(
        summary.daily_summary(items_df), *by_key_df.columns
    )


@pytest.fixture
def folder(spark, tmp_path):
    make_export_df(spark, item(1), item(1), item(2)).write.parquet(
        f"{tmp_path}/billing_export.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "query", [labels.wide_summary, labels.project_label_table, labels.label_table]
)
def test_table_built_directly_from_export_is_written_with_one_shuffle(
    spark, folder, monkeypatch, query
):
    written_dfs, original_writer = [], Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda table, df: written_dfs.append(df) or original_writer(table, df),
    )
    assert query(spark, folder).count() == 2
    assert [shuffles_only_bundles(df) for df in written_dfs] == [True]


def test_label_key_usage_avoids_sort_and_prunes_cost_column(spark, folder):
    usage_df = labels.label_key_usage(spark, folder)
    assert "Sort" not in get_physical_plan(
        usage_df
    ) and "total_cost" not in get_physical_plan(usage_df)
    assert values(usage_df) == [("", 2)]


@pytest.mark.parametrize(
    ("configured", "in_tasks"), [(None, str(2**31 - 1)), ("1m", "1m")]
)
def test_partitioned_write_disables_arrow_batch_byte_limit_unless_configured(
    spark, tmp_path, configured, in_tasks
):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if configured:
        session.conf.set(config_key, configured)
    df = session.range(1).withColumn(
        "limit", F.udf(lambda: TaskContext.get().getLocalProperty(config_key))()
    )
    for partition_by, expected in ((("id",), in_tasks), ((), configured)):
        table = Table(
            session, f"{tmp_path}/{len(partition_by)}", partition_by=partition_by
        )
        table.append(df)
        assert values(table.read(), "limit") == [expected]
    assert (
        session.conf.get(config_key, None) == configured
        and spark.sparkContext.getLocalProperty(config_key) is None
    )
