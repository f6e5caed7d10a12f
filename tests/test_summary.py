"""Tests for line items, the daily summary, labels and cost reports against hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from spendloom.functions.entries import LABELS
from spendloom.functions.money import (
    format_dollars,
    format_percent,
    format_plain_dollars,
)
from spendloom.operators import (
    allocation,
    credits,
    dashboards,
    labels,
    line_items,
    quality,
    summary,
)
from spendloom.operators.ranking import with_rank
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources.schemas import create_local_df
from tests.builders import (
    make_costs_df,
    make_export_df,
    item,
    make_items_df,
    money,
    october,
    make_key_value_pairs,
    values,
)

COMMITMENT = "COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE"
CREDITS = [(COMMITMENT, -10), ("PROMOTION", -5), ("SOMETHING_NEW", -1), (None, None)]


def test_usage_days_follow_daylight_saving(spark):
    timestamps = [
        "2025-03-09T07:59:59",
        "2025-03-09T08:00:00",
        "2025-03-10T06:59:59",
        "2025-03-10T07:00:00",
    ]
    export_df = make_export_df(
        spark,
        *[item(usage_start_time=datetime.fromisoformat(f"{ts}Z")) for ts in timestamps],
    )
    days = values(
        line_items.with_usage_day(export_df, DEFAULT_SETTINGS.time_zone),
        "usage_start_date",
    )
    assert [day.day for day in days] == [8, 9, 9, 10]


def test_reports_exclude_incomplete_day_and_usage_before_start_date(spark):
    items_df = make_items_df(
        spark,
        item(22, 1),
        item(22, 2, arrives=23),
        item(None, 3, arrives=1),
        item(cost=4, usage_start_time=datetime(2024, 8, 1, 6, 59, 59, tzinfo=UTC)),
        item(cost=5, usage_start_time=datetime(2024, 8, 1, 7, tzinfo=UTC)),
        item(cost=6, ingest_date=date(2024, 7, 31)),
    )
    assert values(items_df, "cost") == [1, 5]


def test_credits_are_split_by_type_without_duplicating_cost(spark):
    row = summary.daily_summary(
        make_items_df(spark, item(1, 100, credits=CREDITS), item(1, None))
    ).first()
    assert (
        row.total_cost,
        row.total_credits,
        row.total_fcud_legacy,
        row.total_promotion,
    ) == (100, -16, -10, -5)
    assert (row.line_items, row.total_discount, row.total_usage_amount) == (2, 0, 0)


def test_sums_stay_exact_beyond_input_decimal_precision(spark):
    max_amount = Decimal("999999999999.999999")
    rows = [
        item(
            1,
            max_amount,
            credits=[(COMMITMENT, max_amount), ("PROMOTION", -max_amount)],
        )
    ] * 20
    assert values(
        summary.project_daily_spend(make_costs_df(spark, *rows), october(1)),
        "total_net_cost",
    ) == [60 * max_amount]


def test_computes_all_three_net_cost_definitions(spark):
    services = {"a": "Cloud Run", "b": "Invoice", "c": None}
    costs_df = make_costs_df(
        spark,
        *[
            item(1, 100, project=p, service=s, credits=CREDITS)
            for p, s in services.items()
        ],
    )
    report_df = allocation.net_cost_definitions(costs_df).drop("usage_month")
    assert values(report_df) == [
        ("a", 100, 95, 90, 84),
        ("b", 100, 0, 90, 84),
        ("c", 100, 0, 90, 84),
    ]


def test_unknown_credit_type_shows_as_reconciliation_difference(spark):
    daily_df = credits.daily_credits(
        make_costs_df(spark, item(1, 1234.5, credits=CREDITS), item(2, 1)), october(0)
    )
    first_row = (
        credits.monthly_credit_report(daily_df).orderBy("usage_start_date").first()
    )
    assert (first_row.total_credits, first_row.add_all_credit_types) == (
        "$ -16.00",
        "$ -15.00",
    )
    assert (first_row.total_net_cost, first_row.monthly_total_cost) == (
        "$ 1,224.50",
        "$ 1,235.50",
    )


def test_money_is_rounded_half_to_even_and_zero_has_no_sign(spark):
    amounts = ["-1234.505", "-0.004", "0.0125", "0.012500001", "0.135"]
    df = create_local_df(
        spark, "x decimal(38,9)", [{"x": money(amount)} for amount in amounts]
    )
    x = F.col("x")
    assert [
        row[1:]
        for row in values(
            df, x, format_dollars(x), format_plain_dollars(x), format_percent(x, 1)
        )
    ] == [
        ("$-1,234.50", "$-1234.50", "-123450.5%"),
        ("$0.00", "$0.00", "-0.4%"),
        ("$0.01", "$0.01", "1.2%"),
        ("$0.01", "$0.01", "1.3%"),
        ("$0.14", "$0.14", "13.5%"),
    ]


def test_summary_groups_label_lists_by_serialized_text(spark):
    label_lists = [
        None,
        [],
        make_key_value_pairs(("a", "1"), ("b", "2")),
        make_key_value_pairs(("a", "1, b:::2")),
        make_key_value_pairs(None),
        make_key_value_pairs((None, None)),
    ]
    daily_df = summary.daily_summary(
        make_items_df(spark, *[item(labels=entries) for entries in label_lists])
    )
    assert values(daily_df, "all_labels") == [
        "",
        "No Label Key:::No Label Value",
        "a:::1, b:::2",
    ]
    assert values(daily_df, "line_items") == [2, 2, 2]


def test_primary_key_distinguishes_rows_that_collide_on_legacy_key(spark):
    projects = [
        {"id": "ab", "name": ""},
        {"id": "ab", "name": None},
        {"id": "a", "name": "b"},
    ]
    rows = [item(project=project) for project in projects] + [
        item(project=projects[0], transaction_type="RESELLER")
    ]
    daily_df = summary.daily_summary(make_items_df(spark, *rows))
    assert len(set(values(daily_df, "pk"))) == 4
    assert values(summary.totals_by_legacy_key(daily_df), "summary_rows") == [4]


def test_pivots_return_first_matching_value_untruncated(spark):
    entries = make_key_value_pairs(
        None,
        ("K", "other case"),
        ("k", " a, b:::c "),
        ("k", "second"),
        ("n", None),
        ("e", ""),
        ("y", "y"),
    )
    keys_by_column = {
        "whole": ["k"],
        "null": ["n"],
        "empty": ["e"],
        "absent": ["z"],
        "either": ["z", "y", "e"],
    }
    pivoted_df = labels.label_table(
        summary.daily_summary(make_items_df(spark, item(labels=entries))),
        labels.PivotSpec(LABELS, keys_by_column),
    )
    assert values(pivoted_df, *keys_by_column) == [
        (" a, b:::c ", "No Label Value", "", None, "")
    ]


def test_extra_struct_fields_in_entries_are_dropped(spark):
    items_df = make_items_df(
        spark, item(tags=make_key_value_pairs(("cluster-node", "n1")))
    )
    extended_df = items_df.withColumn(
        "tags", F.transform("tags", lambda tag: tag.withField("inherited", F.lit(True)))
    )
    daily_df = summary.daily_summary(extended_df)
    assert daily_df.schema["tags"].dataType.elementType.names == ["key", "value"]
    assert values(
        labels.label_table(daily_df, labels.pivots(DEFAULT_SETTINGS)["tag_table"]),
        "tag_cluster_node",
    ) == ["n1"]


def test_joined_label_tables_match_wide_summary(spark):
    rows = [
        item(
            labels=make_key_value_pairs(("team-name", team)), transaction_type=txn_type
        )
        for team in "ab"
        for txn_type in ("x", None)
    ]
    daily_df = summary.daily_summary(make_items_df(spark, *rows))
    pivots = labels.pivots(DEFAULT_SETTINGS).values()
    joined_df = labels.join_label_tables(
        summary.published(daily_df),
        *[labels.label_table(daily_df, pivot) for pivot in pivots],
    )
    wide_df = labels.wide_summary(daily_df, pivots)
    assert (
        values(joined_df, *wide_df.columns) == values(wide_df) and wide_df.count() == 4
    )


def test_reports_from_summary_match_reports_from_line_items(spark):
    project = {"id": "p", "ancestors": [{"resource_name": "folders/1"}] * 2 + [None]}
    rows = [
        item(
            day,
            10,
            project=project,
            labels=make_key_value_pairs(("k", "v")),
            credits=CREDITS,
        )
        for day in (0, 1, 1)
    ] + [item()]
    daily_df = summary.with_net_cost(summary.daily_summary(make_items_df(spark, *rows)))
    for report_fn in (
        allocation.folder_spend,
        labels.cost_by_value,
        labels.key_cardinality,
    ):
        assert values(report_fn(daily_df)) == values(
            report_fn(make_costs_df(spark, *rows))
        )


def test_chargeback_falls_back_to_project_label_and_skips_missing_months(spark):
    project = {"id": "p", "labels": make_key_value_pairs(("team-name", "core"))}
    costs_df = make_costs_df(
        spark,
        item(
            -70,
            1,
            project=project,
            labels=make_key_value_pairs(("team-name", ""), ("team-name", "ignored")),
        ),
        item(-10, 2, project=project),
        item(1, 5, labels=make_key_value_pairs(("team-name", "core"))),
        item(1, 7),
    )
    report_df = allocation.team_chargeback(costs_df, "team-name").drop("usage_month")
    assert values(report_df) == [
        ("Unassigned", 7, None, None),
        ("core", 1, None, None),
        ("core", 2, None, None),
        ("core", 5, 2, 3),
    ]


def test_only_identical_rows_count_as_duplicates(spark):
    label_lists = [
        None,
        [],
        make_key_value_pairs(("a", None)),
        make_key_value_pairs((None, "a")),
        make_key_value_pairs(None),
        make_key_value_pairs((None, None)),
        None,
    ]
    export_df = make_export_df(
        spark,
        *[item(labels=entries) for entries in label_lists],
        item(-3, arrives=1, credits=[(None, 1)]),
    )
    report = quality.export_quality(export_df, DEFAULT_SETTINGS.time_zone).first()
    assert (
        report.repeated_rows,
        report.late_rows,
        report.max_lag_days,
        report.unknown_credit_rows,
    ) == (1, 1, 4, 1)


def test_repeated_dst_hour_is_grouped_into_one_dashboard_hour(spark):
    source_label = (dashboards.DATA_SOURCE_LABEL, "sales")
    query_fields = {"service": dashboards.WAREHOUSE_SERVICE, "sku": "Analysis"}
    rows = [
        item(
            **query_fields,
            labels=make_key_value_pairs(source_label),
            usage_start_time=datetime(2024, 11, 3, h, tzinfo=UTC),
        )
        for h in (8, 9)
    ]
    charges_df = dashboards.dashboard_charges(
        make_export_df(
            spark,
            *rows,
            item(**query_fields, labels=make_key_value_pairs(("a", "b"), source_label)),
        )
    )
    hourly_df = dashboards.hourly_cost(charges_df, DEFAULT_SETTINGS.time_zone)
    assert values(hourly_df, "usage_hour", "line_items") == [("2024-11-03 01", 2)]


def test_ranks_are_consecutive_across_partitions_of_a_large_group(spark):
    df = spark.range(60_000).withColumns(
        {"group": F.when(F.col("id") % 10 > 0, "large"), "x": F.hash("id")}
    )
    ranked_pdf = (
        with_rank(df, ["group"], [F.desc("x"), F.asc("id")], "rank")
        .toPandas()
        .fillna("none")
    )
    for _, group in ranked_pdf.groupby("group"):
        assert list(
            group.sort_values(["x", "id"], ascending=[False, True])["rank"]
        ) == list(range(1, len(group) + 1))
