"""Tests for approximate and iterative queries against brute-force reference implementations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, stdev

import pytest

from spendloom.operators import baseline
from spendloom.queries import anomalies, catalogue, labels, quality
from tests.builders import make_spend_df, values
from tests.comparison import run_sql


def collect_sql_rows(query_name, tables_dir):
    return run_sql(catalogue.statement(query_name), tables_dir).to_pylist()


def test_approx_label_cardinality_is_within_tolerance(spark, damaged_tables):
    entries_by_key = defaultdict(list)
    for row in collect_sql_rows("reported_items", damaged_tables):
        project = row["project"] or {}
        label_arrays = {name: row[name] for name in ("labels", "system_labels", "tags")}
        for name, entries in (
            label_arrays | {"project_labels": project.get("labels")}
        ).items():
            for entry in entries or ():
                if entry and entry["key"] is not None:
                    entries_by_key[name, entry["key"]].append(
                        (entry["value"], project.get("id"))
                    )

    report = labels.approx_label_cardinality(spark, damaged_tables).collect()
    assert {row[:2]: row.entries for row in report} == {
        key: len(entries) for key, entries in entries_by_key.items()
    }
    for row in report:
        for estimate, observed in zip(
            (row.distinct_values, row.distinct_projects), zip(*entries_by_key[row[:2]])
        ):
            assert estimate == pytest.approx(
                len(set(observed) - {None}), rel=0.05, abs=2
            )


def test_approx_cost_quantiles_are_observed_costs_within_rank_tolerance(
    spark, damaged_tables
):
    costs_by_group = defaultdict(list)
    for row in collect_sql_rows("reported_items", damaged_tables):
        if row["cost"] is not None:
            costs_by_group[
                (row["service"] or {}).get("description"), row["usage_month"]
            ].append(row["cost"])

    report = quality.approx_cost_quantiles(spark, damaged_tables).collect()
    assert len(report) == len(costs_by_group)
    for row in report:
        costs = sorted(costs_by_group[row[:2]])
        assert (row.line_items, row.min_cost, row.max_cost) == (
            len(costs),
            costs[0],
            costs[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(costs, estimate) + 1
            max_rank = bisect_right(costs, estimate)
            tolerance = len(costs) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(costs)
                <= max_rank + tolerance
            )


def compute_trimmed_stats(daily_costs):
    """Recursively trim outlier ``(weekday, cost)`` pairs and return (inlier count, rounds, mean, residual stddev)."""
    if len(daily_costs) < 2:
        return len(daily_costs), 0, daily_costs[0][1], None
    means = {
        weekday: fmean(
            cost for row_weekday, cost in daily_costs if row_weekday == weekday
        )
        for weekday in dict(daily_costs)
    }
    residual_stddev = stdev(cost - means[weekday] for weekday, cost in daily_costs)
    inliers = [
        (weekday, cost)
        for weekday, cost in daily_costs
        if abs(cost - means[weekday]) <= 3 * residual_stddev + 1e-6
    ]
    if inliers == daily_costs:
        return (
            len(daily_costs),
            0,
            fmean(cost for _, cost in daily_costs),
            residual_stddev,
        )
    count, rounds, mean, residual_stddev = compute_trimmed_stats(inliers)
    return count, rounds + 1, mean, residual_stddev


def test_robust_baseline_matches_recursive_reference(spark, tables):
    series = defaultdict(list)
    for row in collect_sql_rows("training_series", tables):
        series[row["project_id"]].append(
            (row["usage_start_date"].weekday(), float(row["total_net_cost"]))
        )

    report = anomalies.robust_spend_baseline(spark, tables).collect()
    assert len(report) == len(series) and max(row.rounds for row in report) > 2
    for row in report:
        assert row[1:] == pytest.approx(
            (
                len(series[row.project_id]),
                *compute_trimmed_stats(series[row.project_id]),
            ),
            abs=1e-6,
        )


def test_constant_and_single_day_series_are_not_trimmed(spark):
    spend_df = make_spend_df(
        spark, {"constant": dict.fromkeys(range(-99, 1), 0.1), "single": {1: 5}}
    )
    report = values(
        baseline.robust_baseline(spend_df),
        "project_id",
        "kept_days",
        "rounds",
        "residual_stddev",
    )
    assert report == [("constant", 100, 0, 0), ("single", 1, 0, None)]
