"""Boundary tests for baseline scores, thresholds and anomaly selection."""

from datetime import date

from spendloom.operators import anomalies, baseline
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import schemas
from spendloom.sources.schemas import create_local_df
from tests.builders import (
    make_alert_log_df,
    make_alert_log_row,
    money,
    noon_utc,
    october,
    make_spend_df,
    values,
)

SCORES_SCHEMA = """
    project_id string, usage_start_date date, project_name string, total_net_cost decimal(38,6),
    lower_bound double, upper_bound double, is_anomaly boolean
"""


def score(project_id, cost, upper=200.0, lower=100.0, day=10):
    return {
        "project_id": project_id,
        "usage_start_date": october(day),
        "total_net_cost": money(cost),
        "lower_bound": lower,
        "upper_bound": upper,
        "is_anomaly": not lower <= cost <= upper,
    }


def make_metrics_df(spark, *scores):
    return anomalies.anomaly_metrics(
        create_local_df(spark, SCORES_SCHEMA, list(scores))
    )


def override(
    project_id, start_date, end_date, created, delta=None, percent=None, max_cost=None
):
    fields = (
        project_id,
        start_date,
        end_date,
        percent,
        delta,
        max_cost,
        noon_utc(october(created)),
    )
    return dict(zip(schemas.column_names(schemas.THRESHOLD_SETTINGS), fields))


def make_overrides_df(spark, *rows):
    return create_local_df(spark, schemas.THRESHOLD_SETTINGS, list(rows))


def test_constant_series_is_not_flagged_and_unseen_weekdays_are_not_scored(spark):
    series = {
        "constant": dict.fromkeys(range(-99, 23), 333.333333),
        "new": {20: 900, 21: 900, 22: 9},
        "one": {1: 2000},
    }
    scores_df = baseline.baseline_scores(make_spend_df(spark, series), DEFAULT_SETTINGS)
    assert values(scores_df.groupBy("project_id", "is_anomaly").count()) == [
        ("constant", False, 122),
        ("new", None, 1),
        ("new", False, 2),
        ("one", None, 1),
    ]


def test_distance_and_ratio_are_relative_to_crossed_bound(spark):
    metrics_df = make_metrics_df(
        spark,
        score("a", 400),
        score("b", 50),
        score("c", 200),
        score("d", 5, upper=0.0, lower=0.0),
    )
    assert values(
        metrics_df,
        "project_id",
        anomalies.DISTANCE,
        anomalies.RATIO,
        anomalies.DIRECTION,
    ) == [
        ("a", 200, 1.0, "Above"),
        ("b", -50, 0.5, "Below"),
        ("c", None, None, None),
        ("d", 5, None, "Above"),
    ]


def test_latest_override_applies_without_merging_older_fields(spark):
    overrides_df = make_overrides_df(
        spark,
        override(
            "p", date(1901, 1, 1), date(2199, 1, 1), created=1, delta=500.0, percent=0.5
        ),
        override("p", october(2), october(2), created=2),
        override("p", october(4), None, created=3, delta=0.0),
        override("p", october(4), None, created=3, percent=0.9),
        override("p", None, october(9), created=9, delta=1.0),
        override("p", october(3), october(1), created=9, delta=2.0),
    )
    spend_df = make_spend_df(spark, {"p": dict.fromkeys(range(1, 5), 0), "q": {1: 0}})
    resolved_df = anomalies.with_thresholds(
        spend_df, overrides_df, DEFAULT_SETTINGS.alerts
    ).orderBy("project_id", "usage_start_date")
    assert [
        (row.delta_threshold, row.percent_threshold, row.has_override)
        for row in resolved_df.collect()
    ] == [
        (500, 0.5, True),
        (150, 0.05, True),
        (500, 0.5, True),
        (0, 0.05, True),
        (150, 0.05, False),
    ]


def test_dollar_thresholds_are_exclusive_and_percent_threshold_is_inclusive(spark):
    metrics_df = make_metrics_df(
        spark,
        score("exactly 150 over", 256.1, upper=106.1),
        score("exactly 5% over", 4200, upper=4000.0),
        score("under 5% over", 4199, upper=4000.0),
        score("no ratio", 900, upper=0.0, lower=0.0),
        score("at its floor", 900),
    )
    overrides_df = make_overrides_df(
        spark, override("at its floor", october(1), None, created=1, max_cost=900.0)
    )
    significant_df = anomalies.filter_significant_increases(
        metrics_df, overrides_df, DEFAULT_SETTINGS.alerts
    )
    assert values(significant_df, "project_id") == ["exactly 5% over"]


def test_only_unlogged_and_failed_recent_anomalies_are_unalerted(spark):
    projects = ("failed last", "sent last", "unknown flag", "two owners")
    old_scores = [score("oldest", 900, day=-5), score("too old", 900, day=-6)]
    metrics_df = make_metrics_df(
        spark, *[score(name, 900) for name in projects], *old_scores
    )
    later_timestamp = noon_utc(october(12))
    log_df = make_alert_log_df(
        spark,
        make_alert_log_row(10, project="failed last"),
        make_alert_log_row(
            10, project="failed last", sent=False, alert_log_timestamp=later_timestamp
        ),
        make_alert_log_row(10, project="sent last", sent=False),
        make_alert_log_row(
            10, project="sent last", alert_log_timestamp=later_timestamp
        ),
        make_alert_log_row(10, project="unknown flag", sent=None),
    )
    owners = [
        {"project_id": "two owners", "owner": owner} for owner in ("ada", "ada", None)
    ]
    owners_df = create_local_df(spark, schemas.PROJECT_OWNERS, owners)
    eligible_df = anomalies.eligible_anomalies(
        metrics_df, make_overrides_df(spark), owners_df, log_df, DEFAULT_SETTINGS
    )
    assert eligible_df.count() == 6
    assert values(anomalies.filter_unalerted(eligible_df), "project_id", "owner") == [
        ("failed last", "Owner Unknown"),
        ("oldest", "Owner Unknown"),
        ("two owners", "Owner Unknown"),
        ("two owners", "ada"),
    ]


def test_threshold_tuning_bucket_boundaries(spark):
    metrics_df = make_metrics_df(
        spark, *[score("p", cost) for cost in (249.99, 250, 700, 700.01)]
    )
    assert values(
        anomalies.threshold_tuning(anomalies.distance_histogram(metrics_df))
    ) == [
        ("01", "$0-49", 1, 4, "$49.99", "25.00%"),
        ("02", "$50-99", 1, 3, "$50.00", "25.00%"),
        ("10", "$450-500", 1, 2, "$500.00", "250.00%"),
        ("11", "Over $500", 1, 1, "$500.01", "250.00%"),
    ]
