"""Run the cost reporting, forecasting and alerting jobs. A SOURCE is a Parquet path or a catalog table."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.config import Settings
from spendloom.errors import SpendloomError
from spendloom.functions.periods import Period
from spendloom.operators import (
    anomalies,
    export_fields,
    forecasting,
    line_items,
    quality,
    reconciliation,
)
from spendloom.operators.dashboards import ChargeFilter
from spendloom.plans import (
    alerting,
    compaction,
    cycle,
    label_columns,
    rebuild,
    refresh,
    repair,
    training,
    views,
)
from spendloom.plans.load_index import MAIN_EXPORT
from spendloom.plans.reports import REPORTS, Reports, ReportInputs
from spendloom.plans.run_log import RunProgress
from spendloom.plans.warehouse import USAGE_DATE_COLUMN, Warehouse, stored
from spendloom.queries.catalogue import discover_queries
from spendloom.session import build_session
from spendloom.sources import exports, schemas
from spendloom.sources.json_lines import JsonExport
from spendloom.sources.tables import LOAD_ID
from spendloom.streaming import alerts, anomaly_flags, billing, recommendations, runner
from spendloom.streaming.inbox import FileSource

Job = Callable[[SparkSession, Namespace], None]

_JSON_PREFIX = "json:"
_EXPORT_HELP = f"billing exports; write {_JSON_PREFIX}FOLDER for one that is delivered as JSON lines"
_OUTPUT_HELP = (
    "write the whole result to this new Parquet folder instead of showing its head"
)
_PERIOD_HELP = (
    "only this usage day (YYYY-MM-DD), month (YYYY-MM) or range of them (FIRST..LAST)"
)
_BANDS_ARG_OPTIONS = {
    "type": alerting.BandSource,
    "choices": list(alerting.BandSource),
    "default": alerting.BandSource.BASELINE,
}


def _now() -> datetime:
    return datetime.now(UTC)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_settings(args: Namespace) -> Settings:
    as_of = args.as_of or _now()
    return (
        Settings.from_file(args.settings, as_of) if args.settings else Settings(as_of)
    )


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, _load_settings(args))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _report_run(run: RunProgress) -> None:
    days = "all" if run.usage_days is None else len(run.usage_days)
    summary = f"{run.records_added} rows added, {days} usage days rebuilt, bookmark {run.bookmark}"
    print(f"run {run.process_id} of {run.source}: {summary}")


def _report_counts(df: DataFrame, column: str, empty_message: str) -> None:
    counts = sorted(df.groupBy(column).count().collect())
    print(
        ", ".join(f"{column} {value}: {count}" for value, count in counts)
        or empty_message
    )


def _export_sources(args: Namespace, *names: str) -> list[exports.Source]:
    quarantine_path = f"{args.warehouse.rstrip('/')}/quarantine"
    return [
        (
            JsonExport(name.removeprefix(_JSON_PREFIX), quarantine_path)
            if name.startswith(_JSON_PREFIX)
            else name
        )
        for name in names
    ]


def _read_full_export(spark: SparkSession, args: Namespace) -> DataFrame:
    return exports.read_billing_export(spark, *_export_sources(args, *args.export))


def _build_named_exports(args: Namespace) -> dict[str, exports.Export]:
    additional_exports = {
        name: _export_sources(args, source) for name, source in args.further_export
    }
    exports_by_name = {
        MAIN_EXPORT: _export_sources(args, *args.export),
        **additional_exports,
    }
    if len(exports_by_name) <= len(args.further_export):
        raise SpendloomError("every export needs a name of its own")
    return exports_by_name


def _read_recommendation_snapshots(
    spark: SparkSession, args: Namespace
) -> DataFrame | None:
    return (
        exports.read_recommendations(spark, *args.recommendations)
        if args.recommendations
        else None
    )


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Load the newly closed export days and update the reporting tables."""
    warehouse = _warehouse(spark, args)
    pending = _build_named_exports(args)
    snapshots = _read_recommendation_snapshots(spark, args)
    if args.regions:
        warehouse.geo_regions.create(
            exports.read_source(spark, args.regions, schemas.GEO_REGIONS)
        )
    if args.full:
        _report_run(
            refresh.full_refresh(warehouse, pending.pop(MAIN_EXPORT), snapshots)
        )
    if pending:
        for run in refresh.refresh_exports(
            warehouse, pending, None if args.full else snapshots
        ):
            _report_run(run)
    if args.publish_in:
        print(f"published {warehouse.publish_reporting_view(args.publish_in)}")


def run_cycle(spark: SparkSession, args: Namespace) -> None:
    """Refresh the tables, then run alerting on success. This is the only job that needs a daily schedule."""
    result = cycle.daily_cycle(
        _warehouse(spark, args),
        _build_named_exports(args),
        _read_recommendation_snapshots(spark, args),
        args.scores,
    )
    for run in result.loads:
        _report_run(run)
    _report_counts(result.outcomes, "status", "nothing to alert")


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill an export month by month, resuming after the last completed month."""
    warehouse = _warehouse(spark, args)
    export = _read_full_export(spark, args)
    for run in refresh.backfill(warehouse, export, name=args.name):
        _report_run(run)
    rebuild.extend_taxonomy(warehouse, export)


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by incremental loads in the detail table and the run log."""
    result = compaction.compact(
        _warehouse(spark, args), args.min_loads, args.rows_per_file
    )
    print(
        f"{result.detail_folders} folders of {result.days} usage days merged, and {result.log_folders} of the run log"
    )


def run_labels(spark: SparkSession, args: Namespace) -> None:
    """Add columns for more label or tag keys, backfilling the stored history and applying them to future runs."""
    columns_by_table = {}
    for table, column, keys in args.column:
        columns_by_table.setdefault(table, {})[column] = keys.split(",")
    rewritten = label_columns.add_label_columns(
        _warehouse(spark, args), columns_by_table
    )
    print(f"rewrote {', '.join(rewritten) or 'nothing'}")


def run_withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back bad deliveries so that the next refresh reloads those days."""
    warehouse = _warehouse(spark, args)
    stored(warehouse.batch_log, "refresh")
    print(f"{refresh.withdraw(warehouse, args.since).count()} usage days restated")


def run_train(spark: SparkSession, args: Namespace) -> None:
    """Fit the spend models and record the new version."""
    warehouse = _warehouse(spark, args)
    spend = stored(warehouse.project_daily_spend, "refresh")
    anomaly_flags.store_bands(warehouse, spend)
    _report_counts(
        forecasting.fit_report(training.train(warehouse, spend)),
        "fitted",
        "no project is large enough",
    )
    if args.publish_in:
        published = views.publish_model_views(
            warehouse, args.publish_in, follow_clock=args.as_of is None
        )
        print(f"published {', '.join(published.values())}")


def run_owners(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the project owners table."""
    _warehouse(spark, args).project_owners.overwrite(
        exports.read_source(spark, args.owners, schemas.PROJECT_OWNERS)
    )


def run_thresholds(spark: SparkSession, args: Namespace) -> None:
    """Add project threshold overrides."""
    alerting.add_threshold_overrides(
        _warehouse(spark, args), exports.read_source(spark, args.overrides)
    )


def run_alert(spark: SparkSession, args: Namespace) -> None:
    """Score the stored spend, and write new anomalies to the outbox and the alert log."""
    warehouse = _warehouse(spark, args)
    settings = warehouse.settings
    scores = alerting.score_stored_spend(warehouse, args.scores)
    overrides = warehouse.threshold_settings.read()
    owners = warehouse.project_owners.read()
    if args.owners:
        owners = exports.read_source(spark, args.owners, schemas.PROJECT_OWNERS)

    if args.dry_run:
        metrics = anomalies.anomaly_metrics(scores)
        alert_log = alerting.read_committed_alerts(warehouse)
        _write_or_show(
            anomalies.eligible_anomalies(
                metrics, overrides, owners, alert_log, settings
            ),
            args.output,
        )
    else:
        outcomes = alerting.AlertHandler(warehouse).run_daily(scores, overrides, owners)
        _report_counts(outcomes, "status", "nothing to alert")
        if args.output:
            _write_or_show(outcomes, args.output)


def run_calls(spark: SparkSession, args: Namespace) -> None:
    """Process the JSON alert requests that have no recorded outcome."""
    warehouse = _warehouse(spark, args)
    handler = alerting.AlertHandler(
        warehouse, stored(warehouse.daily_summary, "refresh")
    )
    outcomes = handler.handle_calls(
        exports.read_source(spark, args.calls, schemas.ALERT_CALLS)
    )
    _report_counts(outcomes, "status", "no new calls")


def run_undelivered(spark: SparkSession, args: Namespace) -> None:
    """Record failed messages from delivery receipts so that the next alert run retries them."""
    alerting.record_failed_deliveries(
        _warehouse(spark, args), exports.read_source(spark, args.receipts)
    )


def _stream_alert_calls(
    warehouse: Warehouse, calls: DataFrame, continuous: runner.ContinuousMode | None
) -> StreamingQuery:
    return alerts.stream_alert_calls(
        alerting.AlertHandler(warehouse), calls, continuous
    )


# Each stream's input schema and the function that starts it.
STREAMS = {
    "billing": (schemas.BILLING_EXPORT, billing.stream_billing_export),
    "flags": (schemas.BILLING_EXPORT, anomaly_flags.stream_anomaly_flags),
    "calls": (schemas.ALERT_CALLS, _stream_alert_calls),
    "incidents": (schemas.ALERT_LOG, alerts.stream_incidents),
    "recommendations": (
        schemas.RECOMMENDATIONS_EXPORT,
        recommendations.stream_recommendation_state,
    ),
}


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have arrived in a directory since the last run."""
    schema, start_stream = STREAMS[args.stream]
    if schema == schemas.BILLING_EXPORT and not args.like:
        source = FileSource(*_export_sources(args, args.inbox), args.max_files)
    elif args.inbox.startswith(_JSON_PREFIX):
        raise SpendloomError(
            "only a billing export can be streamed as JSON lines, and only without --like"
        )
    else:
        schema = (
            exports.read_source(spark, args.like).schema.toDDL()
            if args.like
            else schema
        )
        source = runner.read_parquet_stream(spark, args.inbox, schema, args.max_files)
    continuous = runner.ContinuousMode(args.every, _now) if args.every else None
    start_stream(
        _warehouse(spark, args), source, continuous=continuous
    ).awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of input tables, or serve it from the warehouse."""
    scope = ChargeFilter(args.since, args.project, args.data_source)
    filters = ({"days": args.period} if args.period else {}) | (
        {"scope": scope} if scope != ChargeFilter() else {}
    )
    query = Reports if args.warehouse else discover_queries().get(args.name)
    if query is None:
        raise SpendloomError(
            f"{args.name} is served from the stored tables only; give --warehouse"
        )
    if not filters.keys() <= inspect.signature(query).parameters.keys():
        raise SpendloomError(f"{args.name} cannot be narrowed by these options")
    if args.warehouse:
        _write_or_show(
            Reports(_warehouse(spark, args), **filters)[args.name], args.output
        )
    else:
        _write_or_show(
            query(spark, args.tables, _load_settings(args), **filters), args.output
        )


def run_reports(spark: SparkSession, args: Namespace) -> None:
    """Write several reports from the stored tables, without reading the export or refitting a model."""
    for name, report_df in (
        Reports(_warehouse(spark, args), args.period)
        .write(args.names, args.output)
        .items()
    ):
        print(f"{name}: {report_df.count()} rows")


def run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the export with the stored summary, comparing daily cost or all metrics by the given dimensions."""
    warehouse = _warehouse(spark, args)
    export = _read_full_export(spark, args)
    items = line_items.filter_reportable_in_range(
        export, warehouse.settings, args.period
    )
    costs = ReportInputs(warehouse, args.period).costs
    if args.by:
        _write_or_show(
            reconciliation.differences(
                line_items.to_cost_rows(items), costs, *dict.fromkeys(args.by)
            ),
            args.output,
        )
    else:
        _write_or_show(
            quality.reconcile_cost(line_items.flatten(items), costs), args.output
        )


def run_trail(spark: SparkSession, args: Namespace) -> None:
    """Trace daily cost from the exports to the summary, and show how to resolve any discrepancy."""
    _write_or_show(
        repair.cost_trail(
            ReportInputs(_warehouse(spark, args), args.period),
            _build_named_exports(args),
        ),
        args.output,
    )


def run_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Find ingest days whose export data was appended to or restated after loading."""
    _write_or_show(
        repair.changed_deliveries(
            _warehouse(spark, args), _build_named_exports(args), args.since
        ),
        args.output,
    )


def run_repair(spark: SparkSession, args: Namespace) -> None:
    """Validate each reporting table against its upstream table, and rebuild the days that differ."""
    job = repair.stale_days if args.dry_run else repair.repair
    _write_or_show(job(ReportInputs(_warehouse(spark, args), args.period)), args.output)


def run_fields(spark: SparkSession, args: Namespace) -> None:
    """Show when each field started and stopped being populated in the loaded data."""
    items = stored(_warehouse(spark, args).usage_detail, "refresh").drop(
        USAGE_DATE_COLUMN, LOAD_ID
    )
    _write_or_show(export_fields.field_history(items), args.output)


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).replace('`', '')}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spendloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Job, requires_warehouse: bool = True
    ) -> ArgumentParser:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        if requires_warehouse:
            command.add_argument(
                "--warehouse", required=True, help="root folder of the stored tables"
            )
        command.add_argument(
            "--as-of",
            type=_parse_timestamp,
            help="run time, UTC unless it has an offset (default: now)",
        )
        command.add_argument("--settings", metavar="FILE", help="TOML file of settings")
        return command

    def add_export_command(name: str, job: Job) -> ArgumentParser:
        command = add_command(name, job)
        command.add_argument(
            "--export", nargs="+", required=True, metavar="SOURCE", help=_EXPORT_HELP
        )
        export_kwargs = {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "SOURCE"),
        }
        command.add_argument(
            "--further-export",
            **export_kwargs,
            help="an export with a bookmark of its own",
        )
        return command

    def add_load_command(name: str, job: Job) -> ArgumentParser:
        command = add_export_command(name, job)
        command.add_argument(
            "--recommendations",
            nargs="+",
            metavar="SOURCE",
            help="recommendation exports",
        )
        return command

    add_load_command("cycle", run_cycle).add_argument("--scores", **_BANDS_ARG_OPTIONS)

    command = add_load_command("refresh", run_refresh)
    command.add_argument(
        "--regions",
        metavar="SOURCE",
        help="place names of regions, stored once for maps",
    )
    command.add_argument(
        "--full", action="store_true", help="rebuild everything instead"
    )
    command.add_argument(
        "--publish-in",
        metavar="DATABASE",
        help="create the reporting view in this database",
    )

    command = add_command("backfill", run_backfill)
    command.add_argument(
        "--export", nargs="+", required=True, metavar="SOURCE", help=_EXPORT_HELP
    )
    command.add_argument(
        "--name", default=MAIN_EXPORT, help="the name of a further export"
    )

    command = add_command("compact", run_compact)
    command.add_argument(
        "--min-loads", type=int, default=2, help="leave days with fewer folders alone"
    )
    command.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)

    command = add_command("labels", run_labels)
    column_kwargs = {
        "nargs": 3,
        "action": "append",
        "required": True,
        "metavar": ("TABLE", "NAME", "KEY[,KEY]"),
    }
    command.add_argument(
        "--column",
        **column_kwargs,
        help="a new column, as in: label_table label_squad squad",
    )

    command = add_command("withdraw", run_withdraw)
    command.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="first ingest day to withdraw",
    )

    command = add_command("train", run_train)
    command.add_argument(
        "--publish-in",
        metavar="DATABASE",
        help="create the forecast and anomaly views there",
    )

    add_command("owners", run_owners).add_argument(
        "owners", metavar="SOURCE", help="rows of project_id and owner"
    )
    add_command("thresholds", run_thresholds).add_argument(
        "overrides", metavar="SOURCE", help="the new overrides"
    )

    command = add_command("alert", run_alert)
    command.add_argument("--scores", **_BANDS_ARG_OPTIONS)
    command.add_argument(
        "--owners",
        metavar="SOURCE",
        help="directory of project owners (default: the stored one)",
    )
    command.add_argument(
        "--dry-run",
        action="store_true",
        help="list the eligible anomalies and send nothing",
    )
    command.add_argument("--output", help=_OUTPUT_HELP)

    add_command("calls", run_calls).add_argument(
        "calls", metavar="SOURCE", help="the requests"
    )
    add_command("undelivered", run_undelivered).add_argument(
        "receipts", metavar="SOURCE", help="delivery receipts"
    )

    command = add_command("stream", run_stream)
    command.add_argument("stream", choices=STREAMS)
    command.add_argument(
        "--inbox",
        required=True,
        help=f"folder in which Parquet files arrive, or {_JSON_PREFIX}FOLDER",
    )
    command.add_argument(
        "--like",
        metavar="SOURCE",
        help="the files have this source's schema, not the usual one",
    )
    command.add_argument(
        "--max-files", type=int, help="files per batch (default: all that have arrived)"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, as in '10 minutes'",
    )

    command = add_command("query", run_query, requires_warehouse=False)
    command.add_argument(
        "name",
        choices=discover_queries() | REPORTS,
        metavar="NAME",
        help="see the 'queries' command",
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder of <table>.parquet inputs")
    source_group.add_argument("--warehouse", help="root folder of the stored tables")
    command.add_argument("--output", help=_OUTPUT_HELP)
    command.add_argument("--period", type=Period.parse, help=_PERIOD_HELP)
    command.add_argument(
        "--since",
        type=date.fromisoformat,
        help="dashboard reports: the first ingest day",
    )
    command.add_argument("--project", help="dashboard reports: only this project")
    command.add_argument(
        "--data-source", help="dashboard reports: only this data source"
    )

    command = add_command("reports", run_reports)
    command.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    command.add_argument(
        "--output",
        required=True,
        help="folder that gets a new Parquet folder per report",
    )
    command.add_argument("--period", type=Period.parse, help=_PERIOD_HELP)

    command = add_export_command("trail", run_trail)
    command.add_argument("--output", help=_OUTPUT_HELP)
    command.add_argument("--period", type=Period.parse, help=_PERIOD_HELP)

    command = add_export_command("deliveries", run_deliveries)
    command.add_argument(
        "--since", type=date.fromisoformat, help="first ingest day to compare"
    )
    command.add_argument("--output", help=_OUTPUT_HELP)

    command = add_command("repair", run_repair)
    command.add_argument(
        "--dry-run", action="store_true", help="list the days and rebuild nothing"
    )
    command.add_argument("--output", help=_OUTPUT_HELP)
    command.add_argument("--period", type=Period.parse, help=_PERIOD_HELP)

    add_command("fields", run_fields).add_argument("--output", help=_OUTPUT_HELP)

    command = add_command("reconcile", run_reconcile)
    dimension_kwargs = {
        "nargs": "+",
        "choices": line_items.DIMENSIONS,
        "metavar": "DIMENSION",
    }
    command.add_argument(
        "--by",
        **dimension_kwargs,
        help="list every figure that differs, by these summary columns",
    )
    command.add_argument(
        "--export", nargs="+", required=True, metavar="SOURCE", help=_EXPORT_HELP
    )
    command.add_argument("--output", help=_OUTPUT_HELP)
    command.add_argument("--period", type=Period.parse, help=_PERIOD_HELP)

    commands.add_parser("queries", help=list_queries.__doc__).set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        list_queries()
        return 0
    try:
        args.job(build_session(), args)
    except (SpendloomError, AnalysisException) as error:
        print(f"spendloom: {error}", file=sys.stderr)
        return 1
    return 0
