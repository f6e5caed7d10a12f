"""Run settings. Every job reads the current time from these settings, so runs are reproducible."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from spendloom.errors import SettingsError

# Output column -> the label keys that can populate it.
ColumnKeys = Mapping[str, Sequence[str]]

# Default label and tag keys to extract as columns. Deployments can override these.
RESOURCE_LABEL_COLUMNS = {
    "label_application_name": ["application-name"],
    "label_cost_center_gl_account": ["cost-center-gl-account"],
    "label_creator_name": ["creator-name"],
    "label_data_classification": ["data-classification"],
    "label_data_domain": ["data-domain"],
    "label_data_regulation": ["data-regulation"],
    "label_environment_type": ["environment-type"],
    "label_job_type": ["job-type"],
    "label_reporting_tool": ["reporting-tool"],
    "label_team_name": ["team-name"],
    "label_k8s_namespace": ["k8s-namespace"],
    "label_k8s_workload_name": ["k8s-workload-name"],
    "label_k8s_workload_type": ["k8s-workload-type"],
    "label_k8s_label_app": ["k8s-label/app"],
    "label_k8s_namespace_department_code": ["k8s-namespace-labels/departmentCode"],
    "label_k8s_namespace_tenant": ["k8s-namespace-labels/tenant"],
}
PROJECT_LABEL_COLUMNS = {
    "project_label_application_name": ["application-name"],
    "project_label_creation_date": ["creation-date"],
    "project_label_creator_name": ["creator-name"],
    "project_label_environment_type": ["environment-type"],
    "project_label_team_name": ["team-name"],
    "project_label_support_group_email": ["support-group-email"],
    "project_label_data_roles": ["data-roles"],
}
TAG_COLUMNS = {
    "tag_dataflow_job_id": ["dataflow-job-id", "dataflow_job_id"],
    "tag_dataflow_instance_type": ["dataflow-instance-type"],
    "tag_k8s_namespace": ["cluster-namespace", "k8s-namespace"],
    "tag_dataflow_job_name": ["dataflow_job_name"],
    "tag_enable_auto_delete": ["it_enable_auto_delete"],
    "tag_k8s_cluster_location": ["k8s-cluster-location"],
    "tag_cluster_node": ["cluster-node"],
}
MACHINE_ATTRIBUTES = ("memory", "cores", "cores_milliscale_multiplier", "machine_spec")

# SQL expression for net cost over the summary columns. Credits are negative, and invoice-level charges
# (or charges without a service) are not attributable to any usage.
NET_COST_FORMULA = (
    "CASE WHEN service_description <> 'Invoice' "
    "THEN total_cost + total_fcud_legacy - total_promotion ELSE 0 END"
)


@dataclass(frozen=True)
class Provider:
    """The cloud provider's naming conventions in the exports."""

    api_domain: str = "cloudapis.example"
    recommender_prefix: str = "provider"

    def machine_label(self, attribute: str) -> str:
        """Return the system label key for a virtual machine attribute."""
        return f"compute.{self.api_domain}/{attribute}"

    @property
    def machine_columns(self) -> ColumnKeys:
        return {
            attribute: [self.machine_label(attribute)]
            for attribute in MACHINE_ATTRIBUTES
        }


def validate_column_keys(columns: ColumnKeys) -> None:
    for column, keys in columns.items():
        if not column.isidentifier() or isinstance(keys, str) or not keys:
            raise SettingsError(
                f"label column {column!r} needs a plain name and a non-empty list of keys"
            )


@dataclass(frozen=True)
class LabelColumns:
    """The labels and tags to extract as columns, and the label key that identifies a team."""

    resource: ColumnKeys = field(default_factory=RESOURCE_LABEL_COLUMNS.copy)
    project: ColumnKeys = field(default_factory=PROJECT_LABEL_COLUMNS.copy)
    tags: ColumnKeys = field(default_factory=TAG_COLUMNS.copy)
    team_key: str = "team-name"

    def __post_init__(self) -> None:
        validate_column_keys({**self.resource, **self.project, **self.tags})


@dataclass(frozen=True)
class ModelSettings:
    """Eligibility criteria, forecast horizons and confidence levels for the spend models."""

    name: str = "project_net_cost_forecast"
    history_days: int = 400
    settling_days: int = 2
    eligibility_days: int = 365
    min_spend: float = 1000
    horizon: int = 90
    report_horizon: int = 30
    report_level: float = 0.95
    anomaly_level: float = 0.99


@dataclass(frozen=True)
class AlertSettings:
    """Thresholds, recipient and advice generation settings for anomaly alerts.

    ``generator`` specifies a text generator as ``module:function``. If it returns no text, ``fallback_advice`` is
    used. If neither is set, the advice is generated offline.
    """

    delta_threshold: float = 150.0
    percent_threshold: float = 0.05
    lookback_days: int = 28
    incident_gap_days: int = 7
    retry_failed: bool = True
    recipient: str = "cost-alerts"
    generator: str | None = None
    fallback_advice: str | None = None


@dataclass(frozen=True)
class Settings:
    """All inputs to a run other than its tables.

    Ingest days are UTC days; usage days are calendar days in ``time_zone``, the billing time zone.
    With ``snapshot_per_organization``, each organization's recommendations come from its own latest snapshot.
    """

    as_of: datetime
    start_date: date = date(2024, 8, 1)
    time_zone: str = "America/Los_Angeles"
    net_cost: str = NET_COST_FORMULA
    snapshot_per_organization: bool = False
    provider: Provider = field(default_factory=Provider)
    labels: LabelColumns = field(default_factory=LabelColumns)
    model: ModelSettings = field(default_factory=ModelSettings)
    alerts: AlertSettings = field(default_factory=AlertSettings)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise SettingsError("as_of must carry a time zone")
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError as error:
            raise SettingsError(f"unknown time zone {self.time_zone}") from error

    @classmethod
    def from_file(cls, path: str, as_of: datetime) -> Settings:
        """Read settings from a TOML file whose keys and sections match the field names."""
        sections = {
            "provider": Provider,
            "labels": LabelColumns,
            "model": ModelSettings,
            "alerts": AlertSettings,
        }
        try:
            values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            return cls(
                as_of,
                **values
                | {
                    name: section(**values.get(name, {}))
                    for name, section in sections.items()
                },
            )
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"{path}: {error}") from error

    @property
    def open_ingest_day(self) -> date:
        """The export day that is still receiving rows."""
        return self.as_of.astimezone(UTC).date()

    @property
    def last_closed_day(self) -> date:
        return self.open_ingest_day - timedelta(days=1)

    @property
    def local_today(self) -> date:
        return self.as_of.astimezone(ZoneInfo(self.time_zone)).date()

    @property
    def new_years_day(self) -> date:
        return date(self.local_today.year, 1, 1)

    @property
    def first_spend_day(self) -> date:
        """The earliest usage day retained in the per-project spend series."""
        return max(
            self.start_date,
            self.open_ingest_day - timedelta(days=self.model.history_days),
        )

    @property
    def first_eligibility_day(self) -> date:
        """The start of the window used to check whether a project has enough spend to model."""
        return self.local_today - timedelta(days=self.model.eligibility_days)

    @property
    def training_days(self) -> tuple[date, date]:
        """First and last usage day of the training window, which excludes recent days that are still incomplete."""
        return (
            self.local_today - timedelta(days=self.model.history_days),
            self.local_today - timedelta(days=self.model.settling_days),
        )

    @property
    def alert_days(self) -> tuple[date, date]:
        """First and last usage day that can still raise an alert."""
        return (
            self.local_today - timedelta(days=self.alerts.lookback_days),
            self.local_today + timedelta(days=1),
        )
