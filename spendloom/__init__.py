"""Cloud cost reporting, forecasting and alerting as Spark jobs."""

from spendloom.config import (
    AlertSettings,
    LabelColumns,
    ModelSettings,
    Provider,
    Settings,
)

__all__ = ["AlertSettings", "LabelColumns", "ModelSettings", "Provider", "Settings"]
