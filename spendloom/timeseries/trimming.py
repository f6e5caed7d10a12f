"""Iterative outlier trimming around weekday means."""

import numpy as np

TRIMMED_SCHEMA = (
    "kept_days bigint, rounds bigint, mean_cost double, residual_stddev double"
)

OUTLIER_DEVIATIONS = 3
# Prevents floating-point errors in a constant series from being treated as outliers.
TOLERANCE = 1e-6


def trim_outliers(days: np.ndarray, costs: np.ndarray) -> dict[str, object]:
    """Repeatedly remove outliers relative to the weekday means until none remain, and return summary statistics."""
    weekdays = days % 7
    iterations, residual_stddev = 0, None
    while len(costs) >= 2:
        means = np.bincount(weekdays, costs, 7) / np.maximum(
            np.bincount(weekdays, minlength=7), 1
        )
        residuals = costs - means[weekdays]
        stddev = residuals.std(ddof=1)
        is_inlier = np.abs(residuals) <= OUTLIER_DEVIATIONS * stddev + TOLERANCE
        if is_inlier.all():
            residual_stddev = stddev
            break
        weekdays = weekdays[is_inlier]
        costs = costs[is_inlier]
        iterations = iterations + 1
    return {
        "kept_days": len(costs),
        "rounds": iterations,
        "mean_cost": costs.mean(),
        "residual_stddev": residual_stddev,
    }
