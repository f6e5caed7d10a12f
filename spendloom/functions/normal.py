"""Normal distribution helpers for prediction intervals."""

from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error function approximation 7.1.26 of Abramowitz and Stegun (1964), accurate to 1.5e-7.
_ERF_SCALE = 0.3275911
_ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

# Round bounds to six decimal places, like costs, so a cost exactly on a bound compares equal to it.
BOUND_DECIMALS = 6


def critical_value(confidence_level: float) -> float:
    """Return the two-sided critical z-value for ``confidence_level``."""
    return NormalDist().inv_cdf((1 + confidence_level) / 2)


def confidence_band(
    mean: Column, stddev: Column, confidence_level: float
) -> dict[str, Column]:
    """Return the ``lower_bound`` and ``upper_bound`` columns of a symmetric interval around ``mean``."""
    margin = stddev * critical_value(confidence_level)
    return {
        "lower_bound": F.round(mean - margin, BOUND_DECIMALS),
        "upper_bound": F.round(mean + margin, BOUND_DECIMALS),
    }


def probability_within(z: Column) -> Column:
    """Return the probability that a value lies within ``z`` standard deviations of the mean."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + _ERF_SCALE * x)
    polynomial = reduce(
        lambda acc, coefficient: (acc + coefficient) * t,
        reversed(_ERF_COEFFICIENTS),
        0.0,
    )
    return 1 - polynomial * F.exp(-x * x)
