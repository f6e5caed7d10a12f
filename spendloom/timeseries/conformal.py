"""Prediction intervals that maintain nominal coverage when errors are non-normal and change over time.

Adaptive conformal inference (Gibbs and Candès, 2021) sets the interval half-width from a quantile of recent errors and
raises that quantile after each observation outside the interval. Errors are scaled by the model's standard error. The
half-width is at least the model's own and at most a fixed multiple of it, so past spikes cannot mask new ones.
"""

import math
from collections import deque
from collections.abc import Iterable
from statistics import NormalDist, median

import numpy as np

WINDOW_DAYS = 90
LEARNING_RATE = 0.02
MAX_SCALE_FACTOR = 3.0

# A level shift is accepted once it holds for most days in a window of this length.
LEVEL_DAYS = 7


class AdaptiveBand:
    """An adaptive prediction interval with a target ``coverage``, initially calibrated on ``errors``."""

    def __init__(self, coverage: float, errors: Iterable[float] = ()) -> None:
        self._level = self._quantile = coverage
        self._normal_reach = NormalDist().inv_cdf((1 + coverage) / 2)
        self._recent = deque(maxlen=WINDOW_DAYS)
        for error in errors:
            self.learn(error)

    @property
    def stretch(self) -> float:
        """The next day's interval half-width, as a multiple of the normal distribution's."""
        if not self._recent:
            return 1.0
        rank = min(
            max(math.ceil(self._quantile * (len(self._recent) + 1)), 1),
            len(self._recent),
        )
        return min(
            max(sorted(self._recent)[rank - 1] / self._normal_reach, 1.0),
            MAX_SCALE_FACTOR,
        )

    def learn(self, error: float) -> None:
        is_outside = (
            abs(error) > self._normal_reach
            and abs(error) > self.stretch * self._normal_reach
        )
        self._quantile = min(
            self._quantile + LEARNING_RATE * (is_outside - (1 - self._level)), 1.0
        )
        # Floor the quantile so that one day outside the interval offsets any long run of days inside it.
        self._quantile = max(self._quantile, self._level - LEARNING_RATE)
        self._recent.append(abs(error))


def compute_band_adjustments(
    training_errors: np.ndarray, forecast_errors: np.ndarray, coverage: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval shift and scale factor for each day of ``forecast_errors``, using only earlier days."""
    band = AdaptiveBand(coverage, training_errors.tolist())
    recent_errors = deque([0.0] * LEVEL_DAYS, LEVEL_DAYS)
    shifts = np.empty(len(forecast_errors))
    scale_factors = np.empty(len(forecast_errors))
    for day, error in enumerate(forecast_errors.tolist()):
        shifts[day], scale_factors[day] = median(recent_errors), band.stretch
        band.learn(error - median(recent_errors))
        recent_errors.append(error)
    return shifts, scale_factors
