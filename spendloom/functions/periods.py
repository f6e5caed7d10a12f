"""Usage date ranges for filtering reports and reconciliations."""

from __future__ import annotations

import calendar
from datetime import date, timedelta
from typing import NamedTuple


class Period(NamedTuple):
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a day (``YYYY-MM-DD``), a month (``YYYY-MM``), or an inclusive range of either (``A..B``)."""
        start, is_range, end = text.partition("..")
        if is_range:
            period = cls(cls.parse(start).first, cls.parse(end).last)
            if period.first > period.last:
                raise ValueError(f"{text} ends before it starts")
            return period
        is_month = len(text) == len("YYYY-MM")
        day = date.fromisoformat(f"{text}-01" if is_month else text)
        return cls(day, day).whole_months() if is_month else cls(day, day)

    def whole_months(self) -> Period:
        """Return the period expanded to full calendar months."""
        _, days_in_month = calendar.monthrange(self.last.year, self.last.month)
        return Period(self.first.replace(day=1), self.last.replace(day=days_in_month))

    def with_month_before(self) -> Period:
        """Return `whole_months` extended to include the preceding month."""
        return Period(
            self.first.replace(day=1) - timedelta(days=1), self.last
        ).whole_months()
