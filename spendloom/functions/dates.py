"""Date arithmetic in an explicit time zone, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time
from itertools import groupby
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _wall_clock_seconds(timestamp: Column | str, time_zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))


def local_day(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of ``timestamp`` in ``time_zone``, accounting for daylight saving time."""
    return F.date_from_unix_date(
        F.floor(_wall_clock_seconds(timestamp, time_zone) / SECONDS_PER_DAY).cast("int")
    )


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the wall-clock hour of ``timestamp`` in ``time_zone``, formatted as ``YYYY-MM-DD HH``."""
    hour = F.floor(
        F.pmod(_wall_clock_seconds(timestamp, time_zone), SECONDS_PER_DAY)
        / SECONDS_PER_HOUR
    )
    return F.concat(
        local_day(timestamp, time_zone).cast("string"),
        F.lit(" "),
        F.lpad(hour.cast("string"), 2, "0"),
    )


def local_midnight(day: date, time_zone: str) -> Column:
    """Return the start of ``day`` in ``time_zone`` as a timestamp literal, allowing predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, ZoneInfo(time_zone)))


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return list(
        map(date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1))
    )


def on_local_days(timestamp: str, days: Collection[date], time_zone: str) -> Column:
    """Match ``timestamp`` to ``days`` in ``time_zone``, with one pushdown range filter per run of consecutive days."""

    def to_epoch_seconds(day: date, time_of_day: time) -> int:
        return int(datetime.combine(day, time_of_day, ZoneInfo(time_zone)).timestamp())

    ranges = []
    for _, run in groupby(
        enumerate(sorted(set(days))), lambda entry: entry[1].toordinal() - entry[0]
    ):
        run = [day for _, day in run]
        start = to_epoch_seconds(run[0], time.min)
        stop = to_epoch_seconds(run[-1], time(23, 59, 59, fold=1)) + 1
        ranges.append(
            f"({timestamp} >= timestamp_seconds({start}) AND {timestamp} < timestamp_seconds({stop}))"
        )
    # The SQL parser builds a balanced expression tree regardless of the number of ranges.
    return F.expr(" OR ".join(ranges) or "false")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp for the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def usage_month() -> Column:
    """Truncate the usage date to the first day of its month, aliased as ``usage_month``."""
    return F.trunc("usage_start_date", "month").alias("usage_month")
