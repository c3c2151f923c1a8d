"""Partition predicates for incremental reads.

Each helper returns a filter on the zero-padded string partition columns
only, so the scan of a partitioned table prunes to the listed folders
(``PartitionFilters`` in the plan) instead of reading everything.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactlake.functions.timestamps import utc_wall_time


def local_today(as_of: dt.datetime, tz: str) -> dt.date:
    """The calendar date in ``tz`` at the UTC instant ``as_of`` (naive means UTC)."""
    aware = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(ZoneInfo(tz)).date()


def lookback_dates(as_of: dt.datetime, days: int, tz: str = "UTC") -> list[dt.date]:
    """Today in ``tz`` and the ``days`` previous dates (``days + 1`` in all)."""
    if days < 0:
        raise ValueError("the lookback must not be negative")
    today = local_today(as_of, tz)
    return [today - dt.timedelta(days=i) for i in range(days + 1)]


def day_filter(dates: list[dt.date], year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Rows whose (year, month, day) partition is one of ``dates``."""
    cond = None
    for d in dates:
        one = ((F.col(year) == f"{d.year:04d}") & (F.col(month) == f"{d.month:02d}")
               & (F.col(day) == f"{d.day:02d}"))
        cond = one if cond is None else cond | one
    return cond if cond is not None else F.lit(False)


def lookback_days(as_of: dt.datetime, days: int = 1, tz: str = "UTC") -> Column:
    """Today and ``days`` earlier days in ``tz``; rejects a negative lookback."""
    return day_filter(lookback_dates(as_of, days, tz))


def hour_filter(hours: list[dt.datetime]) -> Column:
    """Rows whose (year, month, day, hour) partition is one of ``hours``."""
    cond = None
    for h in hours:
        one = ((F.col("year") == f"{h.year:04d}") & (F.col("month") == f"{h.month:02d}")
               & (F.col("day") == f"{h.day:02d}") & (F.col("hour") == f"{h.hour:02d}"))
        cond = one if cond is None else cond | one
    return cond if cond is not None else F.lit(False)


def lookback_hours(as_of: dt.datetime, hours: int = 24) -> Column:
    """The current UTC hour and ``hours`` earlier ones; rejects fewer than one."""
    if hours < 1:
        raise ValueError("the hourly lookback must be at least one hour")
    top = as_of.replace(minute=0, second=0, microsecond=0)
    return hour_filter([top - dt.timedelta(hours=i) for i in range(hours + 1)])


def backfill_hours(start: dt.datetime, hours: int = 48) -> Column:
    """Hourly partitions in ``[start, start + hours)``."""
    first = start.replace(minute=0, second=0, microsecond=0)
    return hour_filter([first + dt.timedelta(hours=i) for i in range(hours)])


def in_hours(hours: list[dt.datetime]) -> Column:
    """Rows of the listed hourly partitions, however many there are."""
    return F.concat("year", "month", "day", "hour").isin([f"{hour:%Y%m%d%H}" for hour in hours])


def folder_hour() -> Column:
    """Start of the hour that the partition columns name, as wall time; NULL if they name none."""
    return utc_wall_time(F.concat("year", F.lit("-"), "month", F.lit("-"), "day", F.lit(" "), "hour", F.lit(":00")))


def on_or_before(date: dt.date) -> Column:
    """Rows whose (year, month, day) partition is on or before ``date``."""
    return F.concat(F.col("year"), F.col("month"), F.col("day")) <= F.lit(date.strftime("%Y%m%d"))


def recent_day_folders(root: str, as_of: dt.datetime, days: int = 4, tz: str = "UTC") -> list[str]:
    """Folder paths ``root/YYYY/MM/DD`` for today and the ``days - 1`` previous days."""
    return [f"{root.rstrip('/')}/{d:%Y/%m/%d}" for d in lookback_dates(as_of, days - 1, tz)]
