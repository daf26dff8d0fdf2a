"""Calendar-day predicates over naive event timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def midnight(day: str | dt.date) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so neither the session nor the process time zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def on_day(df: DataFrame, day: str | dt.date, ts: str = "event_timestamp") -> Column:
    """Rows whose calendar date is ``day``, whatever the time of day.

    A model table partitioned by ``event_date`` is filtered on that column, so only one partition
    folder is read; otherwise the half-open range [day, day + 1) on the timestamp reaches the scan.
    """
    if "event_date" in df.columns:
        return F.col("event_date") == F.lit(as_date(day))
    start = midnight(day)
    return (F.col(ts) >= ntz(start)) & (F.col(ts) < ntz(start + dt.timedelta(days=1)))


def up_to_day_end(df: DataFrame, day: str | dt.date, ts: str = "event_timestamp") -> Column:
    """Rows whose calendar date is at most ``day``."""
    if "event_date" in df.columns:
        return F.col("event_date") <= F.lit(as_date(day))
    return F.col(ts) < ntz(midnight(day) + dt.timedelta(days=1))


def between_midnights(start: str | dt.date, end: str | dt.date, ts: str = "event_timestamp") -> Column:
    """Both ends included: a time at exactly the end midnight matches, a microsecond later does not."""
    return F.col(ts).between(ntz(midnight(start)), ntz(midnight(end)))


def calendar_date(ts: str = "event_timestamp") -> Column:
    return F.to_date(F.col(ts))
