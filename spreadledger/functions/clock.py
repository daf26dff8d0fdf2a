"""Quote times: ISO-8601 text with a required offset, read on the quote's own clock.

Archive folders and quote dates use the clock fields as written, ignoring the offset, so
``2024-07-15T23:30:00-06:00`` belongs to day 15, hour 23. Only the hourly statistics need the
instant, which applies the offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by Z, +HH:MM, -HH:MM, +HHMM or -HHMM; no fraction, offset required.
QUOTE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9](Z|[+-][0-9]{2}:?[0-9]{2})\z"


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def clock_timestamp(text: Column) -> Column:
    """The clock fields as a TIMESTAMP_NTZ, independent of the session time zone.

    NULL when the fields do not form a valid date and time (month 13, February 30, hour 24).
    """
    return F.try_make_timestamp_ntz(
        _field(text, 1, 4),
        _field(text, 6, 2),
        _field(text, 9, 2),
        _field(text, 12, 2),
        _field(text, 15, 2),
        _field(text, 18, 2),
    )


def has_quote_time_shape(text: Column) -> Column:
    shaped = F.coalesce(text.rlike(QUOTE_TIME_SHAPE), F.lit(False))
    return shaped & clock_timestamp(text).isNotNull()


def clock_date(text: Column) -> Column:
    return F.to_date(clock_timestamp(text))


def clock_parts(text: Column) -> dict[str, Column]:
    """Zero-padded year, month, day and hour text taken from the clock fields."""
    return {
        "year": F.substring(text, 1, 4),
        "month": F.substring(text, 6, 2),
        "day": F.substring(text, 9, 2),
        "hour": F.substring(text, 12, 2),
    }


def quote_instant(text: Column) -> Column:
    """The instant the quote time denotes, with its offset applied, as a TIMESTAMP."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    clock = F.timestamp_diff("SECOND", epoch, clock_timestamp(text))
    offset = F.regexp_extract(text, r"([+-])([0-9]{2}):?([0-9]{2})\z", 0)
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, -2, 2).try_cast("int")
    signed = F.when(offset == "", 0).when(offset.startswith("-"), -minutes).otherwise(minutes)
    return F.timestamp_seconds(clock - signed * 60)
