"""Data-inspection reports over raw transaction snapshots: time spans, busiest days, newest dates.

Descending orders put NULL first, so a row without a time ranks above every time. Top-k reports
use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed by a merge of
k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 10


def time_span(df: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    return df.agg(F.min(ts).alias("min"), F.max(ts).alias("max"))


def day_of_month_span(df: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    dom = F.dayofmonth(ts)
    return df.agg(F.min(dom).alias("min"), F.max(dom).alias("max"))


def daily_distinct_users(df: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """Distinct non-NULL users per calendar date; NULL times form one group with mdate NULL."""
    return df.groupBy(F.to_date(ts).alias("mdate")).agg(F.count_distinct("user_id").alias("mcount"))


def latest_timestamps(df: DataFrame, k: int = DEFAULT_K, ts: str = "event_timestamp") -> DataFrame:
    """The k newest times, one row per source row, repeats kept."""
    return df.select(ts).orderBy(F.col(ts).desc_nulls_first()).limit(k)


def highest_days_of_month(df: DataFrame, k: int = DEFAULT_K, ts: str = "event_timestamp") -> DataFrame:
    return (
        df.select(F.dayofmonth(ts).alias("day_of_month"))
        .distinct()
        .orderBy(F.col("day_of_month").desc_nulls_first())
        .limit(k)
    )


def latest_dates(df: DataFrame, k: int = DEFAULT_K, ts: str = "event_timestamp") -> DataFrame:
    return (
        df.select(F.to_date(ts).alias("event_date"))
        .distinct()
        .orderBy(F.col("event_date").desc_nulls_first())
        .limit(k)
    )


def busiest_days(df: DataFrame, k: int = DEFAULT_K, ts: str = "event_timestamp") -> DataFrame:
    """The k days with the most distinct users; ties go to the earlier date, a NULL date first."""
    return (
        daily_distinct_users(df, ts)
        .orderBy(F.col("mcount").desc(), F.col("mdate").asc_nulls_first())
        .limit(k)
    )
