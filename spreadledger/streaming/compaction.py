"""Keeping a daily copy of the spread archive up to date from what the hourly archive gained.

The hourly archive is read as a stream of files, so a run reads only those added since the last one
and appends their rows to ``year=/month=/day=/book=`` folders. Days without new rows are not
touched. A second stream counts what was appended. Both keep their progress beside the daily
archive: a failed run leaves it readable, and the next one completes it without repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger.sinks.archive import EMPTY_BOOK, GRAINS, archive_files, archive_layout
from spreadledger.sinks.csv_text import KEEP_TEXT
from spreadledger.streaming.monitor import DRAIN, start_batch_counts, wait_all

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, let Spark look up files in no more tasks than keep the cluster busy.

    A stream looks up each file of a batch again, by default in up to 10,000 tasks. For an archive of
    small files, starting these takes longer than reading it.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def compact_new(spark: SparkSession, hourly: str, root: str, hours_per_file: int = 24) -> DataFrame:
    """Bring the daily archive ``<root>/daily`` up to date; returns the days that gained rows:
    ``book, event_date, rows_before, rows_after``.

    Each run adds one file to a day and book, or several of ``hours_per_file`` hours each where a
    day holds too much for one.
    """
    layout, file_columns = archive_layout("day"), ["orderbook_timestamp", "bid", "ask", "spread"]

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex
    with few_listing_tasks(spark):
        added = archive_files(spark.readStream, hourly).repartition(n, *layout, F.floor(F.col("hour") / hours_per_file))
        writer = (
            added.select(*file_columns, *layout)
            .writeStream.format("csv")
            .options(header=True, **KEEP_TEXT)
            .option("path", f"{root}/daily")
            .option("checkpointLocation", f"{root}/progress/daily")
            .partitionBy(*layout)
        )
        wait_all([DRAIN.apply(writer).start()])

        counted = archive_files(spark.readStream, f"{root}/daily", "day")
        wait_all([start_batch_counts(counted, f"{root}/counts/run={run}", f"{root}/progress/counts", layout)])
    return _gains(spark, f"{root}/counts", run)


def _gains(spark: SparkSession, counts: str, run: str) -> DataFrame:
    """Row counts of each book and day before and after ``run``, where it added any."""
    fields = ", ".join([*(f"{c} int" for c in GRAINS["day"]), "book string, rows long, run string, batch long"])
    log = spark.read.schema(fields).parquet(counts)
    days = [*GRAINS["day"], "book"]
    # A batch that was replayed after a failure was counted by both runs.
    batches = log.groupBy("batch", *days).agg(F.max("rows").alias("rows"), F.bool_or(F.col("run") == run).alias("new"))
    totals = batches.groupBy(*days).agg(
        F.sum(F.when(~F.col("new"), F.col("rows")).otherwise(0)).alias("rows_before"),
        F.sum("rows").alias("rows_after"),
    )
    return totals.filter("rows_after > rows_before").select(
        F.when(F.col("book") != EMPTY_BOOK, F.col("book")).otherwise("").alias("book"),
        F.make_date(*GRAINS["day"]).alias("event_date"),
        "rows_before",
        "rows_after",
    )
