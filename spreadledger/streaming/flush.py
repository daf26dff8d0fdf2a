"""Flushing posted spread records into the hourly archive, reporting how many were processed.

The submissions are read as a stream up to what is available now, and the valid ones are written to
a table of their own first. The outputs all read that table, which no longer grows: records with a
usable quote time are appended to the CSV archive, the others are set apart, and both are counted.
Records that land in the meantime wait for the next flush. Each output keeps its own progress. If a
flush fails between two of them, the next one completes and counts what is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger.functions.clock import has_quote_time_shape
from spreadledger.sources import submissions
from spreadledger.streaming.monitor import DRAIN, Trigger, share_once, start_archive, start_batch_counts, wait_all


def flush_pending(
    spark: SparkSession,
    posted: DataFrame,
    archive: str,
    set_apart: str,
    checkpoint_root: str,
    trigger: Trigger = DRAIN,
) -> int:
    """Append valid submissions not flushed before; returns how many were processed."""
    assessed = submissions.assess_submissions(posted)
    records = ["submission_id", "orderbook_timestamp", "book", "bid", "ask", "spread"]
    pending = assessed.where(F.col("reject_reason").isNull()).select(
        *records, F.coalesce(has_quote_time_shape(F.col("orderbook_timestamp")), F.lit(False)).alias("usable")
    )
    _, valid = share_once(pending, f"{checkpoint_root}/valid", "usable", trigger)
    usable = valid.where("usable").select(*records)
    unusable = valid.where("not usable").select(*records)

    archiving = start_archive(usable, "submission_id", archive, f"{checkpoint_root}/archive", trigger)
    apart_writer = (
        unusable.writeStream.format("parquet")
        .option("path", set_apart)
        .option("checkpointLocation", f"{checkpoint_root}/set_apart")
    )
    counts = f"{checkpoint_root}/counts/run={uuid.uuid4().hex}"
    counting = start_batch_counts(valid.select("submission_id"), counts, f"{checkpoint_root}/count", trigger=trigger)
    wait_all([archiving, trigger.apply(apart_writer).start(), counting])
    return spark.read.schema("rows long").parquet(counts).agg(F.sum("rows")).first()[0] or 0
