"""Export of reports as CSV outputs, one folder per report, replaced on every run.

A run writes every report into a new run folder and then publishes the run (``sinks.publish``), so
the current outputs are always one complete set and earlier runs are never overwritten.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger.sinks.csv_text import KEEP_TEXT
from spreadledger.sinks.publish import current_run, publish, run_path

MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _printable(df: DataFrame) -> DataFrame:
    """A one-column report's NULL value is written as an empty field instead of a dropped line."""
    if len(df.columns) != 1:
        return df
    (name,) = df.columns
    field = df.schema[name]
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(F.col(name), MICROSECONDS)
    else:
        text = F.col(name).cast("string")
    return df.select(F.coalesce(text, F.lit("")).alias(name))


def export_report(df: DataFrame, path: str) -> int:
    """Write the report as CSV with a header into the new folder ``path``; returns the rows written.

    The row count is observed while writing, so the report is computed once. Timestamps keep
    microseconds; an empty report still gets its header line.
    """
    seen = Observation()
    (
        _printable(df)
        .observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .options(header=True, **KEEP_TEXT)
        .option("timestampNTZFormat", MICROSECONDS)
        .option("timestampFormat", MICROSECONDS + "XXX")
        .csv(path)
    )
    return int(seen.get.get("rows", 0))


def export_reports(reports: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> dict[str, int]:
    """Export several reports as concurrent Spark jobs, then publish them as the current set.

    Returns rows written per report; ``current_reports(spark, out_dir)`` names the folder holding
    the newest complete set, one sub-folder per report.
    """
    spark = next(iter(reports.values())).sparkSession
    run_id = uuid.uuid4().hex
    folder = run_path(out_dir, run_id)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(export_report, df, f"{folder}/{name}") for name, df in reports.items()}
        counts = {name: f.result() for name, f in futures.items()}
    publish(spark, out_dir, run_id)
    return counts


def current_reports(spark, out_dir: str) -> str:
    return run_path(out_dir, current_run(spark, out_dir))
