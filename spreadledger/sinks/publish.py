"""Publishing a set of outputs written together, with a single commit record.

Each run writes into ``<root>/runs/<run id>``. Only after everything is written does it append one
record naming the run to ``<root>/_published``; readers open the run of the newest record. A
failed run is never visible, the previous run stays current, and nothing is overwritten or
removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PUBLISHED = "_published"


def run_path(root: str, run_id: str) -> str:
    return f"{root}/runs/{run_id}"


def publish(spark: SparkSession, root: str, run_id: str) -> None:
    """Make ``run_id`` current with one appended commit record."""
    record = spark.range(1).select(
        F.lit(run_id).alias("run_id"),
        F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).alias("published_at"),
    )
    record.coalesce(1).write.mode("append").json(f"{root}/{PUBLISHED}")


def current_run(spark: SparkSession, root: str) -> str:
    """The run id of the newest commit record; one small aggregate over the commit log."""
    log = spark.read.schema("run_id string, published_at string").json(f"{root}/{PUBLISHED}")
    latest = log.agg(F.max_by("run_id", "published_at").alias("run_id")).first()
    if latest is None or latest["run_id"] is None:
        raise FileNotFoundError(f"Nothing published under {root}")
    return latest["run_id"]
