"""Storage of the normalized model as Parquet, published all tables at once.

Each refresh writes every table into a new run folder. Only after all of them are written does it
append one commit record naming that run to ``_published``; readers always open the run of the
newest commit. A failed run therefore leaves the previous model readable, and days that left the
snapshot disappear with the old run instead of lingering as with a dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spreadledger.sinks.layout import DEFAULT_ROWS_PER_FILE, cluster_for_write
from spreadledger.sinks.publish import current_run, publish, run_path

__all__ = ["current_run", "publish", "read_model_table", "run_path", "write_dimension", "write_fact"]


def write_fact(df: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> int:
    """Write a fact partitioned by ``event_date``, each day in files of about ``rows_per_file`` rows.

    Campaign days become several files written by several tasks, quiet days one file each. Returns
    the rows written.
    """
    return _write_counted(cluster_for_write(df, ["event_date"], rows_per_file), path, "event_date")


def write_dimension(df: DataFrame, path: str) -> int:
    return _write_counted(df, path)


def _write_counted(df: DataFrame, path: str, *folders: str) -> int:
    """The rows are counted while they are written, so the table need not be read again for it."""
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return int(seen.get.get("rows", 0))


def read_model_table(spark: SparkSession, model_root: str, table: str, run_id: str | None = None) -> DataFrame:
    run = run_id or current_run(spark, model_root)
    return spark.read.parquet(f"{run_path(model_root, run)}/{table}")
