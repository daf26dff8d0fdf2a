"""Tables stored by day, where a refresh writes only the days whose rows changed.

A refresh reduces each table to one fingerprint per day and compares it with the one published
last. Only days that differ are written, into folders of the new run:
``<root>/<table>/run=<run id>/event_date=<day>``. A list of all days, each with the run that holds
it, is then published with a single commit record. Days that did not change stay where they are, a
failed refresh leaves the published list and its files as they were, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadledger.sinks.layout import DEFAULT_ROWS_PER_FILE, cluster_for_write
from spreadledger.sinks.publish import current_run, publish

DAY = "event_date"
LISTED = "table_name string, event_date date, run_id string, n_rows long, digest string, rows_before long, changed boolean"


def day_fingerprints(table: DataFrame) -> DataFrame:
    """For each day the number of rows and a digest that ignores their order but counts repeats.

    The digest adds up two hashes per row, so days combine like any sum: a busy day is reduced on
    every task before the shuffle. NULLs are marked, since a hash alone would skip them.
    """
    columns = [F.col(c) for c in table.columns]
    values = [*columns, *(c.isNull() for c in columns)]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return table.groupBy(DAY).agg(F.count(F.lit(1)).alias("n_rows"), F.concat_ws(" ", *sums).alias("digest"))


def refresh_days(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Bring the stored ``tables`` up to date; returns the days that changed:
    ``table_name, event_date, rows_before, rows_after``.

    Each table has a column ``event_date``; rows without a date form one day, NULL. A day without
    rows any more leaves the list. Stored tables that are not named stay as they are.
    """
    run_id = uuid.uuid4().hex
    found = [
        day_fingerprints(table).select(F.lit(name).alias("table_name"), DAY, F.struct("n_rows", "digest").alias("now"))
        for name, table in tables.items()
    ]
    stored = _listed(spark, root).select("table_name", DAY, F.struct("n_rows", "digest", "run_id").alias("before"))
    # One row per day on either side, brought together by grouping, which also matches NULL days.
    days = (
        reduce(DataFrame.unionByName, found)
        .unionByName(stored, allowMissingColumns=True)
        .groupBy("table_name", DAY)
        .agg(F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before"))
    )
    same = F.col("now.n_rows").eqNullSafe(F.col("before.n_rows")) & F.col("now.digest").eqNullSafe(F.col("before.digest"))
    changed = F.col("table_name").isin(*tables) & ~same
    listed = days.select(
        "table_name",
        DAY,
        F.when(~changed, F.col("before.run_id")).when(F.col("now").isNotNull(), F.lit(run_id)).alias("run_id"),
        F.when(changed, F.coalesce("now.n_rows", F.lit(0))).otherwise(F.col("before.n_rows")).alias("n_rows"),
        F.when(changed, F.col("now.digest")).otherwise(F.col("before.digest")).alias("digest"),
        F.coalesce("before.n_rows", F.lit(0)).alias("rows_before"),
        changed.alias("changed"),
    )
    listed.coalesce(1).write.parquet(_list_path(root, run_id))
    changes = spark.read.schema(LISTED).parquet(_list_path(root, run_id)).filter("changed")
    written = {r.table_name for r in changes.filter("n_rows > 0").select("table_name").distinct().collect()}
    for name in written:
        sizes = changes.filter((F.col("table_name") == name) & (F.col("n_rows") > 0)).select(DAY, "n_rows")
        rows = cluster_for_write(tables[name], [DAY], rows_per_file, sizes=sizes)
        rows.write.partitionBy(DAY).parquet(f"{root}/{name}/run={run_id}")
    if not changes.isEmpty():
        publish(spark, root, run_id)
    return changes.select("table_name", DAY, "rows_before", F.col("n_rows").alias("rows_after"))


def read_days(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """The published rows of a table, each day from the run that holds it.

    The driver lists one folder per day; a filter on ``event_date`` prunes the others.
    """
    days = _listed(spark, root).filter(F.col("table_name") == table).select("run_id", DAY).collect()
    if not days:
        return spark.createDataFrame([], schema)
    base = f"{root}/{table}"
    paths = [f"{base}/run={run}/{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}" for run, day in days]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)


def _list_path(root: str, run_id: str) -> str:
    return f"{root}/_days/run={run_id}"


def _listed(spark: SparkSession, root: str) -> DataFrame:
    """The published days, one row each; none before the first refresh."""
    try:
        run_id = current_run(spark, root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LISTED)
    return spark.read.schema(LISTED).parquet(_list_path(root, run_id)).filter("run_id is not null")
