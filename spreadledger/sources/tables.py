"""Readers for the Parquet tables of a data folder.

Each table is ``<folder>/<name>.parquet``, a single file or a folder of part files. Batch reads go
through ``spark.read.parquet`` so filters and column pruning reach the scan. Streaming reads use a
glob pattern for the path, which the file stream source accepts for a single file as well as for a
folder that keeps receiving new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spreadledger import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its files.

    The last character of the file name is written as a one-letter glob class, so the same path
    matches a single landed file or a folder of them.
    """
    path = table_path(tables_dir, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deposits")


def withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "withdrawals")


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_events")


def user_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_snapshot")


def ticker_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticker_responses")


def order_book_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_book_responses")


def spread_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spread_submissions")


def monitored_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monitored_books")


def stream_ticker_responses(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    return stream_table(spark, tables_dir, "ticker_responses", schemas.FEED_RESPONSE, **kwargs)


def stream_spread_submissions(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    return stream_table(spark, tables_dir, "spread_submissions", schemas.SPREAD_SUBMISSION, **kwargs)
