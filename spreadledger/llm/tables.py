"""Tables written in the middle of a job, so that later steps never depend on one executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger.workspace import new_run_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation beyond this point, and ids made
    on the way stay the same in every later use.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def column(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and text of each row as ``doc_id`` and ``text``; other columns can't clash with ours."""
    return docs.select(
        column(id_column).cast("long").alias("doc_id"), column(text_column).cast("string").alias("text")
    )
