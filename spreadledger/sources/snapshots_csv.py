"""Staging snapshots from comma-separated files, and profiles of CSV folders.

Snapshot files have a header line, but fields bind to the fixed schema by position, never by
header name. Every field is read as text first and then cast, so the rules are explicit:

- an unquoted empty field is NULL, while a quoted empty string stays an empty string (in a
  one-column file a NULL is a blank line, and is kept);
- a timestamp written with an offset keeps its clock fields and drops the offset;
- a value that does not fit its type fails the load of that file, at the row where it occurs.

``split_snapshot`` is the lenient form: it sets bad lines apart instead of failing.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger import schemas
from spreadledger.functions.once import computed_once
from spreadledger.sinks.csv_text import READ_TEXT


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _typed(name: str, data_type: T.DataType) -> Column:
    text = F.col(name)
    if isinstance(data_type, T.StringType):
        return text
    value = text.try_cast(data_type)
    message = F.concat(F.lit(f"Value does not fit {data_type.simpleString()} in column {name}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)


def load_snapshot(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read one snapshot file (or folder of files) into typed columns bound by position.

    ``multi_line`` accepts line breaks inside quoted fields; each file is then read by one task.
    """
    text = (
        spark.read.schema(_as_text(schema))
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .options(**READ_TEXT)
        .csv(path)
    )
    typed = text.select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema.fields])
    if len(schema.fields) == 1:
        typed = typed.unionByName(_blank_lines_as_nulls(spark, path, schema))
    return typed


def _blank_lines_as_nulls(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """In a one-column file a NULL value is a blank line, which the CSV reader skips; count them back."""
    (field,) = schema.fields
    blank = spark.read.text(path).where(F.col("value") == F.lit(""))
    return blank.select(F.lit(None).cast(field.dataType).alias(field.name))


def load_snapshots(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Load each named snapshot (user_snapshot, deposits, withdrawals, user_events) from its path."""
    return {name: load_snapshot(spark, path, schemas.SNAPSHOTS[name]) for name, path in paths.items()}


def stage_snapshots(spark: SparkSession, paths: dict[str, str], staging_dir: str) -> DataFrame:
    """Load the snapshot files and write them as typed Parquet staging tables in a new folder.

    Returns one row per snapshot with the rows loaded, observed while writing. A file with a bad
    value fails its own write and raises before its table is reported.
    """
    counts = []
    for name, df in load_snapshots(spark, paths).items():
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{staging_dir}/{name}")
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "snapshot string, row_count bigint")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files without their headers, unchanged, as ``line``.

    Only the CSV reader skips the header of every file. It is told to split at a control character
    and to ignore quotes, which leaves the line whole; a line that has the character is cut, but is
    then kept whole as a corrupt record.
    """
    read = (
        spark.read.schema("value string, whole string")
        .options(header=True, enforceSchema=True, mode="PERMISSIVE", columnNameOfCorruptRecord="whole")
        .options(sep="\u0001", quote="", nullValue="\u0000")
        .csv(path)
    )
    return read.select(F.coalesce("whole", "value").alias("line"))


def split_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read one snapshot file (or folder of files) as (sound rows, rejected lines).

    Sound rows are those that ``load_snapshot`` gives for them. A line is rejected when its number of
    fields is wrong or a value doesn't fit its type: ``line`` is its full text, ``column_name`` the
    first column at fault (NULL for a wrong number of fields), ``fields`` what could be read, as text.
    Together they are the whole file. Every line stands for itself, so a quoted field can't go on in
    the next one.
    """
    as_text = T.StructType([*_as_text(schema).fields, T.StructField("_corrupt", T.StringType())])
    options = {**READ_TEXT, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    fields = computed_once(F.from_csv("line", as_text.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options))
    read = _lines(spark, path).select("line", fields.alias("fields"))

    fault = F.lit(None).cast("string")
    for f in reversed(schema.fields):
        text = F.col("fields")[f.name]
        if not isinstance(f.dataType, T.StringType):
            fault = F.when(text.isNotNull() & text.try_cast(f.dataType).isNull(), F.lit(f.name)).otherwise(fault)
    miscounted = F.col("fields._corrupt").isNotNull()
    assessed = read.select(
        "*", F.when(~miscounted, fault).alias("column_name"), computed_once(miscounted | fault.isNotNull()).alias("_bad")
    )
    sound = assessed.where(~F.col("_bad")).select(
        *[F.col("fields")[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    if len(schema.fields) == 1:
        sound = sound.unionByName(_blank_lines_as_nulls(spark, path, schema))
    return sound, assessed.where("_bad").select("line", "column_name", F.col("fields").dropFields("_corrupt").alias("fields"))


def stage_sound_rows(spark: SparkSession, paths: dict[str, str], staging_dir: str) -> DataFrame:
    """Write the sound rows of the snapshot files as typed Parquet tables and set bad lines apart.

    The tables are ``<staging_dir>/<snapshot>``. Rejected lines go to ``<staging_dir>/rejected`` and are
    returned: ``snapshot, id`` (NULL where it can't be read), ``column_name, line``.
    """
    for name, path in paths.items():
        sound, bad = split_snapshot(spark, path, schemas.SNAPSHOTS[name])
        sound.write.mode("errorifexists").parquet(f"{staging_dir}/{name}")
        has_id = "id" in schemas.SNAPSHOTS[name].names
        bad.select(
            F.lit(name).alias("snapshot"),
            (F.col("fields.id") if has_id else F.lit(None)).try_cast("long").alias("id"),
            "column_name",
            "line",
        ).write.mode("append").parquet(f"{staging_dir}/rejected")
    return spark.read.parquet(f"{staging_dir}/rejected")


def csv_datasets(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(dataset name, path) for each ``<name>.csv`` file or folder of part files inside ``folder``.

    Only file paths are listed (the binary-file source prunes the content column), so this reads
    no data; the list holds one entry per dataset.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    root = urlparse(folder.rstrip("/")).path
    rest = F.split(F.col("path"), re.escape(root + "/"), 2).getItem(1)
    entry = F.split(rest, "/").getItem(0)
    datasets = (
        files.select(F.regexp_replace(entry, r"\.csv$", "").alias("dataset"), entry.alias("entry"))
        .where(F.col("entry").endswith(".csv"))
        .distinct()
    )
    return sorted((r["dataset"], f"{folder.rstrip('/')}/{r['entry']}") for r in datasets.collect())


def profile_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Header columns with inferred types, and the first five data rows, of every dataset.

    Returns (columns, preview): columns has dataset, position, column_name and inferred_type;
    preview has dataset and the row as JSON. Type inference reads each dataset once. A folder
    without datasets gives two empty results.
    """
    columns = []
    preview = spark.createDataFrame([], "dataset string, row string")
    for name, path in csv_datasets(spark, folder):
        df = spark.read.option("header", True).option("inferSchema", True).csv(path)
        columns += [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
        first_rows = df.limit(5).select(
            F.lit(name).alias("dataset"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"),
        )
        preview = preview.unionByName(first_rows)
    profile = spark.createDataFrame(columns, "dataset string, position int, column_name string, inferred_type string")
    return profile, preview
