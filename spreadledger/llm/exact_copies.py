"""Exact copies by radix partitioning: no digest decides whether two texts are equal.

A text is read as its byte length followed by its bytes. Documents are split by the length and the
first bytes, the groups that still hold several documents by the next bytes, and so on, until a
group has one document or its text has ended. Each pass looks at ``GROWTH`` times as many bytes as
the one before, so the number of passes grows with the logarithm of the longest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.llm.tables import saved, texts

FIRST_BYTES = 48
GROWTH = 32


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays; of rows that repeat both id and text, one
    does. NULL texts count as empty. A NULL id is smaller than any other; where a group has no
    other id, ``keep_id`` is NULL and one row stays. An empty table gives an empty result.
    """
    rows = texts(docs, id_column, text_column).select(
        "doc_id",
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("rest"),
    )
    rows = rows.select(
        "doc_id", F.octet_length("rest").cast("long").alias("branch"), F.sha2("rest", 256).alias("text_sha256"), "rest"
    )
    width, finished = FIRST_BYTES, []
    while True:
        rows = saved(_split(rows, width), "exact-copies")
        finished.append(rows.filter(F.col("rest").isNull()).drop("rest"))
        rows = rows.filter(F.col("rest").isNotNull()).drop("keep_id", "group_size")
        if rows.isEmpty():
            break
        width *= GROWTH
    groups = finished[0]
    for more in finished[1:]:
        groups = groups.unionByName(more)
    repeats = Window.partitionBy("doc_id", "keep_id", "text_sha256").orderBy("branch")
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"),
        "text_sha256",
    )


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Split each branch by the next ``width`` bytes; ``rest`` is NULL where the group is final."""
    rows = rows.withColumn("digits", F.substring("rest", 1, width))
    # Counted before any text moves, and written once so that the ids of the branches are fixed.
    groups = saved(
        rows.groupBy("branch", "digits")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
        .withColumn("next_branch", F.monotonically_increasing_id()),
        "exact-copies",
    )
    more = (F.col("group_size") > 1) & (F.octet_length("rest") > width)
    return rows.join(groups, ["branch", "digits"]).select(
        "doc_id",
        F.col("next_branch").alias("branch"),
        "text_sha256",
        "keep_id",
        "group_size",
        F.when(more, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
    )
