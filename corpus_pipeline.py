"""From raw documents to packed training batches.

Each stage reads what the one before it kept, written as Parquet in between. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger.llm.decontamination import contaminated
from spreadledger.llm.exact_copies import exact_copies
from spreadledger.llm.language_id import UNKNOWN, fit_language_model, identify
from spreadledger.llm.packing import pack
from spreadledger.llm.similarity_join import near_duplicates
from spreadledger.llm.tables import column, saved, table
from spreadledger.llm.token_counts import token_counts

#: Below this mean probability a text is in none of the known languages.
LEAST_SCORE = 0.3
#: So many of a text's byte sequences must occur in labelled texts of its language. Documents in
#: these languages have 0.6 and more, those in other languages rarely over 0.45.
LEAST_FAMILIAR = 0.5


def _with_rows(docs: DataFrame, *others: Column) -> DataFrame:
    """Whole rows in one column, which keeps them apart from what a stage adds, whatever their names."""
    return docs.select(F.struct(*map(column, docs.columns)).alias("row"), *others)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have. Texts in other languages, without letters,
    empty or NULL go; repeated rows are judged alike."""
    found = identify(_with_rows(docs, column("text").alias("text")), fit_language_model(docs))
    known = (F.col("score") >= LEAST_SCORE) & (F.col("familiar") >= LEAST_FAMILIAR)
    return found.filter((F.col("lang_pred") != UNKNOWN) & known).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id. NULL and empty texts are
    equal; of rows that repeat an id and its text, one stays."""
    ident = F.coalesce(column("doc_id").cast("string"), F.lit(""))
    kept = exact_copies(docs).filter("kept").select(
        F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text_sha256").alias("document")
    )
    sha = F.sha2(F.coalesce(column("text"), F.lit("")).cast("binary"), 256)
    rows = _with_rows(docs, F.concat_ws(" ", ident, sha).alias("document"))
    return rows.join(kept, "document", "left_semi").dropDuplicates(["document"]).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Texts without words and rows
    without an id stay; rows that repeat an id stay or go together."""
    stays = F.bool_or(F.col("component_id") == F.col("doc_id"))
    dropped = near_duplicates(docs).groupBy("doc_id").agg(stays.alias("stays")).filter("not stays")
    return docs.join(dropped, "doc_id", "left_anti").select(*map(column, docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages. Empty and NULL texts stay, and so do rows without an id;
    rows that repeat an id stay or go together."""
    leaks = contaminated(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*map(column, docs.columns))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Batches of token sequences with little padding."""
    return pack(token_counts(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
