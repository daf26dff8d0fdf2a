"""The corpus operators applied to the ``documents``, ``pages`` and ``benchmark`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger.llm.clustering import cluster
from spreadledger.llm.collocations import collocations
from spreadledger.llm.decontamination import contaminated
from spreadledger.llm.exact_copies import exact_copies
from spreadledger.llm.language_id import fit_language_model, identify
from spreadledger.llm.licences import licences
from spreadledger.llm.main_text import main_text
from spreadledger.llm.packing import pack
from spreadledger.llm.repeated_passages import remove_repeats
from spreadledger.llm.sentence_pieces import encode_pieces
from spreadledger.llm.similarity_join import near_duplicates
from spreadledger.llm.tables import table
from spreadledger.llm.token_counts import token_counts
from spreadledger.llm.web_archive import read_records, write_archives


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    kept = remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, similarity_percent=90)


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts, and the document that stays of each."""
    return exact_copies(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that documents contain."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record has it, after writing and reading the archives."""
    folder, index = write_archives(table(spark, tables_dir, "pages"))
    return read_records(folder, index).drop("url", "payload")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of all documents, with the fewest padding tokens."""
    return pack(token_counts(table(spark, tables_dir, "documents")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(table(spark, tables_dir, "pages"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licences(table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts(table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's sentence pieces and of the text that they decode to."""
    decoded = encode_pieces(table(spark, tables_dir, "documents"), decoded=True)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        F.element_at("edges", -1).cast("long").alias("n_bytes"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with the spread of its cluster and of all."""
    return cluster(table(spark, tables_dir, "embeddings"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, tables_dir, "documents"))
