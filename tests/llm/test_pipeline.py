"""The corpus pipeline on made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    docs = spark.read.parquet(f"{data_dir()}/odd/documents.parquet")
    passage = spark.read.parquet(f"{data_dir()}/odd/benchmark.parquet").filter("text is not null").first().text
    base = docs.filter("text is not null and lang = 'en' and n_chars > 2000").orderBy("doc_id").first()
    copies = [(10**9 + 1, base.text), (10**9 + 2, base.text + " end"), (10**9 + 3, "12 34"), (10**9 + 4, "The of " + passage)]
    rows = [(i, text, None, "made up", len(text)) for i, text in copies]
    columns = docs.columns
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir()}/odd")
        assert docs.columns == columns
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 10**9 + 3 not in left["language"]
    assert base.doc_id not in left["exact copies"] and 10**9 + 1 in left["exact copies"]
    assert 10**9 + 2 not in left["near copies"]
    assert 10**9 + 4 in left["near copies"] and 10**9 + 4 not in left["benchmarks"]
    assert len(left["benchmarks"]) > 800


#: Made-up sentences in languages that no labelled document has.
FOREIGN = [
    "Ovo je rečenica na hrvatskom jeziku koja govori o vremenu i gradu, gdje ljudi žive i rade.",
    "Это предложение на русском языке о погоде и городе, где живут люди.",
    "これは日本語の文章です。天気と町について話します。",
    "Tämä on suomenkielinen lause, joka kertoo säästä ja kaupungista, jossa ihmiset asuvat.",
]


def test_other_languages_go_and_clean_documents_stay(spark):
    folder = f"{data_dir()}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    foreign = spark.createDataFrame([(10**9 + i, x, None, "made up", len(x)) for i, x in enumerate(FOREIGN)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.unionByName(foreign), folder).select("doc_id").collect()}
    readable = docs.filter(F.col("text").rlike(r"\p{L}")).count()
    assert not any(10**9 + i in kept for i in range(len(FOREIGN)))
    assert len(kept) >= 0.99 * readable


def test_stages_keep_odd_columns_and_take_empty_tables_and_repeats(spark):
    folder = f"{data_dir()}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    odd = docs.union(docs.limit(3)).selectExpr(
        "*", "7.5D as score", "'mine' as lang_pred", "doc_id as _row", "text as `a.b`", "1 as row", "2 as document"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, odd, folder)
        assert found.schema.names == odd.schema.names, name
        wrong = "score <> 7.5 or lang_pred <> 'mine' or not _row <=> doc_id or not `a.b` <=> text or row <> 1"
        assert found.count() > 0 and found.filter(wrong).count() == 0, name
        assert stage(spark, odd.limit(0), folder).count() == 0, name
    batches = corpus_pipeline.packed(spark, odd, folder)
    assert batches.select("doc_id").distinct().count() == odd.select("doc_id").distinct().count()
    assert corpus_pipeline.packed(spark, odd.limit(0), folder).count() == 0
