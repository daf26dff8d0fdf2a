"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``corpus_jobs`` applies them to
the corpus tables of a folder.
"""
