"""The corpus pipeline: from raw documents to a weighted mix of clean, distinct ones.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_warehouse.llm import decontaminate, exact_dedup, mixture, near_dedup, toxicity
from snapshot_warehouse.llm.queries import table, toxicity_chain
from snapshot_warehouse.session import store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers reject go."""
    return toxicity.drop_toxic(docs, toxicity_chain(docs, table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with identical texts, one stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by sharing 80% of their runs of five words, one stays."""
    return near_dedup.drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark go."""
    return decontaminate.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of the sources takes from each document."""
    return mixture.words_taken(*mixture.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
