"""Cleaning and packing of a document collection for training.

Each stage takes ``(spark, docs, folder)`` and works on the documents that the
stage before it kept. ``folder`` holds the labels that the toxicity stage
learns from. All stages but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netstats.llm.exact_dedup import drop_exact_duplicates
from netstats.llm.packing import pack_documents
from netstats.llm.queries import toxicity_index
from netstats.llm.simhash import drop_near_duplicates
from netstats.llm.toxicity import drop_toxic
from netstats.operators.iterate import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    return drop_toxic(docs, toxicity_index(spark, folder, docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of texts that are equal but for white space."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' pieces in training sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``, each result written in between."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, folder)
        if name != STAGES[-1][0]:
            docs = materialize(docs)
    return docs
