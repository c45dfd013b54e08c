"""Dropping documents by decisions made elsewhere, row by row.

A row is known by its id and a hash of its text, so rows that share an id or
have none are still told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netstats.operators.iterate import materialize


def text_key() -> Column:
    """The hash of a row's text that tells it from other rows with its id."""
    return F.xxhash64("text").alias("text_key")


def keep_chosen(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that ``decided (doc_id, text_key, stays)`` drops.

    Rows that ``decided`` does not name stay. Of rows it keeps that repeat both
    id and text, one stays.
    """
    marks = materialize(decided.groupBy("doc_id", "text_key")
                        .agg(F.max("stays").alias("stays"), F.count(F.lit(1)).alias("rows"))
                        .where("NOT stays OR rows > 1")
                        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "stays"))
    same = docs["doc_id"].eqNullSafe(marks["_id"]) & (F.xxhash64(docs["text"]) == marks["_key"])
    rest = docs.join(marks, same, "left_anti")
    repeated = marks.where("stays")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
