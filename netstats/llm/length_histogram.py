"""Exact histogram of encoded document lengths, with suffix sums for context limits.

One aggregation turns the documents into a table with a row per distinct
length. Sums over the longer lengths then answer, for every context limit, how
many tokens remain after truncation, how many documents are cut, and where the
quantiles lie, without reading the documents again.

Nulls and odd rows: a null text counts as empty and has length 0. Every row
counts, repeated ones too. Extra columns are ignored. An empty table gives an
empty histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netstats.llm.tokens import encode, load_encoding, tokenizer_path
from netstats.operators.iterate import materialize

BAND = 64  # lengths per band; sums run within bands and over the bands


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens)``: how many tokens each whole text has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path(tokenizer))
        for batch in batches:
            counts = [len(encode(encoding, value.as_py())) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``(n_tokens, documents, tokens)``: documents of each length and their tokens."""
    return (lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
            .withColumn("tokens", F.col("n_tokens") * F.col("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """The histogram with sums over longer documents, one row per observed length.

    Adds, taking ``n_tokens`` as a context limit: ``longer_documents`` (those
    it cuts), ``longer_tokens`` (their tokens before the cut),
    ``truncated_tokens`` (tokens left of the whole collection) and
    ``share_within`` (part of the documents that fit). For a limit L between
    two observed lengths a < L < b, the tokens left are
    ``truncated_tokens(a) + (L - a) * longer_documents(a)``.
    """
    banded = materialize(histogram).withColumn("band", F.floor(F.col("n_tokens") / BAND))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = (banded.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
             .select("band",
                     F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"),
                     F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
                     F.sum("d").over(every).alias("d_all"), F.sum("t").over(every).alias("t_all")))
    longer = (Window.partitionBy("band").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = banded.join(bands, "band").select(
        "n_tokens", "documents", "tokens",
        (F.col("d_after") + F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .alias("longer_documents"),
        (F.col("t_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .alias("longer_tokens"), "d_all", "t_all")
    return summed.select(
        "n_tokens", "documents", "tokens", "longer_documents", "longer_tokens",
        (F.col("t_all") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents"))
        .alias("truncated_tokens"),
        (1 - F.col("longer_documents") / F.col("d_all")).alias("share_within"))


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``(context_limit, truncated_tokens, cut_documents)`` for limits of any value."""
    limit = F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits]))
    return (histogram.select("n_tokens", "documents", limit.alias("context_limit"))
            .groupBy("context_limit")
            .agg(F.sum(F.least("n_tokens", "context_limit") * F.col("documents"))
                 .alias("truncated_tokens"),
                 F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("documents"))
                       .otherwise(0)).alias("cut_documents")))


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return limits.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens"))
