"""Corrections matched with the receipts they correct while both keep arriving.

Both feeds run through one streaming query, which drops repeats and files each
batch's rows by day. A batch is matched with itself and with those earlier days
that can hold a partner, so a row finds its partner whichever came first and
however late, and a batch reads no more of the past than its own dates call for.
A batch that is run again after a failure replaces its own files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.sources.receipts import typed_receipts
from netstats.sources.tables import SCHEMAS
from netstats.streaming.receipts import run_to_end, use_rocksdb

EVENTS, MATCHES = "events", "matches"
EVENT = "kind string, id bigint, recipient_id string, receipt_no string, action string, at timestamp"
MATCH = "amendment_id bigint, entry_id bigint, filed_at timestamp"


def amendment_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The corrections feed at ``path`` (a Parquet file, folder or glob) as a stream."""
    use_rocksdb(spark)
    reader = spark.readStream.schema(SCHEMAS["receipt_amendments"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _events(receipts: DataFrame, amendments: DataFrame) -> DataFrame:
    """Valid receipts and corrections in one stream, each once."""
    valid = typed_receipts(receipts).where("reason IS NULL").select(
        F.lit("receipt").alias("kind"), F.col("entry_id").alias("id"), "recipient_id", "receipt_no",
        F.lit(None).cast("string").alias("action"), F.col("filed_at").alias("at"))
    fixes = amendments.select(F.lit("correction").alias("kind"), F.col("amendment_id").alias("id"),
                              "recipient_id", "receipt_no", "action", F.col("amended_at").alias("at"))
    return valid.unionByName(fixes).dropDuplicates(["kind", "id"])


def _of_kind(events: DataFrame, kind: str) -> DataFrame:
    return events.where(F.col("kind") == kind)


def _match(corrections: DataFrame, receipts: DataFrame, max_days: int) -> DataFrame:
    """Pairs of one receipt number where the correction follows within ``max_days`` days."""
    c, r = corrections.alias("c"), receipts.alias("r")
    waited = F.unix_micros("c.at") - F.unix_micros("r.at")
    same = (F.col("c.recipient_id") == F.col("r.recipient_id")) & (F.col("c.receipt_no") == F.col("r.receipt_no"))
    return c.join(r, same & waited.between(0, max_days * 86_400_000_000)).select(
        F.col("c.id").alias("amendment_id"), F.col("r.id").alias("entry_id"), F.col("r.at").alias("filed_at"))


def match_corrections(receipts: DataFrame, amendments: DataFrame, output: str, checkpoint: str,
                      max_days: int = 30) -> None:
    """File all available rows below ``output`` and match them, then stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch={batch_id:08d}"
        (batch.withColumn("day", F.to_date("at")).write.mode("overwrite").partitionBy("kind", "day")
         .parquet(os.path.join(output, EVENTS, part)))
        events = read_events(spark, output)
        new, old = events.where(F.col("batch") == batch_id), events.where(F.col("batch") < batch_id)
        span = {row["kind"]: row for row in new.groupBy("kind").agg(
            F.min("day").alias("first"), F.max("day").alias("last")).collect()}

        def near(rows: DataFrame, kind: str, before: int, after: int) -> DataFrame:
            """``rows`` of the days from ``before`` days ahead of the new ``kind`` to ``after`` behind."""
            if kind not in span:
                return rows.where("false")
            return rows.where(F.col("day").between(F.date_sub(F.lit(span[kind]["first"]), before),
                                                   F.date_add(F.lit(span[kind]["last"]), after)))

        fixes, filed = _of_kind(new, "correction"), _of_kind(new, "receipt")
        matches = (_match(fixes, near(_of_kind(old, "receipt"), "correction", max_days, 0), max_days)
                   .unionByName(_match(near(_of_kind(old, "correction"), "receipt", 0, max_days), filed, max_days))
                   .unionByName(_match(fixes, filed, max_days)))
        matches.write.mode("overwrite").parquet(os.path.join(output, MATCHES, part))

    run_to_end(_events(receipts, amendments).writeStream.foreachBatch(write)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_events(spark: SparkSession, output: str) -> DataFrame:
    """Everything filed so far, with its ``batch``, ``kind`` and ``day``."""
    return spark.read.schema(f"{EVENT}, batch bigint, day date").parquet(os.path.join(output, EVENTS))


def read_matches(spark: SparkSession, output: str, lateness_days: int | None = None) -> DataFrame:
    """``(amendment_id, entry_id, action, amended_at, filed_at)``: corrections with the receipts they match.

    A correction without a match has one row with both of the receipt's columns
    NULL. While receipts still arrive, name by how many days they can be late:
    then only corrections that no later receipt can match are reported so.
    """
    events = read_events(spark, output)
    found = spark.read.schema(MATCH).parquet(os.path.join(output, MATCHES))
    fixes = _of_kind(events, "correction").select(F.col("id").alias("amendment_id"), "action",
                                                  F.col("at").alias("amended_at"))
    joined = fixes.join(found, "amendment_id", "left").select(
        "amendment_id", "entry_id", "action", "amended_at", "filed_at")
    if lateness_days is None:
        return joined
    newest: Column = F.lit(_of_kind(events, "receipt").agg(F.max("at")).first()[0]).cast("timestamp")
    settled = F.col("amended_at") < newest - F.make_dt_interval(F.lit(lateness_days))
    return joined.where(F.col("entry_id").isNotNull() | F.coalesce(settled, F.lit(False)))
