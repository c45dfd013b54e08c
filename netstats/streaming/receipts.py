"""Structured Streaming jobs over the receipts feed.

Receipts arrive as files in filing order. Every job here:

* reads the feed with a declared schema (``readStream``),
* removes repeated filings with a stateful ``dropDuplicates("entry_id")``,
  whose state lives in the query's checkpoint, so a copy that arrives in a
  later batch, or after a restart, is still dropped,
* writes each micro-batch with ``foreachBatch`` into a folder named by the
  batch id, overwriting it. A batch replayed after a failure has the same id
  and the same rows, so it replaces its own earlier output: every filing is
  counted exactly once.

Totals tables are kept as per-batch contributions, and every ``MERGE_EVERY``
batches these are merged with the base table into a new base. Readers fold the
newest base with the few batches after it, so reads stay quick however long the
feed runs. A late filing simply lands in the batch where it arrives.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netstats.operators.graph import merge_edges
from netstats.sources.receipts import VALID_COLUMNS, typed_receipts
from netstats.sources.saved_tables import newest_complete
from netstats.sources.tables import SCHEMAS, table_path

VALID_DIR = "valid"
REJECTED_DIR = "rejected"
MERGED_DIR = "merged"
MERGE_EVERY = 16


def receipt_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """The receipts feed at ``path`` (a Parquet file, folder or glob) as a stream."""
    use_rocksdb(spark)
    reader = spark.readStream.schema(SCHEMAS["donation_receipts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    # The de-duplication state holds every entry_id seen, so keep it in
    # RocksDB (off-heap, spills to local disk, checkpointed incrementally)
    # unless the session already chose a state store.
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _typed_once(stream: DataFrame) -> DataFrame:
    # Copies of a filing are identical, so keeping the first per entry_id is exact.
    return typed_receipts(stream).dropDuplicates(["entry_id"])


def _batch_path(folder: str, sub: str, batch_id: int) -> str:
    return os.path.join(folder, sub, f"batch={batch_id:08d}")


def _contributions(spark: SparkSession, output: str) -> DataFrame:
    """The newest base table together with the contributions of all batches after it."""
    merged = os.path.join(output, MERGED_DIR)
    base = newest_complete(spark, merged, "batch=")
    batches = spark.read.parquet(os.path.join(output, VALID_DIR))
    if base is None:
        return batches.drop("batch")
    return (batches.where(F.col("batch") > base).drop("batch")
            .unionByName(spark.read.parquet(_batch_path(output, MERGED_DIR, base))))


def _merge_batches(spark: SparkSession, output: str, batch_id: int,
                   merge: Callable[[DataFrame], DataFrame], every: int) -> None:
    """After every ``every``-th batch, write a new base that includes it."""
    done = newest_complete(spark, os.path.join(output, MERGED_DIR), "batch=")
    # A batch that is run again after its base was written gave the same rows.
    if (batch_id + 1) % every == 0 and (done is None or done < batch_id):
        merge(_contributions(spark, output)).write.mode("overwrite").parquet(
            _batch_path(output, MERGED_DIR, batch_id))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has stopped, and raise what stopped it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_receipts(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append valid filings (once each) to ``<output>/valid`` and rejected ones,
    with their reason, to ``<output>/rejected``. Processes what is available and stops."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("reason").isNull()).select(*VALID_COLUMNS)
         .write.mode("overwrite").parquet(_batch_path(output, VALID_DIR, batch_id)))
        (batch.where(F.col("reason").isNotNull())
         .select("entry_id", "recipient_id", "amount_text", "reason")
         .write.mode("overwrite").parquet(_batch_path(output, REJECTED_DIR, batch_id)))
        batch.unpersist()

    query = (_typed_once(stream).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The valid-receipts table written by ``ingest_receipts``."""
    return spark.read.parquet(os.path.join(output, VALID_DIR)).select(*VALID_COLUMNS)


def _merged_edges(parts: DataFrame) -> DataFrame:
    return parts.groupBy("src", "dst").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("n_receipts").cast("bigint").alias("n_receipts"))


def refresh_edges(stream: DataFrame, output: str, checkpoint: str,
                  merge_every: int = MERGE_EVERY) -> None:
    """Merge each batch's valid filings into per-batch edge contributions
    ``(src, dst, amount, n_receipts)`` under ``<output>/valid``; rejects go to
    ``<output>/rejected``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        contribution = merge_edges(batch.where(F.col("reason").isNull()), count_col="n_receipts")
        contribution.write.mode("overwrite").parquet(_batch_path(output, VALID_DIR, batch_id))
        (batch.where(F.col("reason").isNotNull()).select("entry_id", "recipient_id", "reason")
         .write.mode("overwrite").parquet(_batch_path(output, REJECTED_DIR, batch_id)))
        batch.unpersist()
        _merge_batches(batch.sparkSession, output, batch_id, _merged_edges, merge_every)

    query = (_typed_once(stream).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)


def read_edges(spark: SparkSession, output: str) -> DataFrame:
    """The current merged edge table."""
    return _merged_edges(_contributions(spark, output))


def _per_donor(parts: DataFrame) -> DataFrame:
    return parts.groupBy("city_code", "donation_date", "donor_id").agg(
        F.sum("n").alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


def refresh_daily_totals(stream: DataFrame, output: str, checkpoint: str,
                         merge_every: int = MERGE_EVERY) -> None:
    """Per-batch contributions ``(city_code, donation_date, donor_id, n, amount)``
    of valid, dated filings; distinct donors are counted when folding."""
    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("reason").isNull() & F.col("donation_date").isNotNull())
        (dated.groupBy("city_code", "donation_date", "donor_id")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
         .write.mode("overwrite").parquet(_batch_path(output, VALID_DIR, batch_id)))
        _merge_batches(batch.sparkSession, output, batch_id, _per_donor, merge_every)

    query = (_typed_once(stream).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)


def read_daily_totals(spark: SparkSession, output: str, municipalities: DataFrame) -> DataFrame:
    totals = _per_donor(_contributions(spark, output)).groupBy("city_code", "donation_date").agg(
        F.sum("n").cast("bigint").alias("n_receipts"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("n_donors"))
    return (totals.join(municipalities.select("city_code", "city_name"), "city_code", "left")
            .select("city_code", "donation_date", "city_name", "n_receipts", "total_amount",
                    "n_donors"))


def _gifts_per_day(parts: DataFrame) -> DataFrame:
    return parts.groupBy("recipient_id", "donation_date", "donor_id").agg(
        F.sum("n").alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


def refresh_gift_days(stream: DataFrame, output: str, checkpoint: str, merge_every: int = MERGE_EVERY) -> None:
    """Per-batch contributions ``(recipient_id, donation_date, donor_id, n, amount)`` of valid, dated filings."""
    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("reason").isNull() & F.col("donation_date").isNotNull())
        (_gifts_per_day(dated.withColumn("n", F.lit(1).cast("bigint")))
         .write.mode("overwrite").parquet(_batch_path(output, VALID_DIR, batch_id)))
        _merge_batches(batch.sparkSession, output, batch_id, _gifts_per_day, merge_every)

    run_to_end(_typed_once(stream).writeStream.foreachBatch(write)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_bursts(spark: SparkSession, output: str, max_gap_days: int = 1) -> DataFrame:
    """Each recipient's runs of gifts without a gap of more than ``max_gap_days`` days.

    Bursts are drawn from all days with gifts, so a late gift that closes a gap
    joins the bursts on both sides. Days are told apart before recipients are
    sorted, so a popular recipient has no more rows than the campaign has days.
    """
    gifts = _gifts_per_day(_contributions(spark, output))
    days = gifts.select("recipient_id", "donation_date").distinct()
    in_order = Window.partitionBy("recipient_id").orderBy("donation_date")
    before = F.lag("donation_date").over(in_order)
    starts = F.when(before.isNull() | (F.date_diff("donation_date", before) > max_gap_days), F.col("donation_date"))
    bursts = (days.withColumn("start", starts)
              .withColumn("first_date", F.last("start", ignorenulls=True).over(in_order)).drop("start"))
    return (gifts.join(bursts, ["recipient_id", "donation_date"]).groupBy("recipient_id", "first_date")
            .agg(F.max("donation_date").alias("last_date"), F.sum("n").cast("bigint").alias("n_receipts"),
                 F.count_distinct("donor_id").alias("n_donors"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount")))


def windowed_totals(stream: DataFrame, lateness: str = "15 days",
                    window: str = "1 day") -> DataFrame:
    """Event-time windows of valid receipts, by donation day, with a watermark.

    The event time is the donation day. Once the feed has shown donations up
    to day T, windows ending before T − ``lateness`` are final and filings for
    them are discarded, which bounds the state the stream keeps.
    """
    typed = typed_receipts(stream).where(F.col("reason").isNull()
                                         & F.col("donation_date").isNotNull())
    timed = typed.withColumn("event_time", F.to_timestamp("donation_date"))
    # Copies share their event time, so de-duplicating on (entry_id,
    # event_time) under the watermark lets Spark drop old keys from state.
    return (timed.withWatermark("event_time", lateness)
            .dropDuplicates(["entry_id", "event_time"])
            .groupBy(F.window("event_time", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_receipts"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_receipts", "total_amount"))


def write_windowed_totals(stream: DataFrame, output: str, checkpoint: str,
                          lateness: str = "15 days", window: str = "1 day") -> None:
    """Write every batch's new and changed windows, open ones included."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(_batch_path(output, VALID_DIR, batch_id)))

    query = (windowed_totals(stream, lateness, window).writeStream.outputMode("update")
             .foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)


def read_windowed_totals(spark: SparkSession, output: str) -> DataFrame:
    """The newest totals of every window written by ``write_windowed_totals``."""
    parts = spark.read.parquet(os.path.join(output, VALID_DIR))
    newest = F.max_by(F.struct("n_receipts", "total_amount"), "batch_id").alias("t")
    return (parts.groupBy("window_start", "window_end").agg(newest)
            .select("window_start", "window_end", "t.n_receipts", "t.total_amount"))


def stream_path(folder: str, table: str = "donation_receipts") -> str:
    """Stream source path of a table of ``folder``, by default the receipts.

    A streaming file source lists a folder or a glob; the table is one file,
    so it is named through a glob that matches exactly that file.
    """
    path = table_path(folder, table)
    return path[:-1] + "[" + path[-1] + "]"

