"""Streaming jobs: exactly-once results across batches, repeats and a restart."""

import os
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from netstats.plans import inputs
from netstats.sources.tables import read_table
from netstats.sources.tables import SCHEMAS
from netstats.streaming import receipts as stream
from tests.reference import rows_of_spark


def _split_feed(spark, folder, target):
    """Write the receipts as numbered files in filing order; later files repeat some rows."""
    raw = read_table(spark, folder, "donation_receipts")
    ordered = raw.withColumn("part", F.ntile(4).over(Window.orderBy("filed_at", "entry_id")))
    for i in range(1, 5):
        chunk = ordered.where(F.col("part") == i).drop("part")
        if i > 1:
            # Repeats of earlier filings arriving in a later batch.
            chunk = chunk.unionByName(ordered.where(F.col("part") == i - 1).drop("part").limit(5))
        chunk.coalesce(1).write.parquet(os.path.join(target, f"part{i}"))


def test_ingest_survives_restart_and_cross_batch_repeats(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="netstats-stream-")
    feed = os.path.join(work, "feed")
    _split_feed(spark, folder, feed)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # First run sees the first two files only, then stops.
    stream.ingest_receipts(
        stream.receipt_stream(spark, os.path.join(feed, "part[12]/*.parquet")), out, ckpt)
    # A restart over the whole feed resumes from saved progress.
    stream.ingest_receipts(
        stream.receipt_stream(spark, os.path.join(feed, "part*/*.parquet")), out, ckpt)
    got = rows_of_spark(stream.read_ingested(spark, out))
    want = rows_of_spark(inputs.valid_receipts(spark, folder))
    assert got == want


def test_edge_refresh_matches_batch_edges(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="netstats-stream-")
    feed = os.path.join(work, "feed")
    _split_feed(spark, folder, feed)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    src = stream.receipt_stream(spark, os.path.join(feed, "part*/*.parquet"),
                                max_files_per_trigger=1)
    stream.refresh_edges(src, out, ckpt, merge_every=3)  # a base of three batches and one after it
    assert os.listdir(os.path.join(out, stream.MERGED_DIR)) == ["batch=00000002"]
    got = rows_of_spark(stream.read_edges(spark, out).select("src", "dst", "amount"))
    want = rows_of_spark(inputs.donation_edges(spark, folder))
    assert got == want


def test_daily_totals_are_the_same_with_and_without_a_base_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="netstats-stream-")
    feed = os.path.join(work, "feed")
    _split_feed(spark, folder, feed)
    towns = read_table(spark, folder, "municipalities")
    totals = []
    for every in (2, 99):
        out = os.path.join(work, f"out{every}")
        source = stream.receipt_stream(spark, os.path.join(feed, "part*/*.parquet"), max_files_per_trigger=1)
        stream.refresh_daily_totals(source, out, os.path.join(out, "ckpt"), merge_every=every)
        totals.append(rows_of_spark(stream.read_daily_totals(spark, out, towns)))
    assert totals[0] == totals[1]
    assert sum(n for _, _, _, n, _, _ in totals[0]) == inputs.valid_receipts(spark, folder).where(
        "donation_date IS NOT NULL").count()


def _windows(spark, source, lateness):
    out = tempfile.mkdtemp(prefix="netstats-windows-")
    stream.write_windowed_totals(source, out, os.path.join(out, "ckpt"), lateness=lateness)
    return {r.window_start.date(): (r.n_receipts, r.total_amount)
            for r in stream.read_windowed_totals(spark, out).collect()}


def test_windows_of_one_batch_hold_every_dated_receipt(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exact = {r.donation_date: (r.n, r.amount)
             for r in inputs.valid_receipts(spark, folder, ["donation_date", "amount"])
             .where(F.col("donation_date").isNotNull()).groupBy("donation_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")).collect()}
    source = stream.receipt_stream(spark, stream.stream_path(folder))
    assert _windows(spark, source, "15 days") == exact


def test_watermark_drops_exactly_the_late_filings(spark):
    # Made-up filings in four batches. The second moves the watermark to 17
    # September. It holds from the batch after next, as Spark still takes what
    # may have been under way, so in the fourth only 1 September is late.
    feed = tempfile.mkdtemp(prefix="netstats-feed-")
    batches = [["01/09/2016", "02/09/2016"], ["20/09/2016"], ["20/09/2016"],
               ["01/09/2016", "18/09/2016", "20/09/2016"]]
    number = 0
    for i, days in enumerate(batches):
        rows = []
        for day in days:
            number += 1
            rows.append((number, str(number), day, 1, "00000000001", "00000000002", "A", "B", "2,50",
                         None, None))
        spark.createDataFrame(rows, SCHEMAS["donation_receipts"]).coalesce(1).write.parquet(
            os.path.join(feed, f"part{i}"))
        time.sleep(1.1)  # files are taken in order of their time
    source = stream.receipt_stream(spark, os.path.join(feed, "part*/*.parquet"), max_files_per_trigger=1)
    got = {day.isoformat(): n for day, (n, _) in _windows(spark, source, "3 days").items()}
    assert got == {"2016-09-01": 1, "2016-09-02": 1, "2016-09-18": 1, "2016-09-20": 3}
