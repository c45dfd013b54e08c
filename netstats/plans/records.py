"""Jobs over the raw records: parsing, quarantines, corrections, status, streams.

Every function takes a session and the folder holding the raw tables. Jobs
that keep tables write them below ``output`` (without one, below a new folder
inside the shared checkpoint folder) and return the resulting table. A rerun on
the same input leaves every table's rows as they were. Streaming jobs process
everything available and stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.plans import inputs
from netstats.plans.inputs import scratch_folder
from netstats.sources import amendments, receipts, registry, status
from netstats.sources.saved_tables import extend_table, save_table
from netstats.sources.tables import read_table
from netstats.streaming import corrections
from netstats.streaming import receipts as stream


def parse_candidacy_lines(spark: SparkSession, folder: str, city: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Typed candidacies as table ``candidacies``; rejected lines go to their quarantine."""
    output = output or scratch_folder(spark, "parse_candidacy_lines")
    candidacy_line_rejects(spark, folder, output)
    return save_table(inputs.candidacies(spark, folder, city), os.path.join(output, "candidacies"))


def candidacy_line_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected registry lines with their reason, as table ``candidacy_line_rejects``."""
    output = output or scratch_folder(spark, "candidacy_line_rejects")
    return save_table(registry.candidacy_line_rejects(read_table(spark, folder, "candidacy_lines")),
                      os.path.join(output, "candidacy_line_rejects"))


def parse_donation_receipts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Valid receipts as table ``valid_receipts``; rejected filings go to their quarantine."""
    output = output or scratch_folder(spark, "parse_donation_receipts")
    donation_receipt_rejects(spark, folder, output)
    return save_table(inputs.valid_receipts(spark, folder), os.path.join(output, "valid_receipts"))


def donation_receipt_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected filings with their reason, as table ``donation_receipt_rejects``."""
    output = output or scratch_folder(spark, "donation_receipt_rejects")
    return save_table(receipts.donation_receipt_rejects(read_table(spark, folder, "donation_receipts")),
                      os.path.join(output, "donation_receipt_rejects"))


def _amendment_inputs(spark: SparkSession, folder: str):
    valid = inputs.valid_receipts(spark, folder, ["receipt_no", "recipient_id", "donor_id",
                                                  "amount"])
    return valid, read_table(spark, folder, "receipt_amendments")


def apply_receipt_amendments(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Receipts after corrections, as table ``corrected_receipts``.

    Table ``receipt_amendments`` keeps every correction delivered so far, so a
    delivery may hold just the newest ones.
    """
    output = output or scratch_folder(spark, "apply_receipt_amendments")
    valid, delivered = _amendment_inputs(spark, folder)
    known = extend_table(delivered, os.path.join(output, "receipt_amendments"), "amendment_id")
    return save_table(amendments.apply_amendments(valid, known),
                      os.path.join(output, "corrected_receipts"))


def unmatched_amendments(spark: SparkSession, folder: str) -> DataFrame:
    return amendments.unmatched_amendments(*_amendment_inputs(spark, folder))


def _status_changes(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """All changes delivered so far, kept as table ``status_changes``; a log may hold just new ones."""
    return extend_table(read_table(spark, folder, "candidacy_status_log"),
                        os.path.join(output, "status_changes"), "log_id")


def candidacy_status_current(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The latest status of every candidacy, as table ``status_current``."""
    output = output or scratch_folder(spark, "candidacy_status_current")
    return save_table(status.current_status(_status_changes(spark, folder, output)),
                      os.path.join(output, "status_current"))


def candidacy_status_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every status with the time it held, as table ``status_history``; a new change ends the one before."""
    output = output or scratch_folder(spark, "candidacy_status_history")
    return save_table(status.status_history(_status_changes(spark, folder, output)),
                      os.path.join(output, "status_history"))


def receipts_status_asof(spark: SparkSession, folder: str) -> DataFrame:
    valid = inputs.valid_receipts(spark, folder, ["recipient_id", "donation_date"]) \
        .where(F.col("donation_date").isNotNull())
    history = status.status_history(read_table(spark, folder, "candidacy_status_log"))
    return status.status_asof(valid, history)


def receipts_stream_ingest(spark: SparkSession, folder: str, output: str | None = None
                           ) -> DataFrame:
    """Ingest the receipts feed into the valid-receipts table, exactly once."""
    output = output or scratch_folder(spark, "receipts_stream_ingest")
    stream.ingest_receipts(stream.receipt_stream(spark, stream.stream_path(folder)),
                           output, os.path.join(output, "_checkpoint"))
    return stream.read_ingested(spark, output)


def incremental_network_refresh(spark: SparkSession, folder: str, output: str | None = None
                                ) -> DataFrame:
    """Keep the merged edge table current from the receipts feed."""
    output = output or scratch_folder(spark, "incremental_network_refresh")
    stream.refresh_edges(stream.receipt_stream(spark, stream.stream_path(folder)),
                         output, os.path.join(output, "_checkpoint"))
    return stream.read_edges(spark, output)


def daily_receipts_by_city(spark: SparkSession, folder: str, output: str | None = None
                           ) -> DataFrame:
    """Running totals per municipality and donation day from the receipts feed."""
    output = output or scratch_folder(spark, "daily_receipts_by_city")
    stream.refresh_daily_totals(stream.receipt_stream(spark, stream.stream_path(folder)),
                                output, os.path.join(output, "_checkpoint"))
    return stream.read_daily_totals(spark, output, read_table(spark, folder, "municipalities"))


def windowed_receipts_with_watermark(spark: SparkSession, folder: str,
                                     output: str | None = None, lateness: str = "15 days",
                                     window: str = "1 day") -> DataFrame:
    """Daily event-time totals of the feed; filings later than the watermark are dropped."""
    output = output or scratch_folder(spark, "windowed_receipts_with_watermark")
    stream.write_windowed_totals(stream.receipt_stream(spark, stream.stream_path(folder)),
                                 output, os.path.join(output, "_checkpoint"), lateness, window)
    return stream.read_windowed_totals(spark, output)


def gift_bursts(spark: SparkSession, folder: str, max_gap_days: int = 1, output: str | None = None) -> DataFrame:
    """Bursts of gifts to one candidate from the receipts feed, late gifts included."""
    output = output or scratch_folder(spark, "gift_bursts")
    stream.refresh_gift_days(stream.receipt_stream(spark, stream.stream_path(folder)),
                             output, os.path.join(output, "_checkpoint"))
    return stream.read_bursts(spark, output, max_gap_days)


def corrections_matched_live(spark: SparkSession, folder: str, max_days: int = 30,
                             output: str | None = None) -> DataFrame:
    """Each correction with the receipts it can mean, from both feeds; the rest came too late or match nothing."""
    output = output or scratch_folder(spark, "corrections_matched_live")
    corrections.match_corrections(
        stream.receipt_stream(spark, stream.stream_path(folder)),
        corrections.amendment_stream(spark, stream.stream_path(folder, "receipt_amendments")),
        output, os.path.join(output, "_checkpoint"), max_days)
    return corrections.read_matches(spark, output)
