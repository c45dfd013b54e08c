"""Loading of delivered registry and donation files into typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.functions.text import drop_trailing_cr
from netstats.plans.inputs import scratch_folder
from netstats.sources import donation_lines, registry
from netstats.sources.saved_tables import save_table
from netstats.sources.tables import read_table
from netstats.sources.text_files import read_lines


def parse_donation_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed donations of the raw donation lines; rejected lines are set aside.

    Writes ``donations`` and ``donation_line_rejects`` below ``output``.
    """
    output = output or scratch_folder(spark, "parse_donation_lines")
    split = donation_lines.split_donation_lines(read_table(spark, folder, "donation_lines"))
    save_table(donation_lines.rejected_lines(split), os.path.join(output, "donation_line_rejects"))
    return save_table(donation_lines.typed_donations(split), os.path.join(output, "donations"))


def import_source_files(spark: SparkSession, candidate_files: str, donation_files: str,
                        output: str | None = None, encoding: str = "UTF-8",
                        header: bool = False) -> DataFrame:
    """Load folders of registry and donation text files and account for every line.

    Writes the tables ``candidates`` and ``donations`` and the quarantines
    ``candidate_line_rejects`` and ``donation_line_rejects`` below ``output``.
    Returns ``(kind, source_file, n_lines, n_accepted, n_rejected, total_amount)``.
    """
    output = output or scratch_folder(spark, "import_source_files")

    def write(df: DataFrame, name: str) -> DataFrame:
        return save_table(df, os.path.join(output, name))

    counts = []
    for kind, files in (("candidates", candidate_files), ("donations", donation_files)):
        lines = write(read_lines(spark, files, encoding, header), f"{kind}_lines")
        if kind == "candidates":
            accepted = write(registry.parse_candidacy_lines(lines), "candidates")
            rejected = write(registry.candidacy_line_rejects(lines), "candidate_line_rejects")
            amount = F.lit(None)
        else:
            split = donation_lines.split_donation_lines(lines)
            accepted = write(donation_lines.typed_donations(split), "donations")
            rejected = write(donation_lines.rejected_lines(split), "donation_line_rejects")
            amount = F.coalesce(F.sum("amount"), F.lit(0))
        value = F.col("amount") if kind == "donations" else F.lit(None)
        outcome = (accepted.select("line_id", value.cast("decimal(18,2)").alias("amount"))
                   .join(lines.select("line_id", "source_file"), "line_id")
                   .select("source_file", F.lit(1).alias("ok"), "amount")
                   .unionByName(rejected.select("source_file", F.lit(0).alias("ok"),
                                                F.lit(None).cast("decimal(18,2)").alias("amount"))))
        counts.append(outcome.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("ok").alias("n_accepted"),
            amount.cast("decimal(28,2)").alias("total_amount"))
            .select(F.lit(kind).alias("kind"), "source_file", "n_lines", "n_accepted",
                    (F.col("n_lines") - F.col("n_accepted")).alias("n_rejected"), "total_amount"))
    return counts[0].unionByName(counts[1])


def delivery_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Lines that two deliveries hold a different number of times.

    Both hold ``(source_file, line)``. Returns ``(source_file, line, n_before,
    n_after)``; a changed line is one removed and one added. A trailing carriage
    return doesn't count. Repeats are counted before the exchange, so a line that
    fills much of a file stays cheap.
    """
    def counted(lines: DataFrame, before: int, after: int) -> DataFrame:
        return lines.select("source_file", drop_trailing_cr(F.col("line")).alias("line"),
                            F.lit(before).alias("before"), F.lit(after).alias("after"))

    return (counted(earlier, 1, 0).unionByName(counted(later, 0, 1)).groupBy("source_file", "line")
            .agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
            .where("n_before <> n_after"))
