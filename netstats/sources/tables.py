"""Declared schemas of the campaign-finance tables and a reader for them.

Every table is read with its schema declared up front, so a file with a
missing or retyped column fails at planning time instead of producing
silently wrong results, and Spark never has to infer anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Candidate registry as raw text: one ';'-separated record per line.
    "candidacy_lines": "line_id bigint, source_file string, line_no bigint, line string",
    # Donation files as raw text, laid out like the registry's.
    "donation_lines": "line_id bigint, source_file string, line_no bigint, line string",
    # One filed donation receipt per row; a row sent twice keeps its entry_id.
    "donation_receipts": (
        "entry_id bigint, receipt_no string, donation_date string, city_code bigint, "
        "recipient_id string, donor_id string, donor_name string, donor_kind string, "
        "amount_text string, description string, filed_at timestamp"),
    # Corrections to filed receipts.
    "receipt_amendments": (
        "amendment_id bigint, recipient_id string, receipt_no string, action string, "
        "amount_text string, reason string, amended_at timestamp"),
    # Changes of a candidacy's registration status.
    "candidacy_status_log": (
        "log_id bigint, tax_id string, election_year int, status_code bigint, "
        "status string, changed_at timestamp"),
    "municipalities": "city_code bigint, city_name string, state string",
    "parties": "party_code string, party_number bigint, party_name string",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
