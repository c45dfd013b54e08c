"""Donation files: raw ';' lines to typed donations and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.functions.numbers import is_integer_text, parse_amount
from netstats.functions.text import blank_to_null, null_if_marker, split_delimited, unquote

# The last field that the library uses is the 30th.
MIN_FIELDS = 30

# 0-based positions of the fields.
POSITIONS = {"donation_date": 2, "city_code": 6, "recipient_id": 12, "receipt_no": 14,
             "donor_id": 16, "donor_name": 17, "amount": 25, "description": 29}


def split_donation_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields as text and its rejection ``reason`` (NULL if accepted)."""
    cleaned = F.transform(split_delimited(F.col("line")), lambda f: null_if_marker(unquote(f)))
    fields = lines.select("line_id", "source_file", "line_no", cleaned.alias("fields"))
    picked = fields.select(
        "line_id", "source_file", "line_no", F.size("fields").alias("n_fields"),
        *[F.try_element_at("fields", F.lit(at + 1)).alias(name) for name, at in POSITIONS.items()])
    city = F.col("city_code")
    return picked.withColumn("reason", F.when(F.col("n_fields") < MIN_FIELDS, "short")
                             .when(blank_to_null(F.col("donor_id")).isNull(), "missing_donor")
                             .when(blank_to_null(F.col("recipient_id")).isNull(), "missing_recipient")
                             .when(~(city.isNull() | is_integer_text(city)), "bad_number")
                             .when(parse_amount(F.col("amount")).isNull(), "bad_amount"))


def typed_donations(split: DataFrame) -> DataFrame:
    """The accepted lines of ``split_donation_lines`` as typed donations; repeats stay."""
    return split.where("reason IS NULL").select(
        "line_id", "donation_date", F.col("city_code").cast("bigint").alias("city_code"),
        blank_to_null(F.col("recipient_id")).alias("recipient_id"), "receipt_no",
        blank_to_null(F.col("donor_id")).alias("donor_id"), "donor_name",
        parse_amount(F.col("amount")).alias("amount"), "description")


def rejected_lines(split: DataFrame) -> DataFrame:
    """The lines that cannot be read, with the first reason each fails."""
    return split.where("reason IS NOT NULL").select("line_id", "source_file", "line_no", "reason")
