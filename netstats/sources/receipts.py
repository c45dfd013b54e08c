"""Donation receipts: validation, typing and a quarantine of rejected filings.

A filing is identified by ``entry_id``; a row sent twice is an exact copy, so
each test is applied to the raw rows first and repeats are removed afterwards,
which keeps rejected or pruned rows out of the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netstats.functions.numbers import is_amount_text, parse_amount, parse_day
from netstats.functions.text import blank_to_null, strip

VALID_COLUMNS = ["entry_id", "receipt_no", "donation_date", "city_code", "recipient_id",
                 "donor_id", "donor_name", "donor_kind", "amount", "description", "filed_at"]


def receipt_reason(donor_id: Column, recipient_id: Column, amount_text: Column) -> Column:
    """First failing test of a filing, or NULL when it is accepted."""
    return (F.when(blank_to_null(donor_id).isNull(), F.lit("missing_donor"))
             .when(blank_to_null(recipient_id).isNull(), F.lit("missing_recipient"))
             .when(~is_amount_text(amount_text), F.lit("bad_amount")))


def typed_receipts(raw: DataFrame) -> DataFrame:
    """Raw filings with trimmed ids, typed amount and day, and their ``reason``."""
    return raw.select(
        "entry_id", "receipt_no",
        parse_day(F.col("donation_date")).alias("donation_date"),
        "city_code",
        strip(F.col("recipient_id")).alias("recipient_id"),
        strip(F.col("donor_id")).alias("donor_id"),
        "donor_name", "donor_kind",
        parse_amount(F.col("amount_text")).alias("amount"),
        "description", "filed_at", "amount_text",
        receipt_reason(F.col("donor_id"), F.col("recipient_id"),
                       F.col("amount_text")).alias("reason"))


def parse_donation_receipts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid receipts: one typed row per accepted distinct ``entry_id``.

    Amounts are exact decimals read from a decimal comma; a date that is not
    'dd/mm/yyyy' or 'yyyy-mm-dd', or no real day, becomes NULL and the row stays.
    ``columns`` names the columns a caller needs (``entry_id`` is always kept),
    so that long free text is neither read nor shuffled when it is not used.
    """
    # Copies of a filing are identical rows, so a hash ``distinct`` over the
    # kept columns removes them with map-side partial aggregation.
    return valid_filings(raw, columns).distinct()


def valid_filings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The same rows as ``parse_donation_receipts``, but repeated filings stay: no exchange is needed."""
    wanted = ["entry_id"] + [c for c in (columns or VALID_COLUMNS) if c != "entry_id"]
    return typed_receipts(raw).where(F.col("reason").isNull()).select(*wanted)


def donation_receipt_rejects(raw: DataFrame) -> DataFrame:
    """One row per rejected distinct ``entry_id`` with the first failing reason."""
    return (raw.select("entry_id", "recipient_id", "amount_text",
                       receipt_reason(F.col("donor_id"), F.col("recipient_id"),
                                      F.col("amount_text")).alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())
