"""Receipt corrections: the latest usable correction per receipt, merged into receipts.

A correction names a receipt by (recipient_id, receipt_no). 'RETIFICACAO'
replaces the amount, 'EXCLUSAO' withdraws the receipt; for each receipt the
usable correction with the latest ``amended_at`` (then the larger
``amendment_id``) wins. Applying the same corrections again changes nothing,
because the result depends only on the receipts and the winning correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.functions.numbers import is_amount_text, parse_amount

CORRECT = "RETIFICACAO"
WITHDRAW = "EXCLUSAO"


def latest_corrections(amendments: DataFrame) -> DataFrame:
    """``(recipient_id, receipt_no, action, new_amount)``: the winning usable correction."""
    usable = (amendments.dropDuplicates(["amendment_id"])
              .where(F.col("receipt_no").isNotNull())
              .where((F.col("action") == WITHDRAW)
                     | ((F.col("action") == CORRECT) & is_amount_text(F.col("amount_text")))))
    best = usable.groupBy("recipient_id", "receipt_no").agg(
        F.max(F.struct("amended_at", "amendment_id", "action",
                       parse_amount(F.col("amount_text")).alias("new_amount"))).alias("b"))
    return best.select("recipient_id", "receipt_no", F.col("b.action").alias("action"),
                       F.col("b.new_amount").alias("new_amount"))


def apply_amendments(receipts: DataFrame, amendments: DataFrame) -> DataFrame:
    """``(entry_id, receipt_no, recipient_id, donor_id, amount, amended)`` after corrections.

    ``receipts`` are valid receipts with at least those columns. Withdrawn
    receipts disappear; corrected ones take the new amount and ``amended``.
    """
    fixes = latest_corrections(amendments)
    joined = receipts.join(fixes, ["recipient_id", "receipt_no"], "left")
    corrected = F.col("action") == CORRECT
    return (joined.where(F.col("action").isNull() | (F.col("action") != WITHDRAW))
            .select("entry_id", "receipt_no", "recipient_id", "donor_id",
                    F.when(corrected, F.col("new_amount")).otherwise(F.col("amount"))
                    .cast("decimal(18,2)").alias("amount"),
                    F.coalesce(corrected, F.lit(False)).alias("amended")))


def unmatched_amendments(receipts: DataFrame, amendments: DataFrame) -> DataFrame:
    """Corrections whose receipt_no is NULL or names no valid receipt."""
    keys = receipts.select("recipient_id", "receipt_no").where(F.col("receipt_no").isNotNull())
    return (amendments.dropDuplicates(["amendment_id"])
            .join(keys, ["recipient_id", "receipt_no"], "left_anti")
            .select("amendment_id", "recipient_id", "receipt_no", "action", "amended_at"))
