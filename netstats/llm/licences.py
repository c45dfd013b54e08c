"""Licence texts found by canonical digest.

A text is brought into a canonical form: copyright lines removed, and lines
that only say "All rights reserved"; case, punctuation and spacing levelled,
equivalent spellings made one. Its digest is then joined with the digests of
known licences, so an entire text is compared at the cost of one hash. Besides
the whole document each of its lines is looked up, which finds one-line notices
such as "Released under the MIT License.".

Nulls and odd rows: a null text counts as empty; texts that are empty in
canonical form match nothing. Rows that repeat both id and text give one row.
Extra columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.llm.licence_texts import KNOWN_LICENCES
from netstats.operators.iterate import materialize

# Spellings that licence texts use for the same word, as (written, canonical).
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("authoris", "authoriz"), ("organis", "organiz"), ("favour", "favor"), ("whilst", "while"),
    ("per cent", "percent"), ("non commercial", "noncommercial"), ("merchantibility", "merchantability"),
    ("copyright owner", "copyright holder"), ("https", "http"),
]

# A line that names a year or an owner. "Copyright" also starts lines within
# licences, where a small letter or one of these words follows.
NO_OWNER = "Treaty|Notices?|Holders?|Owners?|Licen[sc]es?|Laws?|Acts?|Office|Statement|Rights?|Status|Term"
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n(©]*+(?:"
                  r"(?i:copyright[\s:,]*+(?:\(c\)|©|\[|\d)|\(c\)\s*+(?:copyright|\d)|©)[^\n]*+"
                  rf"|Copyright:?\h++(?!(?:{NO_OWNER})\b)\p{{Lu}}[^\n]*+"
                  r"|(?i:all\h++rights\h++reserved)[^\p{L}\p{N}\n]*+(?![^\n]))")


def canonical(text: Column) -> Column:
    """The canonical form of a text; its lines stay apart."""
    out = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, "")
    out = F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}\n]++", " ")
    for written, same in EQUIVALENT:
        out = F.replace(out, F.lit(written), F.lit(same))
    return out


def _joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s++", " "))


def licence_digests(licences: DataFrame) -> DataFrame:
    """``(digest, licence)`` from ``(licence, text)``; a digest keeps its first name."""
    return (licences.select("licence", _joined(canonical(F.col("text"))).alias("t")).where("t <> ''")
            .groupBy(F.sha2("t", 256).alias("digest")).agg(F.min("licence").alias("licence")))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licences and notices as ``(licence, text)``."""
    return spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``(doc_id, text_digest, licence, notices)`` for every document.

    ``licence`` names the licence that the entire text is, else it is null;
    ``notices`` lists those that one of its lines is, in order of name.
    """
    form = docs.select("doc_id", canonical(F.col("text")).alias("form"))
    whole = form.select("doc_id", "form", F.sha2(_joined(F.col("form")), 256).alias("text_digest"))
    units = whole.select(
        "doc_id", "text_digest",
        F.posexplode(F.concat(F.array("text_digest"), F.transform(
            F.array_distinct(F.transform(F.split("form", "\n"), lambda line: F.trim(line))),
            lambda line: F.sha2(line, 256)))).alias("at", "digest"))
    # The digests are written first, so that Spark knows their size and need not move the lines.
    found = (units.join(materialize(licence_digests(licences)), "digest", "left")
             .where((F.col("at") == 0) | F.col("licence").isNotNull()))
    return found.groupBy("doc_id", "text_digest").agg(
        F.max(F.when(F.col("at") == 0, F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(F.col("at") > 0, F.col("licence")))).alias("notices"))
