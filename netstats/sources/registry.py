"""Candidate registry: raw ';' lines to typed candidacy rows and a quarantine.

Each registry line is split with real double-quote quoting (a quoted name may
hold ';'), fields are picked by position, and numbers are typed. A line that
cannot be read goes to the quarantine with the first reason it fails, so that
accepted and rejected line ids partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netstats.functions.numbers import is_integer_text
from netstats.functions.text import null_if_marker, split_delimited, unquote

# A complete registry record has 46 fields; the parser needs the first 45.
MIN_FIELDS = 45

# 0-based positions of the fields the library uses.
CITY_CODE, CITY, OFFICE, NAME = 6, 7, 9, 10
BALLOT_NUMBER, TAX_ID, PARTY, BIRTH_DATE = 12, 13, 18, 26
GENDER, STATUS_CODE, STATUS = 30, 43, 44

CANDIDACY_COLUMNS = ["line_id", "city_code", "city", "office", "name", "ballot_number",
                     "tax_id", "party", "birth_date", "gender", "status_code", "status"]


def _field(fields: Column, position: int) -> Column:
    return F.try_element_at(fields, F.lit(position + 1))


def _is_tax_id(text: Column) -> Column:
    # Exactly 11 ASCII digits; leading zeros are part of the id.
    return F.coalesce((F.length(text) == 11) & (F.translate(text, "0123456789", "") == ""),
                      F.lit(False))


def _number_ok(text: Column) -> Column:
    return text.isNull() | is_integer_text(text)


def split_registry_lines(lines: DataFrame) -> DataFrame:
    """Split every line and attach its fields and its rejection ``reason`` (NULL if accepted)."""
    # Unquote and NULL-mark the whole array in one pass; fields are then
    # picked by position.
    cleaned = F.transform(split_delimited(F.col("line")), lambda f: null_if_marker(unquote(f)))
    fields = lines.select("line_id", "source_file", "line_no", cleaned.alias("fields"))
    picked = fields.select(
        "line_id", "source_file", "line_no",
        F.size("fields").alias("n_fields"),
        *[_field(F.col("fields"), pos).alias(f"f{pos}") for pos in (
            CITY_CODE, CITY, OFFICE, NAME, BALLOT_NUMBER, TAX_ID, PARTY, BIRTH_DATE,
            GENDER, STATUS_CODE, STATUS)])
    reason = (F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short"))
               .when(~_is_tax_id(F.col(f"f{TAX_ID}")), F.lit("bad_tax_id"))
               .when(~(_number_ok(F.col(f"f{CITY_CODE}")) & _number_ok(F.col(f"f{BALLOT_NUMBER}"))
                       & _number_ok(F.col(f"f{STATUS_CODE}"))), F.lit("bad_number")))
    return picked.withColumn("reason", reason)


def parse_candidacy_lines(lines: DataFrame, city: str | None = None) -> DataFrame:
    """Typed candidacy rows of the accepted registry lines, optionally of one city.

    Repeated lines stay; text is kept exactly as written. ``city`` is compared
    exactly (case and accents matter).
    """
    split = split_registry_lines(lines).where(F.col("reason").isNull())
    rows = split.select(
        "line_id",
        F.col(f"f{CITY_CODE}").cast("bigint").alias("city_code"),
        F.col(f"f{CITY}").alias("city"),
        F.col(f"f{OFFICE}").alias("office"),
        F.col(f"f{NAME}").alias("name"),
        F.col(f"f{BALLOT_NUMBER}").cast("bigint").alias("ballot_number"),
        F.col(f"f{TAX_ID}").alias("tax_id"),
        F.col(f"f{PARTY}").alias("party"),
        F.col(f"f{BIRTH_DATE}").alias("birth_date"),
        F.col(f"f{GENDER}").alias("gender"),
        F.col(f"f{STATUS_CODE}").cast("bigint").alias("status_code"),
        F.col(f"f{STATUS}").alias("status"))
    if city is not None:
        rows = rows.where(F.col("city") == F.lit(city))
    return rows


def candidacy_line_rejects(lines: DataFrame) -> DataFrame:
    """Registry lines that cannot be parsed, with the first reason each fails."""
    return (split_registry_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "source_file", "line_no", "reason"))


def _nulls_last_key(*names: str) -> Column:
    # Struct ordering that puts NULLs last in every field: (is_null, value) pairs.
    parts = []
    for name in names:
        parts += [F.col(name).isNull(), F.col(name)]
    return F.struct(*parts)


def pick_one_per_id(rows: DataFrame, id_col: str, order_cols: list[str],
                    keep_cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per id: the row with the smallest ``order_cols``, NULLs last in each.

    ``min`` over a struct is an ordinary partial aggregate, so a heavily repeated
    id is reduced on the map side before the shuffle.
    """
    keys = keys or []
    order_names = list(dict.fromkeys(order_cols + keep_cols))
    chosen = F.min(F.struct(_nulls_last_key(*order_cols).alias("k"),
                            *[F.col(c) for c in order_names])).alias("chosen")
    return (rows.groupBy(*keys, id_col).agg(chosen)
            .select(*keys, id_col, *[F.col(f"chosen.{c}").alias(c) for c in keep_cols]))


def candidate_registry(candidacies: DataFrame) -> DataFrame:
    """One row per tax id across all cities: the row with the smallest
    (name, party, city, office), NULLs last in each, and its number of lines."""
    order = ["name", "party", "city", "office"]
    key = _nulls_last_key(*order)
    return (candidacies.groupBy("tax_id")
            .agg(F.min(F.struct(key.alias("k"), *[F.col(c) for c in order])).alias("chosen"),
                 F.count(F.lit(1)).alias("n_lines"))
            .select("tax_id", *[F.col(f"chosen.{c}").alias(c) for c in order], "n_lines"))


def registry_details(candidacies: DataFrame, columns: list[str]) -> DataFrame:
    """``(tax_id, columns...)`` from the line behind each row of ``candidate_registry``;
    of several such lines the one with the smallest ``line_id``."""
    first = F.min(F.struct(_nulls_last_key("name", "party", "city", "office").alias("k"), "line_id",
                           F.struct(*columns).alias("details")))
    return (candidacies.groupBy("tax_id").agg(first["details"].alias("details"))
            .select("tax_id", "details.*"))


def registry_conflicts(candidacies: DataFrame) -> DataFrame:
    """Tax ids whose accepted lines disagree on any parsed column other than line_id."""
    others = [c for c in CANDIDACY_COLUMNS if c not in ("line_id",)]
    versions = candidacies.select(*others).distinct()
    per_version = versions.groupBy("tax_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.array_sort(F.collect_set("party")).alias("parties"))
    lines = candidacies.groupBy("tax_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return (per_version.where(F.col("n_versions") > 1)
            .join(lines, "tax_id")
            .select("tax_id", "n_lines", "n_versions", "cities", "parties"))
