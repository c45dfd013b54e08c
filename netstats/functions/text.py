"""Column expressions for delimited text and free-text fields.

Everything except ``normalize_name`` is a built-in Spark expression, so it runs
inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# One field of a ';'-separated record followed by its separator: either a
# double-quoted field (where '""' stands for a quote and ';' may appear), or any
# run of characters other than ';'. The record gets one extra ';' appended so
# that every field, including an empty last one, ends in a separator.
# Quoted text is matched in possessive runs, so a long field needs no stack.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^;]*);'

# Text that stands for a missing value in the candidate registry.
NULL_MARKERS = ("", "#NULO#")


def drop_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _odd_quotes(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1


def split_delimited(line: Column) -> Column:
    """Split a ';' record with double-quote quoting into its raw fields (still quoted).

    A quote that is never closed ends with the line, so it takes in the rest of it.
    """
    fields = F.regexp_extract_all(F.concat(drop_trailing_cr(line), F.lit(";")), F.lit(FIELD_PATTERN), 1)
    unclosed = F.array_position(F.transform(fields, lambda f: f.startswith('"') & _odd_quotes(f)), F.lit(True)) \
        .cast("int")
    rest = F.concat(F.array_join(F.slice(fields, unclosed, F.size(fields)), ";"), F.lit('"'))
    return F.when(_odd_quotes(line) & (unclosed > 0),
                  F.concat(F.slice(fields, F.lit(1), unclosed - 1), F.array(rest))).otherwise(fields)


def unquote(field: Column) -> Column:
    """Strip surrounding double quotes and turn '""' back into '"'."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def null_if_marker(field: Column) -> Column:
    """NULL for an empty field or a registry NULL marker, else the field."""
    return F.when(field.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(field)


def strip(value: Column) -> Column:
    """Remove surrounding white space: spaces, tabs and line ends."""
    return F.btrim(value, F.lit(" \t\n\r\x0b\x0c"))


def blank_to_null(value: Column) -> Column:
    """Trim surrounding white space; NULL when nothing is left."""
    trimmed = strip(value)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def _normal_form(text: str | None) -> str | None:
    if text is None:
        return None
    collapsed = " ".join(text.split())
    decomposed = unicodedata.normalize("NFD", collapsed.upper())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Comparable form of a typed name.

    Trim, collapse white-space runs to one space, upper-case, decompose
    canonically (NFD) and drop combining marks, so 'Ç' becomes 'C' and case,
    spacing and accents no longer matter. Spark has no built-in Unicode
    decomposition, so this is an Arrow-batched helper; callers apply it to
    distinct names only.
    """
    return names.map(_normal_form)
