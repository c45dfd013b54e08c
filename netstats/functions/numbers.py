"""Column expressions that read numbers and dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netstats.functions.text import strip

# An amount with a decimal comma: digits, then optionally ',' and one or two
# digits. Thousands separators are not accepted.
AMOUNT_PATTERN = r"^[0-9]+(,[0-9]{1,2})?$"

# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MONEY_TYPE = "decimal(18,2)"


def parse_amount(text: Column) -> Column:
    """Exact decimal(18,2) of a decimal-comma amount; NULL when it is not one or too large."""
    number = F.replace(strip(text), F.lit(","), F.lit(".")).try_cast(MONEY_TYPE)
    return F.when(strip(text).rlike(AMOUNT_PATTERN), number)


def is_amount_text(text: Column) -> Column:
    """True when trimmed text is an amount that ``parse_amount`` can read (NULL input is False)."""
    return parse_amount(text).isNotNull()


def is_integer_text(text: Column) -> Column:
    """True when text is a whole number that fits a bigint (NULL input is NULL)."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def parse_day(text: Column) -> Column:
    """Date from 'dd/mm/yyyy' or 'yyyy-mm-dd'; NULL for other forms or impossible days."""
    day_first = F.try_to_date(text, "dd/MM/yyyy")
    iso = F.try_to_date(text, "yyyy-MM-dd")
    return (F.when(text.rlike(DAY_FIRST_PATTERN), day_first)
             .when(text.rlike(ISO_DATE_PATTERN), iso))
