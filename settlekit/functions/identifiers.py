"""Column expressions for transaction ids, merchant codes, tax ids and settlement file names."""

import os.path
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    lower,
    nullif,
    regexp_replace,
    right,
    substring,
    trim,
    upper,
    when,
)

# Identifier formats. Merchant code lengths and check digits are not validated.
UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
COMPACT_UUID_PATTERN = r"\A\p{XDigit}{32}\z"
CURRENCY_PATTERN = r"\A[A-Z]{3}\z"
DAILY_FILE_TEMPLATE = "settlement_%s.csv"
DAILY_FILE_PATTERN = r"\Asettlement_(?!0000)\d\d\d\d-\d\d-\d\d\.csv\z"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def upper_code(text: Column | str) -> Column:
    """Normalize a merchant id, currency or status by trimming and uppercasing it."""
    return upper(trim_to_null(text))


def normalize_id(text: Column | str) -> Column:
    """Normalize a transaction id by trimming and lowercasing it."""
    return lower(trim_to_null(text))


def hyphenate_uuid(digits: Column) -> Column:
    """Format 32 hex digits as a lowercase 8-4-4-4-12 UUID. Return null for any other input."""
    groups = [
        digits.substr(*span) for span in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    ]
    return when(digits.rlike(COMPACT_UUID_PATTERN), lower(concat_ws("-", *groups)))


def extract_digits(text: Column | str) -> Column:
    """Extract the digits of a tax id, preserving leading zeros. Return null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]", ""), lit(""))


def file_reference_date(file_name: Column | str) -> Column:
    """Parse the date from a name ending in `settlement_YYYY-MM-DD.csv`. Return null if invalid."""
    suffix = right(file_name, lit(len(DAILY_FILE_TEMPLATE % "YYYY-MM-DD")))
    date_str = substring(suffix, DAILY_FILE_TEMPLATE.index("%s") + 1, len("YYYY-MM-DD"))
    return when(suffix.rlike(DAILY_FILE_PATTERN), date_str.try_cast("date"))


def is_file_date_between(
    file_name: str, first: date | None, last: date | None
) -> Column:
    """Check whether a file's reference date is in an inclusive range. Either bound may be None.

    Matching a literal part of the name lets Parquet dictionary filtering skip other dates.
    """
    if first and first == last:
        return col(file_name).endswith(DAILY_FILE_TEMPLATE % first)
    file_date = file_reference_date(file_name)
    if first and last:
        prefix = os.path.commonprefix(
            [DAILY_FILE_TEMPLATE % first, DAILY_FILE_TEMPLATE % last]
        )
        return col(file_name).contains(prefix) & file_date.between(first, last)
    return file_date >= first if first else file_date <= (last or date.max)


def daily_file_name(reference_date: Column) -> Column:
    return format_string(DAILY_FILE_TEMPLATE, reference_date.cast("string"))
