"""Clean, validate and deduplicate processor file lines, and derive settled volume.

Raw lines have `file_name`, `line_no` and the seven settlement fields as strings. Cleaning
normalizes unambiguous variations (case, padding, decimal commas, timestamps without a time zone);
anything else is a validation error. Lines without errors are *valid*; deduplicated valid lines
are the *settlements*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim, when

from settlekit.domain import REVERSED, SETTLED, SETTLEMENT_FIELDS, SETTLEMENT_ORDER
from settlekit.functions.identifiers import (
    CURRENCY_PATTERN,
    UUID_PATTERN,
    file_reference_date,
    normalize_id,
    trim_to_null,
    upper_code,
)
from settlekit.functions.labels import all_matching_labels, any_of, is_true
from settlekit.functions.measures import has_status
from settlekit.functions.money import MONEY_TYPE, parse_amount
from settlekit.functions.times import format_timestamp, parse_instant
from settlekit.operators.frames import evaluate_once, first_per_key, last_per_key
from settlekit.operators.skew import HotKeys, with_group_aggregates

SETTLEMENT_COLUMNS = ("file_name", "line_no", "reference_date", *SETTLEMENT_FIELDS)


def field_error_conditions() -> dict[str, Column]:
    """Return the validation error condition for each cleaned field.

    Merchant id and processor reference are not validated.
    """
    return {
        "transaction_id": ~is_true(col("transaction_id").rlike(UUID_PATTERN)),
        "amount": col("amount").isNull(),
        "currency": ~is_true(col("currency").rlike(CURRENCY_PATTERN)),
        "settled_at": col("settled_at").isNull(),
        "status": ~is_true(col("status").isin(SETTLED, REVERSED)),
    }


def _line_error_conditions() -> dict[str, Column]:
    return {"file_name": col("reference_date").isNull(), **field_error_conditions()}


def is_invalid_line() -> Column:
    """Check whether a cleaned line fails validation. This is cheaper than listing its errors."""
    return any_of(_line_error_conditions().values())


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Clean every line, keeping its `raw` values and listing errors in `faults` (null if none)."""
    cleaned_columns = {
        "reference_date": file_reference_date("file_name"),
        "transaction_id": normalize_id("transaction_id"),
        "merchant_id": upper_code("merchant_id"),
        "amount": parse_amount(trim("amount")),
        "currency": upper_code("currency"),
        "settled_at": parse_instant(trim("settled_at")),
        "processor_reference": trim_to_null("processor_reference"),
        "status": upper_code("status"),
    }
    lines = raw_lines.withColumn("raw", struct("*")).select(
        "file_name", "line_no", evaluate_once(cleaned_columns), "raw"
    )
    return lines.withColumn("faults", all_matching_labels(_line_error_conditions()))


def clear_raw_for_valid_lines(lines: DataFrame) -> DataFrame:
    """Set `raw` to null for valid lines, keeping it only for the lines to quarantine."""
    return lines.withColumn("raw", when(is_invalid_line(), col("raw")))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the cleaned lines that pass validation, including duplicates."""
    return lines.filter(~is_invalid_line()).select(*SETTLEMENT_COLUMNS)


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw values and validation errors."""
    position_columns = ("file_name", "line_no")
    raw_fields = [
        name
        for name in lines.schema["raw"].dataType.names
        if name not in position_columns
    ]
    return lines.filter(is_invalid_line()).select(
        *position_columns,
        "reference_date",
        "faults",
        *[col("raw")[name].alias(name) for name in raw_fields],
    )


def deduplicate_within_date(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines within each reference date, keeping the first in file order."""
    return first_per_key(
        lines, [*SETTLEMENT_FIELDS, "reference_date"], ["file_name", "line_no"]
    )


def deduplicate_across_dates(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines across dates to avoid double counting, keeping the earliest."""
    return first_per_key(
        lines, SETTLEMENT_FIELDS, ["reference_date", "file_name", "line_no"]
    )


def get_first_settlements(lines: DataFrame) -> DataFrame:
    """Return the first settlement for each transaction id.

    Duplicates never sort first, so valid lines need not be deduplicated beforehand.
    """
    return first_per_key(lines, ["transaction_id"], SETTLEMENT_ORDER)


def get_last_settlements(settlements: DataFrame) -> DataFrame:
    return last_per_key(settlements, ["transaction_id"], SETTLEMENT_ORDER)


def with_first_filed_date(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `filed_date`: the earliest reference date of the transaction's valid lines, if any."""
    filed_dates = lines.groupBy("transaction_id").agg(
        F.min("reference_date").alias("filed_date")
    )
    return transactions.join(filed_dates, "transaction_id", "left")


def volume_lines(lines: DataFrame, hot_ids: HotKeys | None = None) -> DataFrame:
    """Deduplicate valid lines across dates and add their `gross` and `reversed` amounts.

    A reversal with no earlier settled line for its transaction represents both the payment and
    its reversal. It counts towards both amounts; otherwise net volume would subtract a payment
    that was never added.
    """
    sort_key = struct(*SETTLEMENT_ORDER)
    is_settled = has_status(SETTLED)
    amount = col("amount")
    deduplicated = with_group_aggregates(
        deduplicate_across_dates(lines),
        ["transaction_id"],
        hot_ids,
        _first_settled=F.min(when(is_settled, sort_key)),
    )
    is_payment = is_settled | ~is_true(col("_first_settled") < sort_key)
    return deduplicated.select(
        *lines.columns,
        when(is_payment, amount).otherwise(0).cast(MONEY_TYPE).alias("gross"),
        when(~is_settled, amount).otherwise(0).cast(MONEY_TYPE).alias("reversed"),
    )


def format_canonical_fields() -> dict[str, Column]:
    """Format the cleaned fields as the canonical strings used in a well-formed file."""
    string_columns = {name: col(name).cast("string") for name in SETTLEMENT_FIELDS}
    return string_columns | {"settled_at": format_timestamp("settled_at")}


def was_repaired() -> Column:
    """Check whether any raw field of a valid line differs from its canonical form."""
    raw = col("raw")
    canonical = format_canonical_fields()
    # A parseable timestamp ending in Z is canonical apart from padding, so skip formatting it.
    canonical["settled_at"] = when(
        raw["settled_at"].endswith("Z"), trim(raw["settled_at"])
    )
    return any_of(~raw[name].eqNullSafe(value) for name, value in canonical.items())


def count_lines_per_file(raw_lines: DataFrame) -> DataFrame:
    """Return each dated file's `reference_date` and `line_count`, including invalid lines."""
    line_counts = raw_lines.groupBy("file_name").agg(count("*").alias("line_count"))
    dated_counts = line_counts.select(
        "*", evaluate_once({"reference_date": file_reference_date("file_name")})
    )
    return dated_counts.filter(col("reference_date").isNotNull())


def daily_line_totals(raw_lines: DataFrame) -> DataFrame:
    """Count files and lines per reference date: the control totals its runs should report."""
    return (
        count_lines_per_file(raw_lines)
        .groupBy("reference_date")
        .agg(count("*").alias("file_count"), F.sum("line_count").alias("line_count"))
    )
