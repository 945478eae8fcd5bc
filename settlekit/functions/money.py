"""Exact monetary arithmetic. Amounts are read as decimals and stay decimals throughout."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, replace, when

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# An optional minus sign, up to 16 digits, then at most two decimal places after a point or comma.
AMOUNT_PATTERN = r"\A-?\d{1,16}(?:[.,]\d{1,2})?\z"


def parse_amount(text: Column) -> Column:
    """Parse `152.30` or `152,30`. Return null for ambiguous input such as `1,234` or `1.234,56`."""
    normalized = replace(text, lit(","), lit("."))
    return when(text.rlike(AMOUNT_PATTERN), normalized.try_cast(MONEY_TYPE))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount, returning null on overflow."""
    return (cents.cast("decimal(20,0)") * lit(Decimal("0.01"))).try_cast(MONEY_TYPE)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def difference(left: Column, right: Column) -> Column:
    """Return the absolute difference between two amounts, or null if either is null."""
    return F.abs(left - right).try_cast(MONEY_TYPE)


def clamp(amount: Column, min_amount: Decimal, max_amount: Decimal) -> Column:
    """Clamp an amount to the given range, preserving nulls."""
    clamped = greatest(lit(min_amount), least(amount, lit(max_amount)))
    return when(amount.isNotNull(), clamped).cast(MONEY_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts, optionally only for rows matching `where`. Return 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else when(where, amount)
    return coalesce(F.sum(filtered_amount), lit(0)).cast(MONEY_TOTAL_TYPE)
