"""Count and rate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from settlekit.domain import CATEGORIES, MATCHED


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. Empty or all-null input sums to 0."""
    return [sum_or_zero(name).alias(name) for name in names]


def has_status(status: str) -> Column:
    return col("status") == status


def has_category(category: str) -> Column:
    return col("category") == category


def is_discrepancy() -> Column:
    return ~has_category(MATCHED)


def category_counts() -> list[Column]:
    """Return one count per category, aliased to the lowercase category name."""
    return [count_if(has_category(name)).alias(name.lower()) for name in CATEGORIES]


def discrepancy_rate() -> Column:
    return ratio(count_if(is_discrepancy()), count("*")).alias("discrepancy_rate")
