"""Date utilities. Data with one row per date is small regardless of the source volume."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months after `day`."""
    year, month = divmod(12 * day.year + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def collect_distinct_dates(rows: DataFrame, column: Column | str) -> set[date | None]:
    """Collect a column's distinct dates to the driver."""
    return {row[0] for row in rows.select(column).distinct().collect()}


def is_in_dates(column: Column | str, dates: Iterable[date | None]) -> Column:
    """Return a predicate for membership in `dates`, where None matches a null date."""
    date_col = col(column) if isinstance(column, str) else column
    dates = set(dates)
    days = sorted(dates - {None})
    is_contiguous = days and (days[-1] - days[0]).days < len(days)
    predicate = (
        date_col.between(days[0], days[-1]) if is_contiguous else date_col.isin(days)
    )
    return predicate | date_col.isNull() if None in dates else predicate


def fill_missing_dates(
    daily: DataFrame, column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps between the first and last dates of a daily summary, with null measures.

    With `group_keys`, such as currency, each group is extended to the overall date range.
    """
    date_col = col(column)
    global_window = Window.partitionBy()
    group_window = Window.partitionBy(*group_keys).orderBy(column)
    is_first = lag(date_col).over(group_window).isNull()
    date_ranges = daily.withColumns(
        {
            "_from": when(is_first, F.min(date_col).over(global_window)).otherwise(
                date_col
            ),
            "_to": coalesce(
                lead(date_col).over(group_window) - 1,
                F.max(date_col).over(global_window),
            ),
        }
    )
    measures = [name for name in daily.columns if name not in (column, *group_keys)]
    return date_ranges.withColumn("_day", explode(sequence("_from", "_to"))).select(
        *group_keys,
        col("_day").alias(column),
        *[when(col("_day") == date_col, col(name)).alias(name) for name in measures],
    )
