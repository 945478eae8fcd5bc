"""Track read progress per source so that incremental loads process only new data.

A load stores its progress in the same commit record as its data, keeping the two consistent.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from settlekit.books import Books
from settlekit.functions.identifiers import file_reference_date
from settlekit.functions.times import may_fall_between, parse_logged_instant, utc_date
from settlekit.operators.frames import union_all
from settlekit.operators.settlements import daily_line_totals
from settlekit.session import run_concurrently


def change_date_column() -> Column:
    """Return the UTC date of a raw CDC event."""
    return utc_date(parse_logged_instant(col("_timestamp")))


def _find_changed_dates(
    before: Mapping[str, object], after: Mapping[str, object]
) -> set[date]:
    return {
        date.fromisoformat(day)
        for day, counts in after.items()
        if counts != before.get(day)
    }


@dataclass(frozen=True)
class Progress:
    """Checkpoint of file and line counts per reference date, and row counts per change log and date."""

    files: Mapping[str, list[int]]
    changes: Mapping[str, Mapping[str, int]]

    @classmethod
    def of(cls, books: Books, logs: Sequence[str]) -> "Progress":
        """Compute a checkpoint covering all data in `books`. Reads only one column per source."""
        change_dates = union_all(
            books.raw(log).select(
                lit(log).alias("log"), change_date_column().alias("day")
            )
            for log in logs
        )
        file_totals, change_counts = run_concurrently(
            books.spark,
            daily_line_totals(books.raw_lines).collect,
            change_dates.groupBy("log", "day").count().collect,
        )
        changes = {
            log: {str(d): n for name, d, n in change_counts if name == log and d}
            for log in logs
        }
        return cls({str(day): counts for day, *counts in file_totals}, changes)

    @classmethod
    def from_notes(cls, metadata: Mapping) -> "Progress":
        return cls(metadata.get("files", {}), metadata.get("changes", {}))

    def as_notes(self) -> dict:
        return asdict(self)

    def then(self, newer: "Progress") -> "Progress":
        return Progress(
            {**self.files, **newer.files}, {**self.changes, **newer.changes}
        )

    def is_ahead_of(self, other: "Progress") -> bool:
        """Return whether this checkpoint has reached a later date than `other` for any source."""
        pairs = [
            (self.changes.get(log, {}), days) for log, days in other.changes.items()
        ]
        pairs.append((self.files, other.files))
        return any(
            max(days, default="") > max(other_days, default="")
            for days, other_days in pairs
        )

    def dates_revised_by(self, newer: "Progress") -> set[date]:
        """Return the dates with new or changed files, including missed days and late arrivals."""
        return _find_changed_dates(self.files, newer.files)

    def unread_changes(self, books: Books, available: "Progress") -> Books:
        """Filter each change log in `books` to start at its earliest date with new rows."""

        def filter_unread(log: str, df: DataFrame) -> DataFrame:
            changed_dates = _find_changed_dates(
                self.changes.get(log, {}), available.changes[log]
            )
            if not changed_dates:
                return df.limit(0)
            prefiltered = df.filter(may_fall_between("_timestamp", min(changed_dates)))
            return prefiltered.filter(change_date_column() >= min(changed_dates))

        return books.restricted(
            {log: partial(filter_unread, log) for log in available.changes}
        )


def arrived_through(
    books: Books, logs: Iterable[str], day: date, undated: bool
) -> Books:
    """Return `books` as of the end of `day`. Set `undated` to include files with no reference date."""
    change_filter = may_fall_between("_timestamp", None, day) & (
        change_date_column() <= day
    )
    file_filter = coalesce(file_reference_date("file_name") <= day, lit(undated))
    filters = dict.fromkeys(logs, lambda df: df.filter(change_filter))
    return books.restricted(
        filters | {"settlement_rows": lambda df: df.filter(file_filter)}
    )
