"""Upserts into date-partitioned tables. Only the affected partitions are rewritten."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, struct, xxhash64

from settlekit.domain import DELETE, SETTLEMENT_FIELDS
from settlekit.functions.labels import any_of, first_matching_label
from settlekit.operators.calendars import collect_distinct_dates, is_in_dates
from settlekit.operators.changes import (
    change_dedup_columns,
    get_current_state,
    is_op,
    get_latest_changes,
)
from settlekit.operators.frames import last_per_key, union_all
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import materialize
from settlekit.storage.tables import Table

Dates = set[date | None]


def find_dates_with_keys(rows: DataFrame, date_column: str, keys: DataFrame) -> Dates:
    """Return the distinct dates of the rows whose key is in `keys`.

    Only key hashes are shuffled. A hash collision can add an extra date, but never omit one.
    """
    (key,) = keys.columns
    key_hash = xxhash64(key).alias("_key_hash")
    key_hashes = keys.dropna().select(key_hash).distinct()
    return collect_distinct_dates(
        lookup(rows.select(date_column, key_hash), key_hashes, "_key_hash", "semi"),
        date_column,
    )


def rewrite_keys(
    table: Table,
    keys: DataFrame,
    incoming: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Dates:
    """Replace the stored rows for `keys` with the result of applying `merge_fn` to them.

    `keys` must be distinct. Only partitions that contain one of the keys or match the date of an
    `incoming` row are read in full and rewritten; elsewhere only the key column is scanned.
    Returns the rewritten partition dates.
    """
    if not table.exists():
        return table.overwrite(merge_fn(incoming.limit(0))).dates()
    date_column, (key,) = table.partition_by[0], keys.columns
    dates = find_dates_with_keys(
        table.read(), date_column, keys
    ) | collect_distinct_dates(incoming, date_column)
    if dates:
        existing = table.read(dates)
        unaffected, affected = (
            lookup(existing, keys, key, how) for how in ("anti", "semi")
        )
        table.replace_dates(union_all([unaffected, merge_fn(affected)]), dates)
    return dates


def upsert(
    table: Table, rows: DataFrame, key: str, touched: DataFrame | None = None
) -> Dates:
    """Upsert `rows` by `key` and return the rewritten partition dates.

    A row may move to another partition. Keys in `touched` but not in `rows` are deleted. Both
    DataFrames are read more than once, so they should be materialized.
    """
    keys = (rows if touched is None else touched).select(key).distinct()
    return rewrite_keys(table, keys, rows, lambda affected: rows)


def overwrite_changed_partitions(
    table: Table, rows: DataFrame, dates: Dates | None = None
) -> Dates:
    """Overwrite the partitions that differ from `rows` and return their dates.

    Compares the partitions in `dates`, or all of them by default. `rows` should be materialized.
    """
    if not table.exists():
        return table.overwrite(rows).dates()
    date_column = table.partition_by[0]
    existing = table.read(dates).select(*rows.columns)
    if changed_dates := collect_distinct_dates(
        rows.exceptAll(existing).union(existing.exceptAll(rows)), date_column
    ):
        table.replace_dates(
            rows.filter(is_in_dates(date_column, changed_dates)), changed_dates
        )
    return changed_dates


class CdcTable:
    """The current state of a source table, maintained from its CDC log.

    Deletes are stored as tombstones in a second table, so a late-arriving older change cannot
    restore a deleted key. Applying changes is idempotent and order-independent.
    """

    def __init__(self, table: Table, key: str, deletes: Table | None = None):
        self.table = table
        self.deletes = deletes or Table(table.spark, f"{table.path}_deletes")
        self.key = key

    def apply(self, changes: DataFrame) -> Dates:
        """Merge typed change records into the table, adding any new columns to its schema.

        Returns the rewritten partition dates.
        """
        # Write tombstones first, so a row is never removed before its delete is recorded.
        self._remember(get_latest_changes(changes.filter(is_op(DELETE)), self.key))
        keys = changes.select(self.key).distinct()
        tombstones = self.deletes.read().join(keys, self.key, "semi")

        def merge_changes(existing: DataFrame) -> DataFrame:
            return get_current_state(
                union_all([existing, tombstones, changes]), self.key
            )

        return rewrite_keys(self.table, keys, changes, merge_changes)

    def _remember(self, tombstones: DataFrame) -> None:
        if self.deletes.exists():
            tombstones = tombstones.join(
                self.deletes.read(), change_dedup_columns(tombstones), "anti"
            )
        self.deletes.append(tombstones)


def classify_merge_actions(
    before: DataFrame, after: DataFrame, deletes: DataFrame, key: str
) -> DataFrame:
    """Return the latest change and `action` for each key present before or after a merge."""
    change = struct("id", "op", "changed_at")
    previous = col("was")
    joined = get_latest_changes(union_all([after, deletes]), key).join(
        before.select(key, change.alias("was")), key, "left"
    )
    action = first_matching_label(
        DELETED=is_op(DELETE),
        INSERTED=previous.isNull(),
        UPDATED=previous != change,
        otherwise="UNCHANGED",
    )
    return (
        joined.filter(previous.isNotNull() | ~is_op(DELETE))
        .withColumn("action", action)
        .drop("was")
    )


def get_latest_per_reference(lines: DataFrame) -> DataFrame:
    """Return the latest line for each non-null processor reference."""
    lines_with_reference = lines.filter(col("processor_reference").isNotNull())
    order_by = ["reference_date", "file_name", "line_no"]
    return last_per_key(lines_with_reference, ["processor_reference"], order_by)


def upsert_delivery(table: Table, audit_table: Table, lines: DataFrame) -> DataFrame:
    """Upsert valid lines by processor reference, appending the replaced rows to `audit_table`.

    Returns each delivered reference with its `action`: INSERTED, UPDATED or RESENT.
    """
    key = "processor_reference"
    previous = col("was")
    existing = table.read().select(key, struct(*lines.columns).alias("was"))
    has_changed = any_of(
        ~previous[name].eqNullSafe(col(name)) for name in SETTLEMENT_FIELDS
    )
    action = first_matching_label(
        INSERTED=previous.isNull(), UPDATED=has_changed, otherwise="RESENT"
    )
    delivery = materialize(
        get_latest_per_reference(lines)
        .join(existing, key, "left")
        .withColumn("action", action)
    )
    replaced = delivery.filter(previous != struct(*lines.columns)).select(
        "was.*",
        col("file_name").alias("replaced_by"),
        current_timestamp().alias("replaced_at"),
    )
    audit_table.append(replaced)
    upsert(table, delivery.select(*lines.columns), key)
    return delivery.select(key, "action")
