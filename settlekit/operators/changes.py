"""Derive current state, point-in-time state and version history from CDC logs.

A typed change log has a full row image per change, with the row's `id`, the operation `op`, the
timestamp `changed_at` and, if it came in several extracts, a `batch` number. Changes may be
duplicated, late or out of order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, max_by, struct, when

from settlekit.domain import DELETE, INSERT, UPDATE
from settlekit.functions.labels import is_true
from settlekit.functions.times import timestamp_literal
from settlekit.operators.frames import last_per_key
from settlekit.operators.skew import GroupWindows, HotKeys, apply_per_group


def is_op(op: str) -> Column:
    return col("op") == op


def op_rank() -> Column:
    """Rank operations to break ties within a second: insert, then update, then delete."""
    return when(is_op(INSERT), 1).when(is_op(UPDATE), 2).otherwise(3)


def change_dedup_columns(change_log: DataFrame) -> list[str]:
    """Return the columns that together identify a log row; only exact duplicates share them all."""
    return [
        name
        for name in ("changed_at", "op", "id", "batch")
        if name in change_log.columns
    ]


def change_order(change_log: DataFrame) -> list[Column]:
    """Return the chronological sort keys for changes. A row's own `updated_at` is not reliable."""
    return [
        op_rank() if name == "op" else col(name)
        for name in change_dedup_columns(change_log)
    ]


def deduplicate_changes(change_log: DataFrame, key: str) -> DataFrame:
    """Deduplicate changes, keeping the copy from the latest extract."""
    dedup_keys = list(dict.fromkeys([key, "changed_at", "op", "id"]))
    return last_per_key(change_log, dedup_keys, change_order(change_log)[-1:])


def get_latest_changes(change_log: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return last_per_key(change_log, [key], change_order(change_log))


def get_current_state(change_log: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, unless it is a delete.

    Use the business key: a replayed insert arrives under a new `id`.
    """
    return get_latest_changes(change_log, key).filter(~is_op(DELETE))


def get_state_as_of(change_log: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Return the state at `as_of`; `changed_since` flags keys that changed afterwards."""
    is_effective = col("changed_at") <= timestamp_literal(as_of)
    row_image = struct(*[name for name in change_log.columns if name != key])
    states = change_log.groupBy(key).agg(
        max_by(row_image, when(is_effective, struct(*change_order(change_log)))).alias(
            "state"
        ),
        bool_or(~is_effective).alias("changed_since"),
    )
    return states.select(key, "state.*", "changed_since").filter(~is_op(DELETE))


def build_version_history(
    change_log: DataFrame,
    key: str,
    tracked_columns: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history, with `valid_from` inclusive and `valid_to` exclusive.

    Every change except a delete starts a version. With `tracked_columns`, a change that modifies
    none of them extends the previous version.
    """
    order_by = change_order(change_log)

    def compute_versions(windows: GroupWindows, changes: DataFrame) -> DataFrame:
        if tracked_columns:
            row_image = struct(is_op(DELETE).alias("is_delete"), *tracked_columns)
            changes = windows.running(
                changes, order_by, previous={"_before": row_image}
            )
            changes = changes.filter(~row_image.eqNullSafe(col("_before"))).drop(
                "_before"
            )
        return windows.running(
            changes,
            order_by,
            totals={"version_no": (~is_op(DELETE)).cast("int")},
            following={"valid_to": col("changed_at"), "ended_by_delete": is_op(DELETE)},
        )

    versions = apply_per_group(
        deduplicate_changes(change_log, key), [key], compute_versions, hot
    )
    return versions.filter(~is_op(DELETE)).withColumns(
        {
            "version_no": col("version_no").cast("int"),
            "valid_from": col("changed_at"),
            "is_current": col("valid_to").isNull(),
            "ended_by_delete": is_true(col("ended_by_delete")),
        }
    )
