"""Operators for the upstream service's reconciliation runs and their effective results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from settlekit.domain import COMPLETED, IN_PROGRESS, INSERT, UPDATE
from settlekit.functions.labels import is_true
from settlekit.functions.measures import has_status
from settlekit.functions.times import seconds_between
from settlekit.operators.frames import last_per_key
from settlekit.operators.skew import GroupWindows, HotKeys, lookup, apply_per_group

RUN_ORDER = ("started_at", "run_id")


def effective_runs(runs: DataFrame) -> DataFrame:
    """Return the latest completed run for each file. A failed rerun does not supersede it."""
    return last_per_key(runs.filter(has_status(COMPLETED)), ["file_name"], RUN_ORDER)


def with_run_details(
    results: DataFrame, runs: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the `reference_date`, `file_name` and `run_status` of each result's run.

    A result has no business date of its own: its `created_at` is the payment's creation time.
    """
    run_details = runs.select(
        "run_id", "reference_date", "file_name", col("status").alias("run_status")
    )
    return lookup(results, run_details, "run_id", how)


def build_run_dimension(runs: DataFrame, hot_files: HotKeys | None = None) -> DataFrame:
    """Return current runs with their duration, per-file attempt number and `is_effective` flag."""
    sort_key = struct(*RUN_ORDER)

    def add_window_columns(windows: GroupWindows, df: DataFrame) -> DataFrame:
        df = windows.running(df, RUN_ORDER, totals={"attempt": lit(1)})
        return windows.overall(
            df, last_completed=F.max(when(has_status(COMPLETED), sort_key))
        )

    return apply_per_group(runs, ["file_name"], add_window_columns, hot_files).select(
        "run_id",
        "reference_date",
        "file_name",
        "status",
        "total_transactions",
        "started_at",
        "completed_at",
        seconds_between("started_at", "completed_at").alias("duration_seconds"),
        col("attempt").cast("int"),
        is_true(sort_key == col("last_completed")).alias("is_effective"),
    )


def assign_run_ids(dates: DataFrame) -> DataFrame:
    """Assign a sequential `run_id` in date order. Expects one row per `reference_date`."""
    return GroupWindows(()).running(
        dates, ["reference_date"], totals={"run_id": lit(1)}
    )


def to_change_log(runs: DataFrame) -> DataFrame:
    """Convert completed runs to the service's CDC log: insert on start, update on completion."""
    is_completion = col("op") == UPDATE
    return runs.withColumn("op", explode(lit([INSERT, UPDATE]))).withColumns(
        {
            "id": col("run_id"),
            "status": when(is_completion, COMPLETED).otherwise(IN_PROGRESS),
            "completed_at": when(is_completion, col("completed_at")),
            "created_at": col("started_at"),
            "changed_at": when(is_completion, col("completed_at")).otherwise(
                col("started_at")
            ),
        }
    )
