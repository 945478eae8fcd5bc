"""Root cause analysis for empty or incomplete reconciliation reports.

Reports depend on four pipeline stages: the internal change feed, settlement file delivery, the
reconciliation run, and result storage. Each file is traced through these stages, and each
calendar date is checked for missing source data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from settlekit.domain import COMPLETED, FAILED
from settlekit.functions.labels import first_matching_label
from settlekit.functions.measures import has_status, sum_columns
from settlekit.operators.calendars import fill_missing_dates
from settlekit.operators.frames import last_per_key, create_small_df, union_all
from settlekit.operators.runs import RUN_ORDER
from settlekit.operators.settlements import is_invalid_line
from settlekit.storage.scratch import materialize

# Maps each root cause to the affected pipeline stage and its remediation.
CAUSES = {
    "FEED_SILENT": (
        "CHANGE_FEED",
        "Restore the change feed, then rerun this date and the 7 after",
    ),
    "NO_FILES": ("DELIVERY", "Ask the processor for this date's files, then run them"),
    "FILE_MISSING": ("DELIVERY", "Ask the processor to resend the file, then rerun it"),
    "FILE_UNREADABLE": (
        "DELIVERY",
        "Ask the processor for a corrected file, then rerun it",
    ),
    "RUN_NOT_STARTED": ("RUN", "Check the scheduler, then run the file"),
    "RUN_FAILED": ("RUN", "Fix the error of the failed run, then rerun the file"),
    "RUN_STUCK": ("RUN", "End the stuck run, then rerun the file"),
    "RESULTS_MISSING": (
        "RESULTS",
        "Extract the run's results again, or rerun the file",
    ),
    "RESULTS_INCOMPLETE": (
        "RESULTS",
        "Extract the run's results again, or rerun the file",
    ),
}

# A completed run is incomplete if it stored results for less than this share of the valid lines.
MIN_RESULT_SHARE = 0.5


def _diagnose_files(lines: DataFrame, runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each file that was delivered or has a run, with its first failure cause, if any."""
    delivered = (
        lines.filter(col("reference_date").isNotNull())
        .groupBy("file_name", col("reference_date").alias("filed_date"))
        .agg(
            count("*").alias("line_count"),
            count_if(~is_invalid_line()).alias("valid_lines"),
        )
    )
    result_counts = results.groupBy("run_id").agg(count("*").alias("stored_results"))
    selected_runs = last_per_key(
        runs, ["file_name"], [has_status(COMPLETED), *RUN_ORDER]
    )
    files = delivered.join(
        selected_runs.join(result_counts, "run_id", "left"), "file_name", "full"
    ).fillna(0, ["line_count", "valid_lines", "stored_results"])
    is_declared_empty = col("total_transactions").eqNullSafe(0)
    cause = first_matching_label(
        FILE_MISSING=(col("line_count") == 0) & ~is_declared_empty,
        FILE_UNREADABLE=(col("line_count") > 0) & (col("valid_lines") == 0),
        RUN_NOT_STARTED=col("run_id").isNull(),
        RUN_FAILED=has_status(FAILED),
        RUN_STUCK=~has_status(COMPLETED),
        RESULTS_MISSING=(col("stored_results") == 0) & (col("valid_lines") > 0),
        RESULTS_INCOMPLETE=col("stored_results")
        < MIN_RESULT_SHARE * col("valid_lines"),
    )
    return files.select(
        coalesce("reference_date", "filed_date").alias("reference_date"),
        "file_name",
        cause.alias("cause"),
        "run_id",
        col("started_at").alias("run_started_at"),
        "line_count",
        when(has_status(COMPLETED), col("stored_results"))
        .otherwise(0)
        .alias("reported"),
    )


def _diagnose_dates(files: DataFrame, transaction_log: DataFrame) -> DataFrame:
    """Return change and file counts per calendar date, with outage details for empty reports."""
    changes = transaction_log.select(
        col("created_date").alias("reference_date"), lit(1).alias("changes")
    )
    daily_counts = (
        union_all([files.withColumn("files", lit(1)), changes])
        .groupBy("reference_date")
        .agg(*sum_columns("changes", "files", "reported"))
    )
    day = col("reference_date")
    is_empty = col("reported") == 0
    all_dates = fill_missing_dates(daily_counts, "reference_date").fillna(0)
    streaks = all_dates.withColumn(
        "spell", count_if(~is_empty).over(Window.orderBy(day))
    )
    outage_window = Window.partitionBy("spell", is_empty)
    includes_latest_date = F.max(day).over(outage_window) == F.max(day).over(
        Window.partitionBy()
    )
    return streaks.select(
        day,
        "changes",
        "files",
        is_empty.alias("is_report_empty"),
        when(is_empty, F.min(day).over(outage_window)).alias("outage_start"),
        when(is_empty, count("*").over(outage_window)).cast("int").alias("outage_days"),
        (is_empty & includes_latest_date).alias("is_ongoing"),
    )


def diagnose_outages(
    transaction_log: DataFrame, lines: DataFrame, runs: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per issue with its remediation. Date-level issues have a null `file_name`."""
    files = materialize(_diagnose_files(lines, runs, results))
    dates = materialize(_diagnose_dates(files, transaction_log))
    date_causes = array(
        when(col("changes") == 0, "FEED_SILENT"), when(col("files") == 0, "NO_FILES")
    )
    findings = union_all(
        [files, dates.select("reference_date", explode(date_causes).alias("cause"))]
    )
    remediations = create_small_df(
        files.sparkSession,
        [(cause, *remediation) for cause, remediation in CAUSES.items()],
        "cause string, stage string, action string",
    )
    return (
        findings.join(remediations, "cause")
        .join(dates, "reference_date")
        .select(
            "reference_date",
            "file_name",
            "stage",
            "cause",
            "action",
            "run_id",
            "run_started_at",
            "line_count",
            "is_report_empty",
            "outage_start",
            "outage_days",
            "is_ongoing",
        )
    )
