"""Table-level data quality controls: control totals and row count reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, min_by, struct, when

from settlekit.domain import (
    CATEGORY_SHARE_BOUNDS,
    DELETE,
    INSERT,
    SETTLEMENT_FIELDS,
    UNRECONCILED_INTERNAL,
    UPDATE,
)
from settlekit.functions.labels import (
    all_matching_labels,
    first_matching_label,
    is_true,
)
from settlekit.functions.measures import has_category, ratio, sum_columns
from settlekit.operators.changes import get_current_state, is_op, op_rank
from settlekit.operators.frames import evaluate_once, create_small_df, union_all
from settlekit.operators.runs import with_run_details
from settlekit.operators.settlements import (
    SETTLEMENT_COLUMNS,
    daily_line_totals,
    count_lines_per_file,
    is_invalid_line,
    was_repaired,
)
from settlekit.quality.rules import STOP, WARN


def check_category_distribution(results: DataFrame) -> DataFrame:
    """Check each category's share against its expected range, including empty categories."""
    bounds = create_small_df(
        results.sparkSession,
        [(name, *limits) for name, limits in CATEGORY_SHARE_BOUNDS.items()],
        "category string, lower_bound double, upper_bound double",
    )
    counts = results.groupBy("category").agg(F.count("*").alias("result_count"))
    share = ratio("result_count", F.sum("result_count").over(Window.partitionBy()))
    return (
        counts.join(bounds, "category", "full")
        .fillna({"result_count": 0})
        .select(
            "category",
            "result_count",
            share.alias("share"),
            "lower_bound",
            "upper_bound",
        )
        .withColumn(
            "within_bounds", is_true(expr("share BETWEEN lower_bound AND upper_bound"))
        )
    )


def run_change_balance(run_log: DataFrame) -> DataFrame:
    """Check that each run's distinct changes are exactly one insert and one closing update."""
    changes = run_log.groupBy(
        col("id").alias("run_id"), "op", "changed_at", "status"
    ).count()
    runs = changes.groupBy("run_id").agg(
        F.sum("count").alias("raw_rows"),
        count_if(is_op(INSERT)).alias("insert_count"),
        count_if(is_op(UPDATE)).alias("update_count"),
        count_if(is_op(DELETE)).alias("delete_count"),
        F.max(struct("changed_at", op_rank(), "status")).alias("last"),
    )
    inserts = col("insert_count")
    updates = col("update_count")
    finding = first_matching_label(
        DELETED=col("delete_count") > 0,
        NO_INSERT=inserts == 0,
        UNFINISHED=updates == 0,
        BALANCED=(inserts == 1) & (updates == 1),
        otherwise="EXTRA_CHANGES",
    )
    return runs.withColumns(
        {
            "finding": finding,
            "last_status": col("last.status"),
            "last_changed_at": col("last.changed_at"),
        }
    ).drop("last")


def control_totals(
    runs: DataFrame, raw_lines: DataFrame, results: DataFrame
) -> DataFrame:
    """Compare daily file line counts with effective runs' declared totals and stored results.

    A declared total counts the lines in a file, so results without a processor side are excluded.
    """
    declared_totals = runs.select(
        "reference_date",
        lit(1).alias("run_count"),
        col("total_transactions").alias("declared_total"),
    )
    file_totals = daily_line_totals(raw_lines).withColumnRenamed(
        "line_count", "file_lines"
    )
    processor_results = results.filter(~has_category(UNRECONCILED_INTERNAL)).select(
        "reference_date", lit(1).alias("processor_results")
    )
    counts = union_all([declared_totals, file_totals, processor_results])
    daily = counts.groupBy("reference_date").agg(
        *sum_columns(*counts.drop("reference_date").columns)
    )
    declared_gap = col("file_lines") - col("declared_total")
    result_gap = col("file_lines") - col("processor_results")
    return daily.withColumns(
        {
            "declared_gap": declared_gap,
            "result_gap": result_gap,
            "is_balanced": (declared_gap == 0) & (result_gap == 0),
        }
    )


def check_file_totals(raw_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count lines per dated file and set `is_stopped` if its effective run's total differs."""
    declared_totals = runs.select(
        "file_name", col("total_transactions").alias("declared_total")
    )
    files = count_lines_per_file(raw_lines).join(declared_totals, "file_name", "left")
    return files.withColumn(
        "is_stopped", is_true(col("declared_total") != col("line_count"))
    )


def file_verdicts(
    lines: DataFrame, settlements: DataFrame, runs: DataFrame
) -> DataFrame:
    """Assign PASS, WARN or STOP, with `reasons`, to each file with a date or an effective run.

    A file whose line count differs from its declared total may be truncated, so it gets STOP.
    Invalid and duplicate lines are row-level issues and only produce a warning.
    """
    line_counts = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        count_if(is_invalid_line()).alias("faulty_lines"),
        F.max("reference_date").alias("reference_date"),
    )
    clean_counts = settlements.groupBy("file_name").agg(F.count("*").alias("clean"))
    files = (
        line_counts.join(clean_counts, "file_name", "left")
        .join(
            runs.select("file_name", "run_id", "total_transactions"),
            "file_name",
            "full",
        )
        .withColumnRenamed("total_transactions", "declared_total")
        .dropna(how="all", subset=["reference_date", "run_id"])
        .fillna(0, ["line_count", "faulty_lines", "clean"])
        .withColumn(
            "repeat_lines", col("line_count") - col("faulty_lines") - col("clean")
        )
        .select(
            "file_name", "line_count", "faulty_lines", "repeat_lines", "declared_total"
        )
    )
    total_mismatch = col("declared_total") != col("line_count")
    reasons = all_matching_labels(
        {
            "wrong_total": total_mismatch,
            "no_declared_total": col("declared_total").isNull(),
            "faulty_lines": col("faulty_lines") > 0,
            "repeat_lines": col("repeat_lines") > 0,
        }
    )
    verdict = first_matching_label(
        **{STOP: total_mismatch, WARN: reasons.isNotNull()}, otherwise="PASS"
    )
    return files.withColumns({"verdict": verdict, "reasons": reasons})


def _select_source_metrics(
    rows: DataFrame, source: str, date_column: str, **counts: Column
) -> DataFrame:
    return rows.select(
        lit(source).alias("source_name"),
        col(date_column).alias("business_date"),
        *[count.cast("bigint").alias(f"rows_{name}") for name, count in counts.items()],
    )


def _compute_settlement_metrics(lines: DataFrame) -> DataFrame:
    """Count read, rejected, written and repaired lines in a single deduplication pass."""
    is_valid = col("is_valid")
    flags = evaluate_once(
        {"is_valid": ~is_invalid_line(), "is_repaired": was_repaired()}
    )
    flagged_lines = lines.select(*SETTLEMENT_COLUMNS, flags)
    deduplicated = flagged_lines.groupBy(
        *SETTLEMENT_FIELDS, "reference_date", "is_valid"
    ).agg(
        F.count("*").alias("copies"),
        min_by("is_repaired", struct("file_name", "line_no")).alias("is_repaired"),
    )
    return _select_source_metrics(
        deduplicated,
        "settlements",
        "reference_date",
        read=col("copies"),
        rejected=when(~is_valid, col("copies")),
        written=is_valid,
        repaired=is_valid & col("is_repaired"),
    )


def load_metrics(
    transaction_log: DataFrame,
    lines: DataFrame,
    result_log: DataFrame,
    runs: DataFrame,
    effective_results: DataFrame,
) -> DataFrame:
    """Count rows per source and date: read (= rejected + dropped + written) and repaired."""
    one = lit(1)
    transactions = get_current_state(transaction_log, "transaction_id")
    per_run = with_run_details(result_log.groupBy("run_id").count(), runs)
    orphan_count = when(col("run_status").isNull(), col("count"))
    source_metrics = [
        _select_source_metrics(
            transaction_log, "transactions", "created_date", read=one
        ),
        _select_source_metrics(
            transactions, "transactions", "created_date", written=one
        ),
        _compute_settlement_metrics(lines),
        _select_source_metrics(
            per_run,
            "results",
            "reference_date",
            read=col("count"),
            rejected=orphan_count,
        ),
        _select_source_metrics(
            effective_results, "results", "reference_date", written=one
        ),
    ]
    daily_metrics = (
        union_all(source_metrics)
        .groupBy("source_name", "business_date")
        .agg(
            *sum_columns("rows_read", "rows_rejected", "rows_written", "rows_repaired")
        )
    )
    return daily_metrics.select(
        "source_name",
        "business_date",
        "rows_read",
        "rows_rejected",
        expr("rows_read - rows_rejected - rows_written").alias("rows_dropped"),
        "rows_written",
        "rows_repaired",
    )
