"""Publishing jobs: partition overwrites, failure recovery and exports in the source formats."""

import contextlib
import itertools
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from settlekit.books import Books
from settlekit.domain import INSERT, DEFAULT_MATCH_RULE, MatchRule
from settlekit.functions.identifiers import daily_file_name
from settlekit.functions.labels import is_true
from settlekit.functions.measures import category_counts, is_discrepancy
from settlekit.functions.money import MONEY_TYPE
from settlekit.functions.times import timestamp_literal
from settlekit.operators.calendars import collect_distinct_dates, is_in_dates
from settlekit.operators.changes import deduplicate_changes
from settlekit.operators.frames import union_all
from settlekit.operators.matching import RESULT_COLUMNS
from settlekit.operators.runs import to_change_log, with_run_details, assign_run_ids
from settlekit.operators.settlements import daily_line_totals, format_canonical_fields
from settlekit.sources.layouts import RESULTS, RUNS, TRANSACTION_EXTRACTS
from settlekit.storage import deliveries
from settlekit.storage.run_log import RunLog, now
from settlekit.storage.scratch import interim_storage, materialize, output_folder
from settlekit.storage.tables import Check, Release, Table, write_parquet

# When the source system began to record the payment method.
SCHEMA_CHANGE = datetime(2025, 5, 4, tzinfo=timezone.utc)

Steps = Callable[[Sequence[date]], Iterable[Sequence[date]]]


def republish_dates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, passes: int = 2
) -> DataFrame:
    """Overwrite date partitions that have failed or superseded runs with their effective results.

    If the table does not exist, it is first initialized from all runs. Other partitions are not
    rewritten, and a date without effective results is left empty. Repeated passes must be
    idempotent. Returns the row counts per date before and after the overwrite.
    """
    books = Books(spark, source_dir)
    table = Table(
        spark, f"{output_folder(spark, output_dir)}/results", "reference_date"
    )
    if not table.exists():
        table.overwrite(with_run_details(books.results, books.runs, "inner"))
    counts_before = (
        table.read().groupBy("reference_date").agg(count("*").alias("rows_before"))
    )

    dates = collect_distinct_dates(
        books.runs.join(books.effective_runs, "run_id", "anti"), "reference_date"
    )
    is_republished = is_true(is_in_dates("reference_date", dates))
    corrected = materialize(books.effective_results.filter(is_republished))
    for _ in range(passes):
        table.replace_dates(corrected, dates)

    counts_after = (
        table.read()
        .groupBy("reference_date")
        .agg(
            count("*").alias("rows_after"),
            count_if(is_discrepancy()).alias("discrepancies_after"),
        )
    )
    flagged = counts_before.select(
        "reference_date", is_republished.alias("republished"), "rows_before"
    )
    return flagged.join(counts_after, "reference_date", "left").fillna(0)


def month_by_month(dates: Sequence[date]) -> list[list[date]]:
    return [
        list(month_dates)
        for _, month_dates in itertools.groupby(dates, lambda day: day.replace(day=1))
    ]


def publish_ledger_in_steps(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    steps: Steps = month_by_month,
    check: Check | None = None,
) -> DataFrame:
    """Publish the ledger in batches of dates, resuming from any interrupted attempt.

    A date is complete once its partition is committed. Uncommitted rows from an interrupted attempt
    are discarded, and completed dates are never rewritten. `check` can reject each batch before
    commit. Returns the counts for every stored date and the attempt that completed it.
    """
    out = output_folder(spark, output_dir)
    table = Table(spark, f"{out}/stepwise_ledger", "reference_date")
    attempt_log = RunLog(spark, f"{table.path}_attempts")
    with attempt_log.run():
        ledger = Books(spark, source_dir).ledger(rule).select(*RESULT_COLUMNS)
        pending = materialize(
            ledger.filter(~is_in_dates("reference_date", table.dates()))
            .withColumn("completed_in_attempt", lit(attempt_log.read().count()))
            .sortWithinPartitions("reference_date")
        )
        for dates in steps(sorted(collect_distinct_dates(pending, "reference_date"))):
            table.replace_dates(
                pending.filter(is_in_dates("reference_date", dates)), dates, check
            )
    published = table.read() if table.exists() else pending
    return published.groupBy("reference_date", "completed_in_attempt").agg(
        count("*").alias("row_count"), *category_counts()
    )


class _InjectedFailure(Exception):
    """Raised to abort the first attempt of a recovery drill."""


def resume_after_failure(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject a failure to verify on real storage that an interrupted publish can be resumed.

    The first attempt commits half the dates, writes the next date and fails before committing it.
    The second attempt completes the ledger, determining where to resume from stored state alone.
    """
    out = output_folder(spark, output_dir)
    step_counter = itertools.count(1)

    def split_first_attempt_dates(dates: Sequence[date]) -> list[Sequence[date]]:
        midpoint = len(dates) // 2
        return [dates[:midpoint], dates[midpoint : midpoint + 1]]

    def fail_on_second_step(staged_df: DataFrame) -> None:
        if next(step_counter) == 2:
            raise _InjectedFailure(
                "stopped by the drill before recording a written date"
            )

    with contextlib.suppress(_InjectedFailure):
        publish_ledger_in_steps(
            spark,
            source_dir,
            out,
            steps=split_first_attempt_dates,
            check=fail_on_second_step,
        )
    return publish_ledger_in_steps(spark, source_dir, out, steps=lambda dates: [dates])


def export_settlement_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export settlements as standard CSV per reference date, plus a copy of the latest date.

    The export fully replaces the previous one; `settlement_export/manifest.json` points to
    its `daily` and `latest` directories. Returns the exported lines, read back from storage.
    """
    release = Release(spark, f"{output_folder(spark, output_dir)}/settlement_export")
    settlements = Books(spark, source_dir).settlements
    manifest_paths = {
        "daily": deliveries.DAILY_FOLDER,
        "latest": deliveries.LATEST_COPY,
    }
    with release.replacement(**manifest_paths) as export_dir:
        deliveries.write_settlement_files(
            settlements.withColumns(format_canonical_fields()), export_dir
        )

    daily = deliveries.read_delivery(
        spark, f"{export_dir}/{deliveries.DAILY_FOLDER}", dated=True
    )
    latest = deliveries.read_delivery(spark, f"{export_dir}/{deliveries.LATEST_COPY}")
    exports = [
        daily.withColumn("export_name", daily_file_name(col("reference_date"))),
        latest.withColumn("export_name", lit(deliveries.LATEST_COPY)),
    ]
    return union_all(exports).select(
        "export_name", deliveries.line_text().alias("line_text")
    )


def export_change_batches(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = SCHEMA_CHANGE,
) -> DataFrame:
    """Export deduplicated transaction changes as two extracts, split at the schema change.

    Returns the exported changes, read back from storage.
    """
    release = Release(spark, f"{output_folder(spark, output_dir)}/change_export")
    changes = deduplicate_changes(
        Books(spark, source_dir).transaction_log, "transaction_id"
    )
    with release.replacement(sources="") as export_dir, interim_storage(spark) as store:
        deliveries.write_transaction_extracts(store(changes), export_dir, cutoff)

    exported_books = Books(spark, export_dir)
    extracts = union_all(
        exported_books.raw(source).withColumn("batch", lit(batch))
        for batch, source in TRANSACTION_EXTRACTS.items()
    )
    return extracts.select(
        "id",
        "op",
        col("_timestamp").alias("changed_at"),
        "batch",
        "transaction_id",
        "merchant_id",
        col("amount").cast(MONEY_TYPE),
        "currency",
        "status",
        "created_at",
        "payment_method",
    )


def rebuild_run_log(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Export the ledger in the upstream service's extract format, with one run per date.

    Returns the run change log with the result count for each run.
    """
    books = Books(spark, source_dir)
    release = Release(spark, f"{output_folder(spark, output_dir)}/rebuilt_extracts")
    started_at = timestamp_literal(now())

    ledger = books.ledger(rule).withColumn(
        "created_at", coalesce("created_at", "settled_at")
    )
    shared_columns = [name for name in RESULT_COLUMNS if name in RESULTS.columns]
    ledger = materialize(ledger.select("reference_date", "created_at", *shared_columns))
    daily_counts = ledger.groupBy("reference_date").agg(
        count("*").alias("result_count")
    )
    runs = materialize(
        assign_run_ids(daily_counts)
        .join(daily_line_totals(books.raw_lines), "reference_date", "left")
        .withColumn("total_transactions", zeroifnull("line_count"))
    )
    # Generate IDs directly from the materialized files so they are stable across task retries.
    ledger_with_ids = ledger.withColumn("id", monotonically_increasing_id() + 1)
    # There is one run per date, so the broadcast size is bounded by the number of dates.
    results = ledger_with_ids.join(broadcast(runs), "reference_date").withColumns(
        {"op": lit(INSERT), "changed_at": started_at}
    )
    with release.replacement(sources="") as export_dir:
        write_parquet(
            RESULTS.render(results), f"{export_dir}/reconciliation_results.parquet"
        )
        completed_runs = runs.withColumns(
            {
                "file_name": daily_file_name(col("reference_date")),
                "started_at": started_at,
                "completed_at": greatest(started_at, timestamp_literal(now())),
            }
        )
        run_log = RUNS.render(to_change_log(completed_runs))
        stored_run_log = RUNS.conform(
            write_parquet(run_log, f"{export_dir}/reconciliation_runs.parquet")
        )
    return stored_run_log.join(
        runs.select("reference_date", "result_count"), "reference_date"
    ).select(
        col("id").alias("run_id"),
        "op",
        "status",
        "reference_date",
        "file_name",
        "total_transactions",
        "result_count",
        "started_at",
        "completed_at",
    )
