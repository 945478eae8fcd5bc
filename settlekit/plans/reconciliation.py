"""Reconciliation jobs: daily runs, backfills, multi-processor runs and second-pass matching."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, lit, when

from settlekit.books import Books
from settlekit.domain import (
    CATEGORIES,
    COMPLETED,
    FAILED,
    DEFAULT_MATCH_RULE,
    UNRECONCILED_INTERNAL,
    MatchRule,
)
from settlekit.functions.measures import (
    category_counts,
    has_category,
    has_status,
    sum_or_zero,
)
from settlekit.functions.times import timestamp_literal
from settlekit.operators import leftovers, matching
from settlekit.operators.calendars import date_range, collect_distinct_dates
from settlekit.operators.frames import union_all
from settlekit.operators.matching import RESULT_COLUMNS
from settlekit.operators.runs import assign_run_ids
from settlekit.operators.settlements import (
    clean_lines,
    daily_line_totals,
    count_lines_per_file,
    valid_lines,
)
from settlekit.operators.skew import find_hot_keys, lookup
from settlekit.plans.loads import read_feeds, write_quarantine, transactions_between
from settlekit.quality.controls import check_file_totals
from settlekit.reports import operations
from settlekit.session import run_concurrently
from settlekit.sources.processors import MAIN_PROCESSOR, PARTNER, ProcessorFeed
from settlekit.sources.settlement_files import require_headers
from settlekit.storage.run_log import RunLog, now
from settlekit.storage.scratch import materialize, output_folder
from settlekit.storage.tables import Table, TableSet

TRIAL_WINDOWS = (1, 3, 7, 15, None)
TRIAL_TOLERANCES = tuple(map(Decimal, ("0.00", "0.01", "0.05", "1.00")))

# Returns the current transactions created in a date range. May include rows outside the range.
TransactionReader = Callable[[date, date], DataFrame]


def _make_transaction_reader(
    books: Books, table: str | None, for_all_dates: bool = False
) -> TransactionReader:
    if for_all_dates and not table:
        return lambda start, end: books.transactions
    return partial(transactions_between, books, table)


def _empty_results(books: Books) -> DataFrame:
    """Return an empty results DataFrame, used when there are no settlement dates to process."""
    return books.ledger().select(*RESULT_COLUMNS).limit(0)


def _compute_daily_results(
    books: Books,
    dates: Sequence[date],
    rule: MatchRule,
    transactions: TransactionReader,
) -> DataFrame:
    """Match each date's settlements to the transactions in its window. `dates` must be ascending."""
    if not dates:
        return _empty_results(books)
    read_transactions = partial(transactions, rule.window_start(dates[0]), dates[-1])
    input_dfs = run_concurrently(
        books.spark, read_transactions, lambda: books.settlements
    )
    return matching.daily_results(*input_dfs, dates, rule, books.hot_settled_ids)


def _reconcile_dates(
    books: Books,
    dates: Sequence[date],
    out: str,
    rule: MatchRule,
    transactions: TransactionReader,
) -> DataFrame:
    """Reconcile consecutive dates, overwrite their result partitions and log a run for each."""
    if not dates:
        return _empty_results(books)
    spark = books.spark
    results_table = Table(spark, f"{out}/daily_results", "reference_date")
    quarantine_table = Table(spark, f"{out}/daily_quarantine", "reference_date")
    with RunLog(spark, f"{out}/daily_runs").run(dates) as run:
        filtered_books = books.filed(dates[0], dates[-1])
        results = _compute_daily_results(filtered_books, dates, rule, transactions)
        files = count_lines_per_file(filtered_books.raw_lines).withColumn(
            "run_id", lit(run.run_id)
        )
        totals, *_ = run_concurrently(
            spark,
            daily_line_totals(filtered_books.raw_lines).collect,
            lambda: Table(spark, f"{out}/daily_run_files").append(files),
            lambda: quarantine_table.replace_dates(filtered_books.faulty_lines, dates),
            lambda: results_table.replace_dates(
                results.withColumn("run_id", lit(run.run_id)), dates
            ),
        )
        run.sizes = dict.fromkeys(dates, (0, 0)) | {
            day: tuple(counts) for day, *counts in totals
        }
    return results_table.read(dates).select(*RESULT_COLUMNS)


def reconcile_day(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    reference_date: date | None = None,
    settlement_dir: str | None = None,
    transaction_table: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Reconcile one date's settlement files against the transactions in its matching window.

    `reference_date` defaults to the latest date with settlements. Results are tagged with the
    `run_id` and overwrite any existing results for that date. Invalid lines are quarantined, and
    the run is logged with its files and status. Use `gated_daily_runs` to also reject incomplete
    files.

    Transactions are read from the CDC extracts by default. Set `transaction_table` to the path of
    a table maintained by a load, merge or stream to read only the window's dates from it instead.
    """
    books = Books(spark, source_dir, settlement_dir)
    out = output_folder(spark, output_dir)
    day = reference_date or books.latest_date
    transaction_reader = _make_transaction_reader(books, transaction_table)
    return _reconcile_dates(books, [day] if day else [], out, rule, transaction_reader)


def reconcile_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    settlement_dir: str | None = None,
    transaction_table: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Backfill the daily reconciliation for a date range (all dates by default) in a single pass.

    Writes the same output as `reconcile_day` for each date and returns a summary of the results.
    """
    books = Books(spark, source_dir, settlement_dir)
    start = first_date or books.earliest_date
    end = last_date or books.latest_date
    dates = date_range(start, end) if start and end else []
    transaction_reader = _make_transaction_reader(
        books, transaction_table, not (first_date or last_date)
    )
    results = _reconcile_dates(
        books, dates, output_folder(spark, output_dir), rule, transaction_reader
    )
    return matching.summarize_results(results)


def reconcile_day_open_items(
    spark: SparkSession,
    source_dir: str,
    reference_date: date | None = None,
    transaction_table: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Return one day's results, excluding unreconciled transactions settled in an earlier file."""
    books = Books(spark, source_dir)
    day = reference_date or books.latest_date
    if day is None:
        return _empty_results(books)
    transaction_reader = _make_transaction_reader(books, transaction_table)
    results = materialize(
        _compute_daily_results(books.filed(day, day), [day], rule, transaction_reader)
    )
    unreconciled = results.filter(has_category(UNRECONCILED_INTERNAL))
    prior_books = books.filed(last=day - timedelta(1)).of_ids(unreconciled)
    return matching.exclude_previously_settled(results, prior_books.valid_lines)


def _build_gated_runs(files: DataFrame, runs_table: Table) -> DataFrame:
    """Build one run per date from the file check results, continuing the IDs in `runs_table`."""
    is_accepted = ~col("is_stopped")
    daily_stats = files.groupBy("reference_date").agg(
        when(bool_or(is_accepted), COMPLETED).otherwise(FAILED).alias("status"),
        count_if(is_accepted).alias("accepted_files"),
        count_if(~is_accepted).alias("stopped_files"),
        sum_or_zero(when(is_accepted, col("line_count"))).alias("accepted_lines"),
    )
    run_id_offset = runs_table.read().count() if runs_table.exists() else 0
    run_id = (col("run_id") + run_id_offset).alias("run_id")
    return assign_run_ids(daily_stats).select(
        "reference_date", run_id, *daily_stats.columns[1:]
    )


def gated_daily_runs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    settlement_dir: str | None = None,
    transaction_table: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Validate each file's control total, then reconcile a date range (all dates by default).

    A file that doesn't match its declared total goes to `held_lines` and is treated as undelivered.
    A date with no accepted files gets a FAILED run and keeps its last successful results. The
    `runs`, `run_files`, `results`, `held_lines` and `quarantine` tables are committed together
    under `gated`. Returns the new runs with their result counts per category and the number of
    unreconciled transactions that a held file would settle.
    """
    started_at = now()
    books = Books(spark, source_dir, settlement_dir).filed(first_date, last_date)
    tables = TableSet(spark, f"{output_folder(spark, output_dir)}/gated")
    results_table, held_table, quarantine_table = (
        tables.table(name, "reference_date")
        for name in ("results", "held_lines", "quarantine")
    )
    require_headers(books.raw_lines)
    files = materialize(check_file_totals(books.raw_lines, books.effective_runs))
    runs = materialize(_build_gated_runs(files, tables.table("runs")))
    dates = collect_distinct_dates(runs, "reference_date")
    completed_dates = sorted(
        collect_distinct_dates(runs.filter(has_status(COMPLETED)), "reference_date")
    )

    rejected_files = files.filter("is_stopped").withColumn("reason", lit("wrong_total"))
    held_lines = lookup(books.raw_lines, rejected_files, "file_name", "inner")
    exclude_rejected = partial(
        lookup, table=rejected_files, key="file_name", how="anti"
    )
    accepted_books = books.restricted({"settlement_rows": exclude_rejected})
    transaction_reader = _make_transaction_reader(
        books, transaction_table, not (first_date or last_date)
    )
    results = _compute_daily_results(
        accepted_books, completed_dates, rule, transaction_reader
    )
    # Safe to broadcast: there is only one run per date.
    run_ids = broadcast(runs.select("reference_date", "run_id"))
    run_concurrently(
        spark,
        lambda: results_table.replace_dates(
            results.join(run_ids, "reference_date"), completed_dates
        ),
        lambda: held_table.replace_dates(held_lines, dates),
        lambda: quarantine_table.replace_dates(
            accepted_books.faulty_lines, completed_dates
        ),
        lambda: tables.table("run_files").append(files.join(run_ids, "reference_date")),
    )
    timestamps = {
        "started_at": timestamp_literal(started_at),
        "completed_at": timestamp_literal(now()),
    }
    tables.table("runs").append(runs.withColumns(timestamps))
    tables.commit()

    join_keys = ["reference_date", "transaction_id"]
    held_keys = (
        valid_lines(clean_lines(held_table.read(completed_dates)))
        .select(*join_keys)
        .distinct()
    )
    stored_results = results_table.read(completed_dates)
    held_results = stored_results.filter(has_category(UNRECONCILED_INTERNAL)).join(
        held_keys, join_keys, "semi"
    )
    held_counts = held_results.groupBy("run_id").agg(
        count("*").alias("held_transactions")
    )
    return (
        runs.join(
            stored_results.groupBy("run_id").agg(*category_counts()), "run_id", "left"
        )
        .join(held_counts, "run_id", "left")
        .select(*runs.columns, *map(str.lower, CATEGORIES), "held_transactions")
        .fillna(0)
    )


def reconcile_all_processors(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[ProcessorFeed] = (PARTNER,),
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Write a combined ledger for all processors, flagging payments settled by more than one."""
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    feed_settlements, rejected_records = read_feeds(books, feeds)
    id_dfs = [df.select("transaction_id") for df in (books.line_keys, feed_settlements)]
    hot_ids = find_hot_keys(union_all(id_dfs), "transaction_id")
    books.parse_lines_once(materialize)
    main_settlements = books.settlements.withColumn("processor", lit(MAIN_PROCESSOR))
    settlements = union_all(
        [
            main_settlements,
            feed_settlements.withColumnRenamed("source_position", "entry_id"),
        ]
    )
    ledger = matching.build_multi_processor_ledger(
        books.transactions, settlements, rule, hot_ids
    )
    table = Table(spark, f"{out}/all_processor_ledger", "reference_date")
    run_concurrently(
        spark,
        lambda: table.overwrite(ledger),
        lambda: write_quarantine(books.faulty_lines, out),
        lambda: Table(spark, f"{out}/feed_quarantine").overwrite(rejected_records),
    )
    return table.read()


def rule_sensitivity(
    spark: SparkSession,
    source_dir: str,
    windows: Sequence[int | None] = TRIAL_WINDOWS,
    tolerances: Sequence[Decimal] = TRIAL_TOLERANCES,
) -> DataFrame:
    """Compare ledger outcomes across different matching windows and amount tolerances."""
    books = Books(spark, source_dir)
    joined = matching.join_settlements(
        books.transactions, books.settlements, "full", hot_ids=books.hot_settled_ids
    )
    return operations.rule_sensitivity(joined, windows, tolerances)


def leftover_match_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find candidate unsettled transactions for unmatched settlements that may have a wrong ID."""
    books = Books(spark, source_dir)
    return leftovers.find_candidate_pairs(
        leftovers.get_unmatched_records(books.transactions, books.valid_lines)
    )


def match_leftovers_one_to_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair unmatched settlements with unsettled transactions one-to-one, best matches first."""
    books = Books(spark, source_dir)
    return leftovers.match_one_to_one(
        leftovers.get_unmatched_records(books.transactions, books.valid_lines)
    )
