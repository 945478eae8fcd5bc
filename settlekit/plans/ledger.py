"""Build the ledger table and update it incrementally for new dates, corrections and late files."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from settlekit.books import Books
from settlekit.domain import DEFAULT_MATCH_RULE, MatchRule
from settlekit.functions.times import may_fall_between, parse_logged_instant, utc_date
from settlekit.operators import revisions
from settlekit.operators.calendars import collect_distinct_dates, is_in_dates
from settlekit.operators.frames import union_all
from settlekit.operators.matching import RESULT_COLUMNS
from settlekit.operators.revisions import (
    LEDGER_ROW_KEY,
    mark_not_restated,
    revise_ledger,
)
from settlekit.operators.settlements import valid_lines
from settlekit.plans.loads import (
    read_delivered_lines,
    quarantine_delivery,
    write_quarantine,
)
from settlekit.progress import Progress, change_date_column
from settlekit.session import run_concurrently
from settlekit.storage.scratch import interim_storage, materialize, output_folder
from settlekit.storage.tables import Table


def _ledger_table(spark: SparkSession, out: str) -> Table:
    return Table(spark, f"{out}/ledger", "reference_date")


def _build_ledger_rows(
    books: Books, rule: MatchRule, transactions: DataFrame | None = None
) -> DataFrame:
    transactions = books.transactions if transactions is None else transactions
    settlements = mark_not_restated(books.settlements)
    return revisions.build_ledger_rows(
        transactions, settlements, rule, books.hot_settled_ids
    )


def _materialize_distinct_ids(*dfs: DataFrame) -> DataFrame:
    return materialize(union_all(df.select("transaction_id") for df in dfs).distinct())


def _latest_columns(*extra_columns: str) -> list[str]:
    return [
        f"latest.{name}"
        for name in ("reference_date", "merchant_id", "currency", *extra_columns)
    ]


def reconcile_ledger(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settlement_dir: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Write the full-history ledger, with one row per settlement and per unpaired transaction."""
    books = Books(spark, source_dir, settlement_dir)
    out = output_folder(spark, output_dir)
    table = _ledger_table(spark, out)
    with interim_storage(spark) as store:
        books.open("settlement_rows", *books.extracts)
        progress, *_ = run_concurrently(
            spark,
            lambda: Progress.of(books, books.extracts),
            lambda: books.parse_lines_once(store),
            lambda: books.hot_settled_ids,
        )
        ledger = _build_ledger_rows(books, rule)
        run_concurrently(
            spark,
            lambda: table.overwrite(ledger, notes=progress.as_notes()),
            lambda: write_quarantine(books.faulty_lines, out),
        )
    return table.read().select(*RESULT_COLUMNS)


def refresh_ledger_incremental(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    new_date: date | None = None,
    settlement_dir: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Refresh the ledger through `new_date` (default: the latest date) and return the changed rows.

    The ledger tracks processed files and changes, so a refresh also picks up missed dates, late
    files and corrections of any age. Only the affected transaction IDs are reconciled again.
    If the ledger does not exist, it is first initialized from the earlier dates.
    """
    books = Books(spark, source_dir, settlement_dir)
    table = _ledger_table(spark, output_folder(spark, output_dir))
    target_date = new_date or books.latest_date or date.today()
    if not table.exists():
        prior_books = books.filed(last=target_date - timedelta(1))
        prior_transactions = books.transactions.filter(
            col("created_date") < target_date
        )
        metadata = Progress.of(prior_books, books.extracts).as_notes() | {
            "created_before": str(target_date)
        }
        table.overwrite(
            _build_ledger_rows(prior_books, rule, prior_transactions), notes=metadata
        )

    stored_progress = Progress.from_notes(table.notes())
    source_progress = Progress.of(books.filed(last=target_date), books.extracts)
    dates = stored_progress.dates_revised_by(source_progress)
    source_settlements = materialize(
        mark_not_restated(books.filed_on(dates).settlements)
    )
    affected_dfs = [
        source_settlements,
        revisions.extract_settlements(table.read(dates)),
    ]
    affected_dfs.append(
        stored_progress.unread_changes(books, source_progress).transaction_log
    )
    if cutoff := table.notes().get("created_before"):
        may_be_excluded = may_fall_between("created_at", date.fromisoformat(cutoff))
        affected_dfs.append(books.with_changes(may_be_excluded).transaction_log)

    def reload_revised_dates(settlements: DataFrame) -> DataFrame:
        is_revised = is_in_dates("reference_date", dates)
        restated = revisions.restate_settlements(
            source_settlements, settlements.filter(is_revised & col("is_restated"))
        )
        return settlements.filter(~is_revised).unionByName(restated)

    ids = _materialize_distinct_ids(*affected_dfs)
    metadata = stored_progress.then(source_progress).as_notes()
    changes = books.of_ids(ids).transaction_log
    old, new = revise_ledger(
        table, ids, changes, dates, reload_revised_dates, rule, metadata
    )
    output_columns = _latest_columns("category", "internal_amount", "processor_amount")
    return revisions.diff_ledgers(old, new).select(
        "change_kind", *LEDGER_ROW_KEY, *output_columns
    )


def refresh_ledger_for_corrections(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Apply corrections, deletes and re-inserts made after a transaction's match window closed.

    If the ledger does not exist, it is first initialized without those changes. Returns each
    added, removed or updated row with its old and new values.
    """
    books = Books(spark, source_dir)
    table = _ledger_table(spark, output_folder(spark, output_dir))
    created_date = utc_date(parse_logged_instant(col("created_at")))
    is_late = datediff(change_date_column(), created_date) > rule.window_days
    if not table.exists():
        table.overwrite(_build_ledger_rows(books.with_changes(~is_late), rule))

    ids = _materialize_distinct_ids(books.with_changes(is_late).transaction_log)
    changes = books.of_ids(ids).transaction_log
    old, new = revise_ledger(
        table, ids, changes, set(), lambda df: df, rule, table.notes()
    )
    comparison_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in ("category", "internal_amount", "internal_status")
        for side in ("old", "new")
    ]
    differences = revisions.diff_ledgers(old, new)
    return differences.select(
        "change_kind",
        *LEDGER_ROW_KEY,
        *_latest_columns("processor_amount"),
        *comparison_columns,
    )


def reconcile_late_deliveries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Merge late, resent and corrected CSV files into the ledger and summarize the restatement.

    A delivered line replaces settlements with the same date and processor reference; invalid lines
    are quarantined. If the ledger does not exist, it is first initialized from the loaded lines.
    Returns row counts and amounts before and after the merge, by date, currency and category.
    """
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    table = _ledger_table(spark, out)
    lines = read_delivered_lines(books, inbox_dir)
    if not table.exists():
        reconcile_ledger(spark, source_dir, out, rule=rule)
    quarantine_delivery(lines, out)

    before = table.read()
    delivered = valid_lines(lines)
    dates = collect_distinct_dates(delivered, "reference_date")
    ids = _materialize_distinct_ids(
        delivered, revisions.filter_by_delivery(table.read(dates), delivered, "semi")
    )

    def apply_delivery(settlements: DataFrame) -> DataFrame:
        return revisions.restate_settlements(settlements, delivered)

    changes = books.of_ids(ids).transaction_log
    revise_ledger(table, ids, changes, dates, apply_delivery, rule, table.notes())
    return revisions.summarize_restatement(before, table.read())
