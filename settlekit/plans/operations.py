"""Operational reporting jobs: health metrics, trends, worklists and exceptions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlekit.books import Books
from settlekit.domain import (
    MAX_AMOUNT,
    INSERT,
    MIN_AMOUNT,
    DEFAULT_MATCH_RULE,
    MatchRule,
)
from settlekit.operators.changes import is_op
from settlekit.operators.skew import find_hot_keys
from settlekit.quality.rules import find_duplicate_keys
from settlekit.reports import estimates, exceptions, merchants, operations
from settlekit.storage.scratch import output_folder
from settlekit.storage.tables import Table
from settlekit.warehouse import get_or_build_warehouse


def daily_health(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily result counts by category and the daily discrepancy rate."""
    health = operations.daily_health(Books(spark, source_dir).effective_results)
    return (
        Table(spark, f"{output_folder(spark, output_dir)}/daily_health")
        .overwrite(health)
        .read()
    )


def discrepancy_trend(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Compare the discrepancy rate in each trailing window with that of the preceding window."""
    return operations.discrepancy_trend(
        Books(spark, source_dir).effective_results, days
    )


def discrepancy_drivers(
    spark: SparkSession, source_dir: str, since: date = date(2025, 5, 1)
) -> DataFrame:
    """Break down a discrepancy rate change by merchant, industry, currency and payment method."""
    books = Books(spark, source_dir)
    return operations.discrepancy_drivers(books.ledger(), books.merchants, since)


def run_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize upstream runs by calendar date, flagging dates with unreconciled files."""
    books = Books(spark, source_dir)
    return operations.run_health(books.runs, books.raw_lines)


def unsettled_aging(
    spark: SparkSession,
    source_dir: str,
    as_of: date | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Report unsettled transactions by age on `as_of` (default: the latest date with settlements)."""
    books = Books(spark, source_dir)
    report_date = as_of or books.latest_date
    return operations.unsettled_aging(
        books.transactions, books.valid_lines, report_date, rule
    )


def overdue_transactions(
    spark: SparkSession,
    source_dir: str,
    as_of: date | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """List completed transactions past their expected settlement time, for follow-up."""
    books = Books(spark, source_dir)
    return operations.overdue_transactions(
        books.transactions,
        books.valid_lines,
        books.merchants,
        as_of or books.latest_date,
        rule,
    )


def mismatch_worklist(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` amount mismatches per date and currency."""
    books = Books(spark, source_dir)
    return operations.mismatch_worklist(books.ledger(), books.merchants, k)


def merchant_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize discrepancies, reversals and amount at risk per merchant and month."""
    books = Books(spark, source_dir)
    return merchants.merchant_scorecard(books.ledger(), books.merchants)


def merchant_discrepancy_streaks(
    spark: SparkSession, source_dir: str, least_days: int = 3
) -> DataFrame:
    """Find merchants with discrepancies on at least `least_days` consecutive days."""
    return merchants.discrepancy_streaks(
        Books(spark, source_dir).effective_results, least_days
    )


def approx_discrepancy_heavy_hitters(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate which merchants account for a large share of each discrepancy category."""
    return estimates.discrepancy_heavy_hitters(
        Books(spark, source_dir).effective_results, share
    )


def settlement_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact settlement lag percentiles per merchant."""
    books = Books(spark, source_dir)
    hot_keys = find_hot_keys(books.transaction_log, "merchant_id")
    return merchants.settlement_lag_percentiles(
        books.transactions, books.valid_lines, hot_merchants=hot_keys
    )


def replayed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find transactions with more than one insert in the change feed."""
    books = Books(spark, source_dir)
    duplicate_ids = find_duplicate_keys(
        books.transaction_log.filter(is_op(INSERT)), "transaction_id"
    )
    return exceptions.replayed_transactions(
        books.concerning(duplicate_ids).transaction_log
    )


def missing_merchant_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the processor-reported merchant for transactions with no merchant ID."""
    books = Books(spark, source_dir)
    books = books.concerning(books.transaction_log.filter(col("merchant_id").isNull()))
    return exceptions.missing_merchant_recovery(
        books.transactions, books.valid_lines, books.merchants
    )


def false_processor_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stored results that classify a transaction as unknown although it exists internally."""
    books = Books(spark, source_dir)
    return exceptions.false_processor_orphans(
        books.results, books.runs, books.transactions
    )


def orphan_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find processor reversals with no matching internal transaction."""
    books = Books(spark, source_dir).concerning_reversals()
    return exceptions.orphan_reversals(
        books.settlements, books.transaction_log, books.hot_settled_ids
    )


def late_settlements(
    spark: SparkSession, source_dir: str, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Return settlements that arrived after the match window, joined to their transactions."""
    return exceptions.late_settlements(
        Books(spark, source_dir).linked_settlements, rule
    )


def side_disagreements(
    spark: SparkSession, source_dir: str, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Find transaction-settlement pairs with conflicting merchant, currency, status or time order."""
    return exceptions.side_disagreements(
        Books(spark, source_dir).linked_settlements, rule
    )


def multiple_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find transactions settled more than once: resent lines, split payouts or double payments."""
    books = Books(spark, source_dir)
    books = books.concerning(find_duplicate_keys(books.line_keys, "transaction_id"))
    return exceptions.multiple_settlements(books.settlements, books.transactions)


def amounts_out_of_bounds(
    spark: SparkSession,
    source_dir: str,
    lowest: Decimal = MIN_AMOUNT,
    highest: Decimal = MAX_AMOUNT,
) -> DataFrame:
    """Find transactions with an amount outside the accepted range."""
    books = Books(spark, source_dir)
    books = books.concerning(
        books.transaction_log.filter(~col("amount").between(lowest, highest))
    )
    return exceptions.amounts_out_of_bounds(books.transactions, lowest, highest)


def possible_double_charges(
    spark: SparkSession, source_dir: str, gap_seconds: int = 120
) -> DataFrame:
    """Find bursts of identical completed charges, which suggest that a customer paid twice."""
    books = Books(spark, source_dir)
    hot_keys = find_hot_keys(books.transaction_log, *exceptions.CHARGE_KEY)
    return exceptions.charge_bursts(books.completed_transactions, gap_seconds, hot_keys)


def amount_outliers(
    spark: SparkSession, source_dir: str, least_size: int = 20, factor: int = 10
) -> DataFrame:
    """Find transactions whose amount is an outlier for their merchant."""
    books = Books(spark, source_dir)
    hot_keys = find_hot_keys(books.transaction_log, *merchants.ACCOUNT_KEY)
    transactions_with_merchant = books.transactions.filter(
        col("merchant_id").isNotNull()
    )
    return exceptions.amount_outliers(
        transactions_with_merchant, least_size, factor, hot_keys
    )


def discrepancy_backlog(
    spark: SparkSession,
    source_dir: str | None = None,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Report which discrepancies in a date range are now resolved and why the rest remain open.

    Queries the warehouse in `output_dir`; the sources are needed only if it has not been built yet.
    """
    warehouse = get_or_build_warehouse(
        spark, source_dir, output_folder(spark, output_dir)
    )
    results = warehouse["fact_result"].read_between(first_date, last_date)
    facts = (warehouse[name].read() for name in ("fact_transaction", "fact_settlement"))
    return operations.discrepancy_backlog(results, *facts, rule)
