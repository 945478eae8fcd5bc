"""Incremental streaming jobs over a landing directory. Each run processes only new files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from settlekit.books import Books
from settlekit.domain import DEFAULT_MATCH_RULE, MatchRule
from settlekit.operators.matching import summarize_results
from settlekit.plans.loads import TRANSACTION_STATE, transactions_between
from settlekit.storage.scratch import materialize
from settlekit.streaming import mirrors, reconciliation, volume
from settlekit.streaming.arrivals import LandingStreams


def follow_settlement_files(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    output_dir: str,
    csv: bool = False,
    files_per_batch: int | None = None,
    transaction_table: str | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Reconcile new settlement lines (raw CSV files if `csv` is set) and summarize all results.

    Transactions are read from `transaction_table` if provided, as in `reconcile_day`.
    """
    streams = LandingStreams(spark, landing_dir, files_per_batch)
    results_table = reconciliation.reconcile_new_files(
        streams.csv_text() if csv else streams.raw_lines(),
        partial(transactions_between, Books(spark, source_dir), transaction_table),
        output_dir,
        rule,
        csv_dir=landing_dir if csv else None,
    )
    return summarize_results(results_table.read()).drop("difference")


def follow_transaction_changes(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply new transaction CDC events and return the current state of each transaction."""
    changes = LandingStreams(spark, landing_dir, files_per_batch).transaction_changes()
    transactions = mirrors.apply_transaction_changes(changes, output_dir).read()
    return transactions.select(
        "transaction_id",
        *TRANSACTION_STATE,
        "payment_method",
        "created_at",
        "changed_at"
    )


def follow_settled_volume(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate new settlement lines into the hourly totals and return the updated totals."""
    lines = LandingStreams(spark, landing_dir, files_per_batch).raw_lines()
    return volume.track_settled_volume(lines, output_dir, state_partitions).read()


def follow_settlement_status(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Update the settlement status of payments that appear in new files and return all statuses."""
    streams = LandingStreams(spark, landing_dir, files_per_batch)
    status_table = reconciliation.track_settlement_status(
        streams.transaction_changes(), streams.raw_lines(), output_dir, rule
    )
    return status_table.read().drop("payment_date")


def follow_daily_health(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply new result CDC events and return the health metrics and alert for each date."""
    changes = LandingStreams(spark, landing_dir, files_per_batch).result_changes()
    runs = materialize(Books(spark, source_dir).effective_runs)
    return mirrors.track_daily_health(changes, runs, output_dir).read()
