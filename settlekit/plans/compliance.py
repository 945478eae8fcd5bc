"""Compliance jobs: version histories, the audit trail and audits of stored results."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from settlekit.books import Books
from settlekit.domain import DEFAULT_MATCH_RULE, MatchRule
from settlekit.functions.times import date_literal, utc_date
from settlekit.operators.changes import get_state_as_of, build_version_history
from settlekit.operators.frames import union_all
from settlekit.operators.merchants import (
    MERCHANT_DETAIL_COLUMNS,
    with_merchant_details,
    join_merchant_as_of_creation,
)
from settlekit.operators.skew import find_hot_keys
from settlekit.reports import amendments, compliance, merchants
from settlekit.storage.scratch import output_folder
from settlekit.storage.tables import Table
from settlekit.warehouse import get_or_build_warehouse

PAYMENT_DETAILS = ("merchant_id", "amount", "currency", "status")
VALIDITY = ("valid_from", "valid_to", "is_current")


def transaction_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each transaction with its validity period (SCD Type 2)."""
    books = Books(spark, source_dir)
    history = build_version_history(
        books.changes_by_id, "transaction_id", hot=books.hot_changed_ids
    ).select(
        "transaction_id",
        "version_no",
        "id",
        "op",
        *PAYMENT_DETAILS,
        "payment_method",
        *VALIDITY,
        "ended_by_delete",
    )
    table = Table(spark, f"{output_folder(spark, output_dir)}/transaction_history")
    return table.overwrite(history).read()


def merchant_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 merchant dimension, versioned on changes to registration details."""
    history = build_version_history(
        Books(spark, source_dir).merchant_log, "merchant_id", MERCHANT_DETAIL_COLUMNS
    )
    table = Table(spark, f"{output_folder(spark, output_dir)}/merchant_history")
    table.overwrite(
        history.select("merchant_id", "version_no", *MERCHANT_DETAIL_COLUMNS, *VALIDITY)
    )
    return table.read()


def transactions_as_of(
    spark: SparkSession,
    source_dir: str,
    moment: datetime = datetime(2025, 4, 30, 23, 59, 59, tzinfo=timezone.utc),
) -> DataFrame:
    """Return a point-in-time snapshot of the internal transactions as of `moment`."""
    output_columns = [
        "transaction_id",
        "id",
        *PAYMENT_DETAILS,
        "created_at",
        "changed_at",
    ]
    change_log = Books(spark, source_dir).transaction_log.select(
        *output_columns, "op", "batch"
    )
    return get_state_as_of(change_log, "transaction_id", moment).select(
        *output_columns, "changed_since"
    )


def merchant_at_transaction_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each transaction to its merchant's legal identity as of the transaction's creation."""
    books = Books(spark, source_dir)
    merchant_id_dfs = [
        log.select("merchant_id") for log in (books.transaction_log, books.merchant_log)
    ]
    hot_keys = find_hot_keys(union_all(merchant_id_dfs), "merchant_id")
    return join_merchant_as_of_creation(
        books.transactions, books.merchant_log, hot_keys
    )


def transactions_with_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each transaction with its merchant's current names, tax document and industry."""
    books = Books(spark, source_dir)
    payments = books.transactions.select(
        "transaction_id", *PAYMENT_DETAILS, "created_at"
    )
    return with_merchant_details(payments, books.merchants, *MERCHANT_DETAIL_COLUMNS)


def merchant_ownership_groups(
    spark: SparkSession, source_dir: str, currency: str = "BRL"
) -> DataFrame:
    """Group merchants linked by current or past owners and report each group's exposure."""
    books = Books(spark, source_dir)
    return merchants.ownership_groups(books.merchant_log, books.transactions, currency)


def audit_trail(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each transaction's events in order, with the source change, file and run."""
    books = Books(spark, source_dir)
    sources = (books.transaction_log, books.line_keys, books.result_log)
    transaction_ids = union_all(df.select("transaction_id") for df in sources)
    hot_keys = find_hot_keys(transaction_ids, "transaction_id")
    events = compliance.audit_trail(
        books.transaction_log, books.settlements, books.result_log, books.runs, hot_keys
    )
    return (
        Table(spark, f"{output_folder(spark, output_dir)}/audit_trail")
        .overwrite(events)
        .read()
    )


def audit_stored_results(
    spark: SparkSession, source_dir: str, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Reconcile independently and report mismatches with the upstream service's stored results."""
    books = Books(spark, source_dir)
    return compliance.audit_stored_results(
        books.effective_results, books.transactions, books.settlements, rule
    )


def audit_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Return a reproducible sample of results for manual audit, weighted towards discrepancies."""
    return compliance.audit_sample(Books(spark, source_dir).effective_results, seed)


def reversal_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link each chargeback or refund to the settlement it reverses."""
    books = Books(spark, source_dir)
    hot_keys = find_hot_keys(books.line_keys, "transaction_id", "currency")
    return compliance.reversal_links(
        books.concerning_reversals().settlements, hot=hot_keys
    )


def rerun_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the differences between reconciliation runs of the same file."""
    books = Books(spark, source_dir)
    return compliance.rerun_differences(books.results, books.runs)


def changes_after_reconciliation(
    spark: SparkSession,
    source_dir: str | None = None,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return the transactions that were updated, deleted or restored after being reconciled.

    Queries the warehouse in `output_dir` without reading changes made after `last_date`.
    `source_dir` is required only if the warehouse does not exist yet.
    """
    warehouse = get_or_build_warehouse(
        spark, source_dir, output_folder(spark, output_dir)
    )
    return amendments.changes_after_reconciliation(
        warehouse["compliance_history"].read_between(None, last_date),
        utc_date("changed_at") >= date_literal(first_date or date.min),
        warehouse["fact_result"].read(),
        warehouse["dim_run"].read(),
    )


def result_overrides(
    spark: SparkSession, source_dir: str, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Return recategorized or withdrawn results, flagging whether their amounts match."""
    books = Books(spark, source_dir)
    return amendments.result_overrides(books.result_log, books.runs, rule)
