"""Finance jobs: volumes, balances, statements and restatements."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from settlekit.books import Books
from settlekit.domain import COMPLETED
from settlekit.functions.measures import has_status
from settlekit.functions.times import date_literal
from settlekit.operators.calendars import shift_month
from settlekit.operators.matching import with_match_flag
from settlekit.operators.skew import find_hot_keys
from settlekit.reports import estimates, finance, merchants
from settlekit.sources.processors import (
    MAIN_PROCESSOR,
    PARTNER,
    normalize_feed,
    extract_partner_fees,
)
from settlekit.storage.scratch import output_folder
from settlekit.storage.tables import Table
from settlekit.warehouse import get_or_build_warehouse


def daily_volume(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the transacted, settled and reversed amounts per day and currency."""
    books = Books(spark, source_dir)
    volume = finance.daily_volume(books.transactions, books.volume_lines)
    return (
        Table(spark, f"{output_folder(spark, output_dir)}/daily_volume")
        .overwrite(volume)
        .read()
    )


def consolidated_volume(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the settled volume by month, industry and merchant, with subtotals per currency."""
    books = Books(spark, source_dir)
    table = Table(spark, f"{output_folder(spark, output_dir)}/consolidated_volume")
    return table.overwrite(
        finance.consolidated_volume(books.volume_lines, books.merchants)
    ).read()


def open_balance_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll forward the daily balance of transactions completed internally but not yet settled."""
    books = Books(spark, source_dir)
    return finance.open_balance_rollforward(books.transactions, books.valid_lines)


def volume_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down the monthly difference between internal and processor totals, to the cent."""
    books = Books(spark, source_dir)
    return finance.volume_bridge(books.ledger(), books.hot_settled_ids)


def merchant_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each merchant's settlements and reversals with a running net balance."""
    books = Books(spark, source_dir)
    hot_keys = find_hot_keys(books.line_keys, *merchants.ACCOUNT_KEY)
    return merchants.merchant_statement(books.volume_lines, hot_keys)


def merchant_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank merchants by volume to show how concentrated it is among the largest."""
    return merchants.merchant_concentration(Books(spark, source_dir).transactions)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return volume, failure and match metrics per payment method."""
    books = Books(spark, source_dir)
    transactions = books.transactions.select(
        "transaction_id",
        "amount",
        "currency",
        "status",
        "created_date",
        "payment_method",
        "batch",
    )
    flagged = with_match_flag(
        transactions, books.valid_lines, hot_ids=books.hot_settled_ids
    )
    return finance.payment_method_mix(flagged)


def month_close_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transactions added, removed or altered after their month-end close."""
    books = Books(spark, source_dir)
    return finance.month_close_restatements(
        books.transaction_log, books.hot_changed_ids
    )


def settlement_cohorts(
    spark: SparkSession, source_dir: str, horizon_days: int = 15
) -> DataFrame:
    """Report time to settlement for each daily cohort of completed transactions."""
    books = Books(spark, source_dir)
    return finance.settlement_cohorts(
        books.transactions, books.valid_lines, books.latest_date, horizon_days
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts per month, industry and currency."""
    books = Books(spark, source_dir)
    return estimates.amount_quantiles(books.transactions, books.merchants, (50, 90, 99))


def approx_active_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct merchants and transactions settled over the trailing 1, 7 and 30 days.

    Also writes the daily sketches, which `estimates.activity_between` can query for any range.
    """
    sketches = estimates.daily_activity_sketches(Books(spark, source_dir).settlements)
    table = Table(spark, f"{output_folder(spark, output_dir)}/daily_activity_sketches")
    return estimates.trailing_activity(table.overwrite(sketches).read(), (1, 7, 30))


def volume_growth_sources(
    spark: SparkSession,
    source_dir: str | None = None,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Attribute monthly volume changes to acquired, churned, growing and shrinking merchants.

    `first_month` and `last_month` accept any date in the month. Queries the warehouse in
    `output_dir`, reading only that range and the preceding month. `source_dir` is required only
    if the warehouse does not exist yet.
    """
    warehouse = get_or_build_warehouse(
        spark, source_dir, output_folder(spark, output_dir)
    )
    read_start = first_month and shift_month(first_month, -1)
    read_end = last_month and shift_month(last_month, 1) - timedelta(1)
    completed = (
        warehouse["fact_transaction"]
        .read_between(read_start, read_end)
        .filter(has_status(COMPLETED))
    )
    report_start = shift_month(first_month, 0) if first_month else date.min
    report_end = read_end or completed.agg(F.max("created_date")).scalar()
    growth = finance.volume_growth_sources(completed, warehouse["dim_merchant"].read())
    return growth.filter(
        col("month_start").between(date_literal(report_start), report_end)
    )


def partner_fee_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the partner processor's fees against its settled volume per merchant and month."""
    raw_feed = Books(spark, source_dir).raw(PARTNER.source_name)
    settlements, _ = normalize_feed(raw_feed, PARTNER)
    return finance.fee_summary(settlements, extract_partner_fees(raw_feed))


def processor_receipts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the amount due from each processor per day and currency, for bank reconciliation.

    The main processor's rows tie out to `daily_volume`, and the partner's to `partner_fee_summary`.
    """
    books = Books(spark, source_dir)
    raw_feed = books.raw(PARTNER.source_name)
    settlements, _ = normalize_feed(raw_feed, PARTNER)
    receipts = finance.processor_receipts(
        books.volume_lines.withColumn("processor", lit(MAIN_PROCESSOR)),
        settlements,
        extract_partner_fees(raw_feed).withColumn("processor", lit(PARTNER.processor)),
    )
    table = Table(spark, f"{output_folder(spark, output_dir)}/processor_receipts")
    return table.overwrite(receipts).read()
