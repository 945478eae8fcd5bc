"""Merchant-level reports. Payments may be heavily skewed toward a single merchant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    length,
    lit,
    when,
    zeroifnull,
)

from settlekit.domain import (
    CATEGORIES,
    COMPLETED,
    DELETE,
    EXPECTED_SETTLEMENT_HOURS,
    REVERSED,
    SETTLED,
    SETTLEMENT_ORDER,
)
from settlekit.functions.identifiers import extract_digits
from settlekit.functions.measures import (
    category_counts,
    discrepancy_rate,
    has_status,
    is_discrepancy,
    ratio,
    sum_columns,
)
from settlekit.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, total
from settlekit.functions.times import HOUR, month_start, seconds_between
from settlekit.operators.changes import is_op, get_latest_changes
from settlekit.operators.components import connected_components, link_to_group_min
from settlekit.operators.merchants import with_merchant_details
from settlekit.operators.skew import (
    GroupWindows,
    HotKeys,
    apply_per_group,
    with_group_aggregates,
    with_running_values,
)
from settlekit.storage.scratch import materialize

# Identifies a merchant's account in one currency.
ACCOUNT_KEY = ("merchant_id", "currency")

# A company's tax document has 14 digits; the first eight identify its owner.
TAX_DOCUMENT_DIGITS = 14
OWNER_DIGITS = 8


def merchant_scorecard(ledger: DataFrame, merchants: DataFrame) -> DataFrame:
    """Report monthly discrepancies, reversals and exposure per merchant, with its industry rate."""
    exposure = coalesce("difference", "internal_amount", "processor_amount")
    scorecards = ledger.groupBy(
        "merchant_id", month_start("reference_date").alias("month_start"), "currency"
    ).agg(
        F.count("*").alias("row_count"),
        *category_counts(),
        count_if(col("processor_status") == REVERSED).alias("reversals"),
        discrepancy_rate(),
        total(exposure, is_discrepancy()).alias("amount_at_stake"),
    )
    with_industry_totals = with_group_aggregates(
        materialize(
            with_merchant_details(scorecards, merchants, "trade_name", "primary_cnae")
        ),
        ["primary_cnae", "month_start", "currency"],
        industry_discrepancies=F.sum(col("row_count") - col("matched")),
        industry_rows=F.sum("row_count"),
    )
    return with_industry_totals.select(
        "merchant_id",
        "month_start",
        "currency",
        "trade_name",
        "primary_cnae",
        "row_count",
        *[name.lower() for name in CATEGORIES],
        "reversals",
        "discrepancy_rate",
        "amount_at_stake",
        ratio("industry_discrepancies", "industry_rows").alias("industry_rate"),
    )


def discrepancy_streaks(results: DataFrame, min_days: int) -> DataFrame:
    """Find each merchant's streaks of at least `min_days` consecutive days with a discrepancy."""
    daily = materialize(
        results.groupBy("merchant_id", "reference_date").agg(
            count_if(is_discrepancy()).alias("discrepancies"),
            F.count("*").alias("result_count"),
        )
    )
    # A merchant has at most one row per date here, which bounds the window partition size.
    # Gaps and islands: date minus row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("merchant_id").orderBy("reference_date")
    )
    streaks = (
        daily.filter(col("merchant_id").isNotNull() & (col("discrepancies") > 0))
        .withColumn("streak", date_sub("reference_date", row_number))
        .groupBy("merchant_id", "streak")
        .agg(
            F.min("reference_date").alias("first_date"),
            F.max("reference_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            *sum_columns("discrepancies", "result_count"),
        )
    )
    latest_date = daily.agg(F.max("reference_date")).scalar()
    return (
        streaks.filter(col("day_count") >= min_days)
        .withColumn("is_ongoing", col("last_date") == latest_date)
        .drop("streak")
    )


def merchant_statement(
    volume_lines: DataFrame, hot_accounts: HotKeys | None = None
) -> DataFrame:
    """List each merchant's settlements and reversals in order, with the running net balance."""
    entries = volume_lines.filter(col("merchant_id").isNotNull()).select(
        *ACCOUNT_KEY,
        *SETTLEMENT_ORDER,
        "transaction_id",
        "status",
        "amount",
        (col("gross") - col("reversed")).cast(MONEY_TYPE).alias("movement"),
    )
    totals = {"entry_no": lit(1), "balance": col("movement")}
    return with_running_values(
        entries, ACCOUNT_KEY, SETTLEMENT_ORDER, hot_accounts, totals=totals
    ).select(
        *ACCOUNT_KEY,
        "entry_no",
        "transaction_id",
        "settled_at",
        "status",
        "amount",
        "movement",
        col("balance").cast(MONEY_TOTAL_TYPE),
    )


def merchant_concentration(transactions: DataFrame) -> DataFrame:
    """Rank all merchants by completed volume within each currency, with their cumulative share."""
    account_totals = (
        transactions.filter(has_status(COMPLETED) & col("merchant_id").isNotNull())
        .groupBy("currency", "merchant_id")
        .agg(F.count("*").alias("transaction_count"), total("amount").alias("amount"))
    )

    def rank_by_volume(windows: GroupWindows, df: DataFrame) -> DataFrame:
        totals = {"rank_no": lit(1), "cumulative": col("amount")}
        ranked = windows.running(df, [desc("amount"), "merchant_id"], totals)
        return windows.overall(ranked, whole=F.sum("amount"))

    return apply_per_group(
        materialize(account_totals), ["currency"], rank_by_volume
    ).select(
        *account_totals.columns,
        "rank_no",
        ratio("amount", "whole").alias("share"),
        ratio("cumulative", "whole").alias("cumulative_share"),
    )


def settlement_lag_percentiles(
    transactions: DataFrame,
    lines: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    hot_merchants: HotKeys | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the time to first settlement per merchant."""
    first_settlements = (
        lines.filter(has_status(SETTLED))
        .groupBy("transaction_id")
        .agg(F.min("settled_at").alias("settled_at"))
    )
    lag, count = col("lag"), col("count")
    lag_counts = (
        transactions.join(first_settlements, "transaction_id")
        .groupBy(
            "merchant_id", seconds_between("created_at", "settled_at").alias("lag")
        )
        .count()
    )
    on_time_count = when(lag <= EXPECTED_SETTLEMENT_HOURS * HOUR, count).otherwise(0)

    def build_percentile_expr(percent: int) -> Column:
        reaches_percentile = col("reached") * 100 >= col("size") * percent
        return F.min(when(reaches_percentile, lag)).alias(f"p{percent}_seconds")

    def compute_lag_stats(windows: GroupWindows, df: DataFrame) -> DataFrame:
        df = windows.running(df, [lag], totals={"reached": count})
        df = windows.overall(df, size=F.sum(count))
        return df.groupBy("merchant_id").agg(
            F.sum(count).alias("settled_count"),
            *map(build_percentile_expr, percentiles),
            F.max(lag).alias("max_seconds"),
            ratio(F.sum(on_time_count), F.sum(count)).alias(
                f"share_within_{EXPECTED_SETTLEMENT_HOURS}h"
            ),
        )

    return apply_per_group(
        lag_counts, ["merchant_id"], compute_lag_stats, hot_merchants
    )


def ownership_groups(
    merchant_log: DataFrame, transactions: DataFrame, currency: str
) -> DataFrame:
    """Group merchants transitively by current or past owner, with each group's completed volume."""
    digits = extract_digits("tax_document")
    merchant_owners = merchant_log.filter(length(digits) == TAX_DOCUMENT_DIGITS).select(
        "merchant_id", digits.substr(1, OWNER_DIGITS).alias("owner")
    )
    components = connected_components(
        link_to_group_min(merchant_owners, "merchant_id", "owner")
    )
    volumes = (
        transactions.filter(has_status(COMPLETED) & (col("currency") == currency))
        .groupBy("merchant_id")
        .agg(total("amount").alias("amount"))
    )
    members = (
        get_latest_changes(merchant_log, "merchant_id")
        .join(
            components.withColumnRenamed("node", "merchant_id"), "merchant_id", "left"
        )
        .join(volumes, "merchant_id", "left")
        .select(
            "merchant_id",
            coalesce("root", "merchant_id").alias("group_id"),
            (~is_op(DELETE)).alias("is_current"),
            zeroifnull("amount").alias("amount"),
        )
    )
    with_group_totals = with_group_aggregates(
        materialize(members),
        ["group_id"],
        group_size=F.count("*"),
        volume=F.sum("amount"),
    )
    return with_group_totals.select(
        "merchant_id",
        "group_id",
        "group_size",
        "is_current",
        col("volume").cast(MONEY_TOTAL_TYPE).alias(f"group_{currency.lower()}_amount"),
    )
