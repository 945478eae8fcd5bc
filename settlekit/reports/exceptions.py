"""Exception reports: individual payments and settlements that need investigation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from settlekit.domain import (
    COMPLETED,
    DELETE,
    INSERT,
    REVERSED,
    SETTLED,
    SETTLEMENT_FIELDS,
    SETTLEMENT_ORDER,
    DEFAULT_MATCH_RULE,
    UNRECONCILED_PROCESSOR,
    MatchRule,
)
from settlekit.functions.labels import first_matching_label, is_true
from settlekit.functions.measures import has_category, has_status, ratio
from settlekit.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, clamp, total
from settlekit.functions.times import seconds_between, utc_date
from settlekit.operators.changes import deduplicate_changes, is_op, get_latest_changes
from settlekit.operators.frames import prefix_columns
from settlekit.operators.matching import amounts_match, categorize
from settlekit.operators.merchants import with_registered_flag
from settlekit.operators.runs import with_run_details
from settlekit.operators.skew import (
    GroupWindows,
    HotKeys,
    lookup,
    apply_per_group,
    with_group_aggregates,
)


def replayed_transactions(change_log: DataFrame) -> DataFrame:
    """Find transactions with multiple distinct inserts. `has_delete` flags re-inserts vs replays."""
    insert_event = when(is_op(INSERT), struct("changed_at", "id"))
    insert_amount = when(is_op(INSERT), col("amount"))
    summary = (
        deduplicate_changes(change_log, "transaction_id")
        .groupBy("transaction_id")
        .agg(
            count_if(is_op(INSERT)).alias("insert_count"),
            F.min(insert_event)["id"].alias("first_id"),
            F.min(insert_event)["changed_at"].alias("first_inserted_at"),
            F.max(insert_event)["id"].alias("last_id"),
            F.max(insert_event)["changed_at"].alias("last_inserted_at"),
            (F.min(insert_amount) < F.max(insert_amount)).alias("amounts_differ"),
            bool_or(is_op(DELETE)).alias("has_delete"),
        )
    )
    return summary.filter(col("insert_count") > 1)


def missing_merchant_recovery(
    transactions: DataFrame, lines: DataFrame, merchants: DataFrame
) -> DataFrame:
    """List transactions with a null merchant, adding the first merchant on their valid lines."""
    candidates = (
        lines.filter(col("merchant_id").isNotNull())
        .groupBy("transaction_id", "merchant_id")
        .agg(F.min(struct(*SETTLEMENT_ORDER)).alias("place"))
        .groupBy("transaction_id")
        .agg(
            min_by("merchant_id", "place").alias("merchant_id"),
            count("*").alias("named"),
        )
    )
    unassigned = transactions.filter(col("merchant_id").isNull()).drop("merchant_id")
    return with_registered_flag(
        unassigned.join(candidates, "transaction_id", "left"), merchants
    ).select(
        "transaction_id",
        "created_date",
        "amount",
        "currency",
        col("merchant_id").alias("recovered_merchant_id"),
        coalesce("named", lit(0)).alias("merchants_named"),
        "is_registered",
    )


def false_processor_orphans(
    results: DataFrame,
    runs: DataFrame,
    transactions: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Find stored UNRECONCILED_PROCESSOR results whose transaction does exist."""
    reported_orphans = with_run_details(
        results.filter(has_category(UNRECONCILED_PROCESSOR)), runs
    )
    internal = transactions.select(
        "transaction_id", *prefix_columns("internal", "amount"), "created_date"
    )
    finding = first_matching_label(
        UNKNOWN_RUN=col("run_status").isNull(),
        IN_WINDOW=rule.in_window("created_date", "reference_date"),
        otherwise="OUTSIDE_WINDOW",
    )
    return lookup(
        reported_orphans.drop("internal_amount"), internal, "transaction_id", "inner"
    ).select(
        "result_id",
        "run_id",
        "transaction_id",
        "processor_amount",
        "internal_amount",
        "created_date",
        "reference_date",
        finding.alias("finding"),
    )


def orphan_reversals(
    settlements: DataFrame, transaction_log: DataFrame, hot_ids: HotKeys | None = None
) -> DataFrame:
    """Find reversals whose transaction was deleted or never recorded."""
    reversals = with_group_aggregates(
        settlements,
        ["transaction_id"],
        hot_ids,
        has_settled_line=F.max(has_status(SETTLED)),
    ).filter(has_status(REVERSED))
    latest_ops = get_latest_changes(transaction_log, "transaction_id").select(
        "transaction_id", "op"
    )
    joined = lookup(reversals, latest_ops, "transaction_id", hot=hot_ids)
    return joined.filter(col("op").isNull() | is_op(DELETE)).select(
        *settlements.drop("status").columns,
        col("op").isNotNull().alias("was_deleted"),
        "has_settled_line",
    )


def late_settlements(
    joined: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Find settlements filed after their transaction's matching window closed.

    Each appears in the ledger as two unreconciled rows. `only_filed_late` is true when the
    payment itself settled within the window.
    """
    lag_days = datediff("reference_date", "created_date")
    settled_after_days = datediff(utc_date("settled_at"), "created_date")
    return joined.filter(lag_days > rule.window_days).select(
        "file_name",
        "line_no",
        "transaction_id",
        coalesce("internal_merchant_id", "processor_merchant_id").alias("merchant_id"),
        col("internal_currency").alias("currency"),
        "created_date",
        "reference_date",
        lag_days.alias("lag_days"),
        "internal_amount",
        "processor_amount",
        "processor_status",
        amounts_match(rule).alias("within_tolerance"),
        (settled_after_days <= rule.window_days).alias("only_filed_late"),
    )


def side_disagreements(
    joined: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Find transaction-settlement pairs that conflict on fields the matching rule ignores."""
    flags = {
        "merchant_differs": col("internal_merchant_id") != col("processor_merchant_id"),
        "currency_differs": col("internal_currency") != col("processor_currency"),
        "settled_not_completed": (col("processor_status") == SETTLED)
        & (col("internal_status") != COMPLETED),
        "settled_before_created": col("settled_at") < col("created_at"),
    }
    pairs = categorize(
        joined.filter(rule.in_window("created_date", "reference_date")), rule
    )
    return pairs.select(
        "file_name",
        "line_no",
        "transaction_id",
        "category",
        "internal_merchant_id",
        "processor_merchant_id",
        "internal_currency",
        "processor_currency",
        "internal_status",
        *[is_true(condition).alias(name) for name, condition in flags.items()],
    ).filter(greatest(*flags))


def multiple_settlements(
    settlements: DataFrame,
    transactions: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Classify ids settled more than once in a currency, e.g. as resent, split or overpaid."""
    payouts = (
        settlements.filter(has_status(SETTLED))
        .groupBy(*SETTLEMENT_FIELDS)
        .agg(
            count("*").alias("lines"),
            F.min("reference_date").alias("first_date"),
            F.max("reference_date").alias("last_date"),
        )
    )
    payout_totals = payouts.groupBy("transaction_id", "currency").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("payout_count"),
        total("amount").alias("paid_amount"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    owed_amounts = transactions.select(
        "transaction_id", "currency", *prefix_columns("internal", "amount")
    )
    finding = first_matching_label(
        RESENT=col("payout_count") == 1,
        NO_TRANSACTION=col("internal_amount").isNull(),
        SPLIT=rule.agree(col("paid_amount"), col("internal_amount")),
        OVERPAID=col("paid_amount") > col("internal_amount"),
        otherwise="UNDERPAID",
    )
    same_currency_amount = when(
        col("owed_currency") == col("currency"), col("internal_amount")
    )
    return (
        payout_totals.filter(col("line_count") > 1)
        .join(
            owed_amounts.withColumnRenamed("currency", "owed_currency"),
            "transaction_id",
            "left",
        )
        .select(
            "transaction_id",
            "currency",
            "line_count",
            "payout_count",
            "paid_amount",
            same_currency_amount.alias("internal_amount"),
            "first_date",
            "last_date",
        )
        .withColumn("finding", finding)
    )


def amounts_out_of_bounds(
    transactions: DataFrame, min_amount: Decimal, max_amount: Decimal
) -> DataFrame:
    """Find transactions outside the accepted amount range and add the clamped amount."""
    amount = col("amount")
    clamped = clamp(amount, min_amount, max_amount)
    return transactions.filter(~amount.between(min_amount, max_amount)).select(
        "transaction_id",
        "merchant_id",
        "currency",
        "amount",
        first_matching_label(LOW=amount < min_amount, otherwise="HIGH").alias("breach"),
        clamped.alias("bounded_amount"),
        (clamped - amount).try_cast(MONEY_TYPE).alias("adjustment"),
    )


CHARGE_KEY = ("merchant_id", "currency", "amount")


def charge_bursts(
    transactions: DataFrame, gap_seconds: int, hot_charges: HotKeys | None = None
) -> DataFrame:
    """Sessionize identical charges per merchant into bursts with gaps of at most `gap_seconds`."""
    order_by = ["created_at", "transaction_id"]

    def assign_burst_numbers(windows: GroupWindows, df: DataFrame) -> DataFrame:
        created_at = col("created_at")
        df = windows.running(
            df,
            order_by,
            previous={"before": created_at},
            following={"after": created_at},
        )
        continues_burst = is_true(seconds_between("before", created_at) <= gap_seconds)
        burst_rows = df.filter(
            continues_burst | (seconds_between(created_at, "after") <= gap_seconds)
        )
        return windows.running(
            burst_rows, order_by, totals={"burst_no": (~continues_burst).cast("int")}
        )

    charges = transactions.filter(col("merchant_id").isNotNull()).select(
        *CHARGE_KEY, *order_by
    )
    bursts = (
        apply_per_group(charges, CHARGE_KEY, assign_burst_numbers, hot_charges)
        .groupBy(*CHARGE_KEY, "burst_no")
        .agg(
            F.min(struct(*order_by)).alias("first"),
            F.max("created_at").alias("last_at"),
            count("*").alias("charge_count"),
        )
    )
    return bursts.select(
        col("first.transaction_id").alias("first_transaction_id"),
        *CHARGE_KEY,
        col("first.created_at").alias("first_at"),
        "last_at",
        "charge_count",
        (col("amount") * (col("charge_count") - 1))
        .cast(MONEY_TOTAL_TYPE)
        .alias("excess_amount"),
    )


def amount_outliers(
    transactions: DataFrame,
    min_group_size: int,
    threshold: int,
    hot_accounts: HotKeys | None = None,
) -> DataFrame:
    """Find amounts more than `threshold` median absolute deviations (MAD) from their group median.

    Groups are per merchant and currency. Both medians are exact and use the lower middle value
    for even counts. Groups smaller than `min_group_size` or with a MAD of zero are skipped.
    """
    keys = ("merchant_id", "currency")
    deviation = col("amount") - col("median_amount")

    def with_median(
        windows: GroupWindows, df: DataFrame, name: str, value: Column
    ) -> DataFrame:
        ranked = windows.running(
            df, [value, "transaction_id"], totals={"place": lit(1)}
        )
        is_median_row = col("place") == ceil(col("group_size") / 2)
        return windows.overall(
            ranked, **{name: F.max(when(is_median_row, value))}
        ).drop("place")

    def with_median_and_mad(windows: GroupWindows, df: DataFrame) -> DataFrame:
        df = windows.overall(df, group_size=count("*"))
        df = df.filter(col("group_size") >= min_group_size)
        df = with_median(windows, df, "median_amount", col("amount"))
        return with_median(windows, df, "median_deviation", F.abs(deviation))

    amounts = transactions.select("transaction_id", *keys, "amount")
    mad = col("median_deviation")
    with_stats = apply_per_group(amounts, keys, with_median_and_mad, hot_accounts)
    return with_stats.filter((mad > 0) & (F.abs(deviation) > threshold * mad)).select(
        *amounts.columns,
        "group_size",
        "median_amount",
        mad.cast(MONEY_TYPE),
        ratio(deviation, mad).alias("score"),
    )
