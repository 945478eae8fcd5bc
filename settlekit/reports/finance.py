"""Finance reports: volumes, balances and bridges. Amounts are never summed across currencies."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    greatest,
    grouping,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from settlekit.domain import (
    COMPLETED,
    DELETE,
    FAILED,
    MATCHED,
    MISMATCHED,
    REVERSED,
    SETTLED,
    SETTLEMENT_ORDER,
    UNRECONCILED_INTERNAL,
    UNRECONCILED_PROCESSOR,
)
from settlekit.functions.labels import first_matching_label
from settlekit.functions.measures import (
    has_category,
    has_status,
    ratio,
    sum_or_zero,
    sum_columns,
)
from settlekit.functions.money import MONEY_TOTAL_TYPE, total
from settlekit.functions.times import date_literal, day_start, month_start
from settlekit.operators.calendars import fill_missing_dates
from settlekit.operators.changes import change_order, is_op
from settlekit.operators.frames import union_all
from settlekit.operators.merchants import with_merchant_details
from settlekit.operators.settlements import with_first_filed_date
from settlekit.operators.skew import (
    GroupWindows,
    HotKeys,
    apply_per_group,
    with_group_aggregates,
)


def _settled_amount_aggregates() -> list[Column]:
    return [
        total("gross").alias("gross_amount"),
        total("reversed").alias("reversed_amount"),
        (total("gross") - total("reversed")).cast(MONEY_TOTAL_TYPE).alias("net_amount"),
    ]


def daily_volume(transactions: DataFrame, volume_lines: DataFrame) -> DataFrame:
    """Aggregate completed internal volume and settled processor volume by day and currency."""
    internal = transactions.filter(has_status(COMPLETED)).select(
        col("created_date").alias("business_date"), "currency", "amount"
    )
    processor = volume_lines.select(
        col("reference_date").alias("business_date"),
        "currency",
        "status",
        "gross",
        "reversed",
    )
    return (
        union_all([internal, processor])
        .groupBy("business_date", "currency")
        .agg(
            count("amount").alias("internal_count"),
            total("amount").alias("internal_amount"),
            count("status").alias("line_count"),
            count_if(has_status(REVERSED)).alias("reversal_count"),
            *_settled_amount_aggregates(),
        )
    )


def consolidated_volume(volume_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Roll up settled volume per merchant, with subtotals by industry, month and currency."""
    hierarchy = ["currency", "month_start", "primary_cnae", "merchant_id"]
    monthly = volume_lines.groupBy(
        "merchant_id", "currency", month_start("reference_date").alias("month_start")
    ).agg(count("*").alias("line_count"), *sum_columns("gross", "reversed"))
    level = first_matching_label(
        CURRENCY=grouping("month_start") == 1,
        MONTH=grouping("primary_cnae") == 1,
        INDUSTRY=grouping("merchant_id") == 1,
        otherwise="MERCHANT",
    )
    rollup = (
        with_merchant_details(monthly, merchants, "primary_cnae")
        .groupingSets(
            [hierarchy[: depth + 1] for depth in range(len(hierarchy))], *hierarchy
        )
        .agg(
            level.alias("level_name"),
            *sum_columns("line_count"),
            *_settled_amount_aggregates(),
        )
    )
    return rollup.select("level_name", *rollup.drop("level_name").columns)


def open_balance_rollforward(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll forward the daily balance of completed transactions not yet settled by a valid line."""
    completed = with_first_filed_date(transactions.filter(has_status(COMPLETED)), lines)
    cohorts = completed.groupBy("currency", "created_date", "filed_date").agg(
        count("*").alias("count"), total("amount").alias("amount")
    )
    cleared_date = when(
        col("filed_date").isNotNull(), greatest("created_date", "filed_date")
    )
    movements = cohorts.select(
        "*", explode(create_map(lit(1), "created_date", lit(-1), cleared_date))
    ).withColumnsRenamed({"key": "sign", "value": "business_date"})
    daily = (
        movements.filter(col("business_date").isNotNull())
        .groupBy("currency", "business_date")
        .agg(
            total("amount", col("sign") > 0).alias("opened_amount"),
            total("amount", col("sign") < 0).alias("cleared_amount"),
            F.sum(col("sign") * col("count")).alias("count_change"),
        )
    )
    running_window = Window.partitionBy("currency").orderBy("business_date")
    net_change = col("opened_amount") - col("cleared_amount")
    closing_balance = F.sum(net_change).over(running_window)
    return (
        fill_missing_dates(daily, "business_date", ["currency"])
        .fillna(0)
        .select(
            "currency",
            "business_date",
            (closing_balance - net_change)
            .cast(MONEY_TOTAL_TYPE)
            .alias("opening_balance"),
            "opened_amount",
            "cleared_amount",
            closing_balance.cast(MONEY_TOTAL_TYPE).alias("closing_balance"),
            F.sum("count_change").over(running_window).alias("open_count"),
        )
    )


def volume_bridge(ledger: DataFrame, hot_ids: HotKeys | None = None) -> DataFrame:
    """Break down the difference between internal and processor totals by month and currency.

    Each transaction is counted once, on its first pair; later pairs go to `further_lines`.
    """
    internal = col("internal_amount")
    processor = col("processor_amount")
    is_pair = col("category").isin(MATCHED, MISMATCHED)
    sort_key = struct(*SETTLEMENT_ORDER)
    projected = ledger.select(
        "transaction_id", "currency", "category", internal, processor, *SETTLEMENT_ORDER
    )
    df = with_group_aggregates(
        projected, ["transaction_id"], hot_ids, first=F.min(when(is_pair, sort_key))
    )
    is_first = is_pair & (sort_key == col("first"))
    is_unsettled = has_category(UNRECONCILED_INTERNAL)
    return df.groupBy(
        month_start("reference_date").alias("month_start"), "currency"
    ).agg(
        total(internal, is_first | is_unsettled).alias("internal_total"),
        total(internal, is_unsettled).alias("internal_only"),
        total(processor - internal, is_first & has_category(MATCHED)).alias(
            "rounding_effect"
        ),
        total(processor - internal, is_first & has_category(MISMATCHED)).alias(
            "mismatch_effect"
        ),
        total(processor, is_pair & ~is_first).alias("further_lines"),
        total(processor, has_category(UNRECONCILED_PROCESSOR)).alias("processor_only"),
        total(processor).alias("processor_total"),
    )


def payment_method_mix(transactions: DataFrame) -> DataFrame:
    """Compute volume, failure rate and match rate per payment method. Requires `is_matched`.

    The first extract has no payment method, so its rows are labeled NOT_CAPTURED, not UNKNOWN.
    """
    label = coalesce(
        when(col("batch") == 1, "NOT_CAPTURED"), "payment_method", lit("UNKNOWN")
    )
    method_totals = transactions.groupBy(
        month_start("created_date").alias("month_start"),
        "currency",
        label.alias("method_label"),
    ).agg(
        count("*").alias("transaction_count"),
        total("amount", has_status(COMPLETED)).alias("completed_amount"),
        count_if(has_status(FAILED)).alias("failures"),
        count_if("is_matched").alias("matches"),
    )
    monthly_total = F.sum("completed_amount").over(
        Window.partitionBy("month_start", "currency")
    )
    return method_totals.withColumns(
        {
            "amount_share": ratio("completed_amount", monthly_total),
            "failure_rate": ratio("failures", "transaction_count"),
            "match_rate": ratio("matches", "transaction_count"),
        }
    ).drop("failures", "matches")


def month_close_restatements(
    change_log: DataFrame, hot_ids: HotKeys | None = None
) -> DataFrame:
    """Find transactions added, deleted or changed in amount, currency or status after month end."""
    tracked_cols = ("amount", "currency", "status")
    sort_key = struct(*change_order(change_log))
    state = when(~is_op(DELETE), struct(*tracked_cols))
    before_close = col("changed_at") < day_start(add_months("month_start", 1))

    def compute_states(windows: GroupWindows, changes: DataFrame) -> DataFrame:
        return (
            windows.overall(
                changes, month_start=min_by(month_start("created_date"), sort_key)
            )
            .groupBy("transaction_id")
            .agg(
                F.max("month_start").alias("month_start"),
                max_by(state, when(before_close, sort_key)).alias("closed"),
                max_by(state, sort_key).alias("present"),
                F.max("changed_at").alias("last_changed_at"),
            )
        )

    at_close = col("closed")
    current = col("present")
    change_kind = first_matching_label(
        ADDED=at_close.isNull(), REMOVED=current.isNull(), otherwise="ALTERED"
    )
    states = apply_per_group(change_log, ["transaction_id"], compute_states, hot_ids)
    return states.filter(~at_close.eqNullSafe(current)).select(
        "transaction_id",
        "month_start",
        change_kind.alias("change_kind"),
        *[at_close[name].alias(f"closed_{name}") for name in tracked_cols],
        *[current[name].alias(f"present_{name}") for name in tracked_cols],
        "last_changed_at",
    )


def settlement_cohorts(
    transactions: DataFrame, lines: DataFrame, as_of: date | None, horizon_days: int
) -> DataFrame:
    """Compute the share of each day's completed transactions settled within 0, 1, 2 ... days."""
    completed = with_first_filed_date(transactions.filter(has_status(COMPLETED)), lines)
    lag_counts = completed.groupBy(
        col("created_date").alias("cohort_date"),
        datediff("filed_date", "created_date").alias("wait_days"),
    ).count()
    has_settled = col("wait_days") <= col("days_after")
    return (
        lag_counts.withColumn(
            "days_after", explode(sequence(lit(0), lit(horizon_days)))
        )
        .filter(date_add("cohort_date", "days_after") <= date_literal(as_of))
        .groupBy("cohort_date", "days_after")
        .agg(
            F.sum("count").alias("cohort_size"),
            sum_or_zero(when(has_settled, col("count"))).alias("settled_count"),
        )
        .withColumn("settled_share", ratio("settled_count", "cohort_size"))
    )


def volume_growth_sources(completed: DataFrame, merchants: DataFrame) -> DataFrame:
    """Attribute month-over-month volume change to gained, lost, growing and shrinking merchants.

    The output includes the month after the last transaction, where every merchant counts as lost.
    """
    month = month_start("created_date")
    is_prior = col("is_prior")
    monthly = completed.groupBy("merchant_id", "currency", month.alias("month")).agg(
        total("amount").alias("amount")
    )
    month_over_month = (
        monthly.withColumn("is_prior", explode(lit([False, True])))
        .withColumn("month_start", add_months("month", is_prior.cast("int")))
        .groupBy("merchant_id", "currency", "month_start")
        .agg(
            F.max(when(~is_prior, col("amount"))).alias("now"),
            F.max(when(is_prior, col("amount"))).alias("prior"),
        )
    )
    current, prior = col("now"), col("prior")
    return (
        with_merchant_details(month_over_month, merchants, "primary_cnae")
        .groupBy("month_start", "currency", "primary_cnae")
        .agg(
            count(current).alias("active_merchants"),
            count_if(prior.isNull()).alias("gained_merchants"),
            count_if(current.isNull()).alias("lost_merchants"),
            total(prior).alias("prior_amount"),
            total(current, prior.isNull()).alias("gained_amount"),
            total(current - prior, current > prior).alias("grown_amount"),
            total(prior - current, current < prior).alias("shrunk_amount"),
            total(prior, current.isNull()).alias("lost_amount"),
            total(current).alias("amount"),
        )
    )


def fee_summary(settlements: DataFrame, fees: DataFrame) -> DataFrame:
    """Summarize a processor's fees, settlements and reversals by merchant, month and currency."""
    is_fee = col("status").isNull()
    settled_amount, reversed_amount = (
        total("amount", has_status(status)) for status in (SETTLED, REVERSED)
    )
    fee_amount = total("amount", is_fee)
    return (
        union_all([settlements, fees])
        .groupBy(
            "merchant_id",
            month_start("reference_date").alias("month_start"),
            "currency",
        )
        .agg(
            count_if(is_fee).alias("fee_count"),
            fee_amount.alias("fee_amount"),
            count_if(has_status(SETTLED)).alias("settled_count"),
            settled_amount.alias("settled_amount"),
            reversed_amount.alias("reversed_amount"),
            (settled_amount - reversed_amount - fee_amount)
            .cast(MONEY_TOTAL_TYPE)
            .alias("amount_after_fees"),
            ratio(fee_amount, settled_amount).alias("fee_rate"),
        )
    )


def processor_receipts(
    volume_lines: DataFrame, entries: DataFrame, fees: DataFrame
) -> DataFrame:
    """Compute the amount due from each processor by day and currency, net of reversals and fees.

    All three inputs need a `processor` column. `entries` lists payments and reversals separately,
    so a reversal there never implies its payment, unlike a standalone reversal in `volume_lines`.
    """
    amount = col("amount")
    entry_volumes = entries.withColumns(
        {
            "gross": when(has_status(SETTLED), amount),
            "reversed": when(has_status(REVERSED), amount),
        }
    )
    daily = (
        union_all([volume_lines, entry_volumes, fees.withColumn("fee", amount)])
        .groupBy(col("reference_date").alias("business_date"), "currency", "processor")
        .agg(
            count("status").alias("line_count"),
            *_settled_amount_aggregates(),
            total("fee").alias("fee_amount"),
        )
    )
    daily_gross_total = F.sum("gross_amount").over(
        Window.partitionBy("business_date", "currency")
    )
    return daily.withColumns(
        {
            "amount_due": (col("net_amount") - col("fee_amount")).cast(
                MONEY_TOTAL_TYPE
            ),
            "gross_share": ratio("gross_amount", daily_gross_total),
        }
    )
