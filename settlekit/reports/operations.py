"""Operations reports: reconciliation health metrics and worklists."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from settlekit.domain import (
    CATEGORIES,
    COMPLETED,
    EXPECTED_SETTLEMENT_HOURS,
    FAILED,
    IN_PROGRESS,
    MISMATCHED,
    DEFAULT_MATCH_RULE,
    MatchRule,
)
from settlekit.functions.labels import first_matching_label, is_true
from settlekit.functions.measures import (
    category_counts,
    discrepancy_rate,
    has_category,
    has_status,
    is_discrepancy,
    ratio,
    sum_or_zero,
    sum_columns,
)
from settlekit.functions.money import MONEY_TYPE, total
from settlekit.functions.times import (
    HOUR,
    date_literal,
    day_start,
    seconds_between,
    shift_timestamp,
)
from settlekit.operators.calendars import fill_missing_dates
from settlekit.operators.frames import top_n_per_key
from settlekit.operators.merchants import with_merchant_details
from settlekit.operators.runs import effective_runs
from settlekit.operators.settlements import count_lines_per_file
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import materialize


def daily_health(results: DataFrame) -> DataFrame:
    """Compute category counts, discrepancy rate and number of affected merchants per date."""
    affected_merchant_id = when(is_discrepancy(), col("merchant_id"))
    return results.groupBy("reference_date").agg(
        count("*").alias("result_count"),
        *category_counts(),
        discrepancy_rate(),
        count_distinct(affected_merchant_id).alias("merchants_affected"),
    )


def discrepancy_trend(results: DataFrame, window_days: int = 7) -> DataFrame:
    """Compare each calendar date's rate over the trailing `window_days` with the prior period's.

    A period's discrepancy rate is a ratio of sums, so days are weighted by their result count.
    """
    daily = results.groupBy("reference_date").agg(
        count("*").alias("results"), count_if(is_discrepancy()).alias("discrepancies")
    )

    def rolling_rate(start: int, end: int) -> Column:
        window = Window.orderBy("reference_date").rowsBetween(start, end)
        return ratio(F.sum("discrepancies").over(window), F.sum("results").over(window))

    rates = fill_missing_dates(daily, "reference_date").select(
        "reference_date",
        ratio("discrepancies", "results").alias("daily_rate"),
        rolling_rate(1 - window_days, 0).alias("trailing_rate"),
        rolling_rate(1 - 2 * window_days, -window_days).alias("prior_rate"),
    )
    rate_change = col("trailing_rate") - col("prior_rate")
    return rates.withColumns({"rate_change": rate_change, "is_rising": rate_change > 0})


def run_health(runs: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Summarize current runs per calendar date and count files not covered by a completed run."""
    duration = seconds_between("started_at", "completed_at")
    daily_runs = runs.groupBy("reference_date").agg(
        count("*").alias("run_count"),
        count_if(has_status(COMPLETED)).alias("completed_runs"),
        count_if(has_status(FAILED)).alias("failed_runs"),
        count_if(has_status(IN_PROGRESS)).alias("unfinished_runs"),
        F.max(when(has_status(COMPLETED), duration)).alias("longest_seconds"),
    )
    is_uncovered = col("run_id").isNull()
    daily_files = (
        count_lines_per_file(raw_lines)
        .join(effective_runs(runs).select("file_name", "run_id"), "file_name", "left")
        .groupBy("reference_date")
        .agg(
            count("*").alias("file_count"),
            count_if(is_uncovered).alias("uncovered_files"),
            F.sum(when(is_uncovered, col("line_count"))).alias("uncovered_lines"),
        )
    )
    daily = fill_missing_dates(
        daily_runs.join(daily_files, "reference_date", "full"), "reference_date"
    )
    health = first_matching_label(
        NO_RUN=col("run_count") == 0,
        NO_FILE=col("file_count") == 0,
        INCOMPLETE=col("uncovered_files") > 0,
        otherwise="OK",
    )
    count_cols = [
        name
        for name in daily.columns
        if name not in ("reference_date", "longest_seconds")
    ]
    return daily.fillna(0, count_cols).withColumn("health", health)


def _filter_unsettled(
    transactions: DataFrame, lines: DataFrame, as_of_date: Column
) -> DataFrame:
    settled_ids = (
        lines.filter(col("reference_date") <= as_of_date)
        .select("transaction_id")
        .distinct()
    )
    return transactions.filter(col("created_date") <= as_of_date).join(
        settled_ids, "transaction_id", "anti"
    )


def unsettled_aging(
    transactions: DataFrame,
    lines: DataFrame,
    as_of: date | None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Aggregate transactions with no valid settlement as of a date by age, currency and status."""
    as_of_date = date_literal(as_of)
    age = datediff(as_of_date, "created_date")
    is_overdue = ~rule.in_window("created_date", as_of_date)
    return (
        _filter_unsettled(transactions, lines, as_of_date)
        .groupBy(
            age.alias("age_days"), "currency", "status", is_overdue.alias("is_overdue")
        )
        .agg(
            count("*").alias("transaction_count"),
            total("amount").alias("amount"),
            count_distinct("merchant_id").alias("merchant_count"),
        )
    )


def overdue_transactions(
    transactions: DataFrame,
    lines: DataFrame,
    merchants: DataFrame,
    as_of: date | None,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Find completed transactions that are overdue for settlement at the end of `as_of`."""
    as_of_date = date_literal(as_of)
    end_of_day = day_start(as_of_date + 1)
    expected_by = shift_timestamp("created_at", EXPECTED_SETTLEMENT_HOURS, HOUR)
    window_last_date = date_add("created_date", rule.window_days)
    unsettled = _filter_unsettled(
        transactions.filter(has_status(COMPLETED)), lines, as_of_date
    )
    overdue = unsettled.filter(expected_by < end_of_day)
    return with_merchant_details(overdue, merchants, "trade_name").select(
        "transaction_id",
        "merchant_id",
        "trade_name",
        "amount",
        "currency",
        "created_at",
        expected_by.alias("expected_by"),
        window_last_date.alias("window_last_date"),
        floor(seconds_between(expected_by, end_of_day) / HOUR).alias("hours_overdue"),
        (window_last_date <= as_of_date).alias("window_closed"),
    )


def mismatch_worklist(ledger: DataFrame, merchants: DataFrame, k: int) -> DataFrame:
    """Return the `k` largest mismatches per date and currency."""
    # A not-null filter on each side lets Spark optimize the ledger's outer join to an inner join.
    pairs = ledger.dropna(subset=["internal_amount"]).dropna(
        subset=["processor_amount"]
    )
    top_mismatches = top_n_per_key(
        pairs.filter(has_category(MISMATCHED)),
        ["reference_date", "currency"],
        [desc("difference"), "transaction_id", "file_name", "line_no"],
        k,
    )
    return with_merchant_details(top_mismatches, merchants, "trade_name").select(
        "reference_date",
        "currency",
        "rank_no",
        "transaction_id",
        "merchant_id",
        "trade_name",
        "internal_amount",
        "processor_amount",
        "difference",
        "processor_reference",
        "file_name",
        "line_no",
    )


def discrepancy_drivers(
    ledger: DataFrame, merchants: DataFrame, split_date: date
) -> DataFrame:
    """Attribute the discrepancy rate change at `split_date` to the segments of four dimensions.

    Within each dimension the contributions add up to the change in the overall rate.
    """
    is_recent = col("reference_date") >= split_date
    count_conditions = {
        "prior_rows": ~is_recent,
        "prior_discrepancies": ~is_recent & is_discrepancy(),
        "recent_rows": is_recent,
        "recent_discrepancies": is_recent & is_discrepancy(),
    }
    base_counts = materialize(
        ledger.groupBy("merchant_id", "currency", "payment_method").agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )

    def rate_contribution(period: str) -> Column:
        return ratio(
            f"{period}_discrepancies", base_counts.agg(F.sum(f"{period}_rows")).scalar()
        )

    dimensions = ["merchant", "currency", "industry", "payment_method"]
    return (
        with_merchant_details(base_counts, merchants, "primary_cnae")
        .withColumnsRenamed({"merchant_id": "merchant", "primary_cnae": "industry"})
        .unpivot(list(count_conditions), dimensions, "dimension_name", "segment")
        .groupBy("dimension_name", "segment")
        .agg(*sum_columns(*count_conditions))
        .withColumn(
            "contribution", rate_contribution("recent") - rate_contribution("prior")
        )
    )


def _count_outcome_buckets(
    joined: DataFrame, tolerances: Sequence[Decimal]
) -> DataFrame:
    """Count joined rows by a rule's only inputs: both dates and the smallest tolerance met.

    Each transaction is counted once, with its earliest settlement on or after its creation date.
    If any settlement falls within the matching window, that one does.
    """
    amount_diff = F.abs(col("internal_amount") - col("processor_amount"))
    min_tolerance = coalesce(
        *[when(amount_diff <= tol, tol) for tol in sorted(tolerances)]
    )
    bucket_cols = ["created_date", "reference_date", "fits_from"]
    lag = datediff("reference_date", "created_date")
    lag_window = Window.partitionBy("transaction_id").orderBy(lag < 0, lag)
    is_first_row = col("created_date").isNotNull() & (
        row_number().over(lag_window) == 1
    )
    # Pre-aggregate by id so that a hot key has only a few rows per date in the window.
    return (
        joined.withColumn("fits_from", min_tolerance)
        .groupBy("transaction_id", *bucket_cols)
        .agg(count("processor_id").alias("settlements"))
        .withColumn("transactions", is_first_row.cast("int"))
        .groupBy(*bucket_cols)
        .agg(*sum_columns("settlements", "transactions"))
    )


def rule_sensitivity(
    joined: DataFrame, window_sizes: Sequence[int | None], tolerances: Sequence[Decimal]
) -> DataFrame:
    """Compute the ledger's category counts for every combination of window size and tolerance.

    `joined` is the full outer join of both sides on the id alone. All rules reuse that join,
    since a rule only determines which rows are pairs and which pairs are within tolerance.
    """
    has_both_sides = col("created_date").isNotNull() & col("reference_date").isNotNull()

    def count_outcomes(rule: MatchRule) -> Column:
        is_pair = has_both_sides & rule.in_window("created_date", "reference_date")
        within_tolerance = is_true(col("fits_from") <= rule.tolerance)
        count_exprs = {
            "matched": when(is_pair & within_tolerance, col("settlements")),
            "mismatched": when(is_pair & ~within_tolerance, col("settlements")),
            "unreconciled_processor": when(~is_pair, col("settlements")),
            "unreconciled_internal": when(~is_pair, col("transactions")),
        }
        return struct(
            lit(str(rule.window_days).upper()).alias("window_name"),
            lit(rule.tolerance).cast(MONEY_TYPE).alias("tolerance_amount"),
            *[sum_or_zero(expr).alias(name) for name, expr in count_exprs.items()],
        )

    outcomes = [
        count_outcomes(MatchRule(days, tol))
        for days in window_sizes
        for tol in tolerances
    ]
    buckets = _count_outcome_buckets(joined, tolerances)
    rule_counts = buckets.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )
    row_count = sum(col(name.lower()) for name in CATEGORIES)
    return rule_counts.withColumn(
        "discrepancy_rate", ratio(row_count - col("matched"), row_count)
    )


def discrepancy_backlog(
    results: DataFrame, transactions: DataFrame, settlements: DataFrame, rule: MatchRule
) -> DataFrame:
    """Count discrepancies by resolution status per date and category, with the running backlog."""
    join_key = "transaction_id"
    discrepancies = results.filter(is_discrepancy())
    amounts = transactions.select(join_key, col("amount").alias("internal_amount"))
    affected = amounts.join(discrepancies.select(join_key).distinct(), join_key, "semi")
    has_match = bool_or(rule.agree(col("internal_amount"), col("amount"))).alias(
        "agrees"
    )
    pairs = lookup(settlements.select(join_key, "amount"), affected, join_key, "inner")
    match_states = affected.join(
        pairs.groupBy(join_key).agg(has_match), join_key, "left"
    )
    has_transaction = col("internal_amount").isNotNull()
    daily = (
        lookup(
            discrepancies.select("reference_date", "category", join_key),
            match_states,
            join_key,
        )
        .groupBy("reference_date", "category")
        .agg(
            count("*").alias("raised"),
            count_if(~has_transaction).alias("no_transaction"),
            count_if(has_transaction & col("agrees").isNull()).alias("no_settlement"),
            count_if("agrees").alias("cleared"),
            count_if(~col("agrees")).alias("amount_differs"),
        )
    )
    running_window = Window.partitionBy("category").orderBy("reference_date")
    return daily.withColumn(
        "backlog", F.sum(col("raised") - col("cleared")).over(running_window)
    )
