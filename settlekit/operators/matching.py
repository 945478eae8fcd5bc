"""Reconciliation: join settlements to current transactions and categorise the results."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    datediff,
    explode,
    sequence,
    when,
)

from settlekit.domain import (
    MATCHED,
    MISMATCHED,
    SETTLED,
    DEFAULT_MATCH_RULE,
    UNRECONCILED_INTERNAL,
    UNRECONCILED_PROCESSOR,
    MatchRule,
)
from settlekit.functions.labels import is_true
from settlekit.functions.measures import has_category
from settlekit.functions.money import difference, total
from settlekit.operators.calendars import date_range, is_in_dates
from settlekit.operators.frames import union_all
from settlekit.operators.skew import HotKeys, resolve_hot_keys, with_group_aggregates
from settlekit.storage.scratch import materialize

# Columns present on both sides; `join_settlements` disambiguates them with a prefix.
SHARED_COLUMNS = ("merchant_id", "amount", "currency", "status")

RESULT_COLUMNS = (
    "reference_date",
    "transaction_id",
    "merchant_id",
    "currency",
    "category",
    "internal_amount",
    "processor_amount",
    "difference",
    "internal_status",
    "processor_status",
    "processor_reference",
    "file_name",
    "line_no",
)


def _prefix_side_columns(rows: DataFrame, side: str) -> DataFrame:
    renames = {name: f"{side}_{name}" for name in SHARED_COLUMNS}
    return rows.withColumnsRenamed({"transaction_id": f"{side}_id", **renames})


def join_settlements(
    transactions: DataFrame,
    settlements: DataFrame,
    how: str,
    date_condition: Column | None = None,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Join transactions to settlements on transaction id: `how` is inner, left or full.

    `date_condition` is an extra predicate on the transaction and the settlement's `reference_date`.

    Spark cannot split a skewed full outer join, so the settlements of hot ids are never shuffled
    by id. They are broadcast-joined to their transactions, of which there is one per hot id, or
    one per day of its window.
    """
    hot_ids = resolve_hot_keys(hot_ids, settlements, "transaction_id")
    join_condition = col("internal_id") == col("processor_id")
    if date_condition is not None:
        join_condition &= date_condition

    hot_results = []
    if hot_ids:
        transactions, hot_transactions = hot_ids.split(transactions)
        settlements, hot_settlements = hot_ids.split(materialize(settlements))
        hot_internal = _prefix_side_columns(hot_transactions, "internal")
        hot_processor = _prefix_side_columns(hot_settlements, "processor")
        hot_results.append(
            hot_processor.join(
                broadcast(hot_internal),
                join_condition,
                "left" if how == "full" else "inner",
            )
        )
        if how != "inner":
            settlement_keys = hot_processor.select(
                "processor_id", "reference_date"
            ).distinct()
            hot_results.append(
                hot_internal.join(settlement_keys, join_condition, "left_anti")
            )

    internal = _prefix_side_columns(transactions, "internal")
    processor = _prefix_side_columns(settlements, "processor")
    joined = union_all([internal.join(processor, join_condition, how), *hot_results])
    transaction_id = (
        coalesce("internal_id", "processor_id") if how == "full" else col("internal_id")
    )
    return joined.withColumn("transaction_id", transaction_id)


def amounts_match(rule: MatchRule = DEFAULT_MATCH_RULE) -> Column:
    return rule.agree(col("internal_amount"), col("processor_amount"))


def categorize(joined: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE) -> DataFrame:
    """Add category, difference and the coalesced merchant and currency to joined rows.

    Only ids and amounts determine the category: a failed or reversed payment can be matched.
    """
    category = (
        when(col("internal_id").isNull(), UNRECONCILED_PROCESSOR)
        .when(col("processor_id").isNull(), UNRECONCILED_INTERNAL)
        .when(amounts_match(rule), MATCHED)
        .otherwise(MISMATCHED)
    )
    return joined.withColumns(
        {
            "merchant_id": coalesce("internal_merchant_id", "processor_merchant_id"),
            "currency": coalesce("internal_currency", "processor_currency"),
            "category": category,
            "difference": difference(col("internal_amount"), col("processor_amount")),
        }
    )


def ledger(
    transactions: DataFrame,
    settlements: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Reconcile all dates at once: one row per settlement and one per unpaired transaction.

    A row takes its settlement's reference date, falling back to the transaction's creation date.
    Each input row is counted once, so the ledger, unlike daily runs, is additive across dates.
    """
    in_window = rule.in_window("created_date", "reference_date")
    results = categorize(
        join_settlements(transactions, settlements, "full", in_window, hot_ids), rule
    )
    return results.withColumn(
        "reference_date", coalesce("reference_date", "created_date")
    )


def build_multi_processor_ledger(
    transactions: DataFrame,
    settlements: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Build the ledger against settlements from multiple processors.

    `settled_by_both` flags every row of an id settled by more than one processor, regardless of
    date. That includes the transaction's own row if no settlement came within its window.
    """
    hot_ids = resolve_hot_keys(hot_ids, settlements, "transaction_id")
    results = ledger(transactions, settlements, rule, hot_ids).select(
        "transaction_id",
        "processor",
        "file_name",
        "line_no",
        "entry_id",
        "reference_date",
        "merchant_id",
        "currency",
        "category",
        "internal_amount",
        "processor_amount",
        "difference",
        when(col("processor_status") == SETTLED, col("processor")).alias("payer"),
    )
    with_payers = with_group_aggregates(
        results, ["transaction_id"], hot_ids, one=F.min("payer"), other=F.max("payer")
    )
    settled_by_both = is_true(col("one") != col("other"))
    return with_payers.select(
        *results.drop("payer").columns, settled_by_both.alias("settled_by_both")
    )


def expand_to_run_dates(
    transactions: DataFrame, dates: Collection[date], rule: MatchRule
) -> DataFrame:
    """Explode each transaction into one row per `run_date` in `dates` whose window contains it."""
    created_dates = {
        day
        for run_date in dates
        for day in date_range(rule.window_start(run_date), run_date)
    }
    window_dates = sequence("created_date", date_add("created_date", rule.window_days))
    # Repartition before the explode multiplies rows; this is free if already partitioned by id.
    return (
        transactions.filter(is_in_dates("created_date", created_dates))
        .repartition("transaction_id")
        .withColumn("run_date", explode(window_dates))
        .filter(is_in_dates("run_date", dates))
    )


def daily_results(
    transactions: DataFrame,
    settlements: DataFrame,
    dates: Iterable[date],
    rule: MatchRule = DEFAULT_MATCH_RULE,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Compute the daily reconciliation results for any number of dates in a single join.

    A run uses only its own date's settlements. A transaction in its window without one is
    unreconciled in that run, even if it settled on another date.
    """
    dates = set(dates)
    # Comparing with datediff keeps the date out of the join keys, so both sides retain their
    # partitioning by id.
    same_day = datediff("run_date", "reference_date") == 0
    joined = join_settlements(
        expand_to_run_dates(transactions, dates, rule),
        settlements.filter(is_in_dates("reference_date", dates)),
        "full",
        same_day,
        hot_ids,
    )
    dated = joined.withColumn("reference_date", coalesce("reference_date", "run_date"))
    return categorize(dated, rule).select(*RESULT_COLUMNS)


def exclude_previously_settled(
    results: DataFrame, earlier_lines: DataFrame
) -> DataFrame:
    """Drop a run's unreconciled transactions whose id appears in an earlier valid line."""
    # Other rows get a unique join key so that hot ids among them don't skew the join.
    line_key = concat_ws(":", "file_name", "line_no")
    join_key = when(
        has_category(UNRECONCILED_INTERNAL), col("transaction_id")
    ).otherwise(line_key)
    settled_ids = earlier_lines.select(
        col("transaction_id").alias("settled_id")
    ).distinct()
    return results.join(settled_ids, join_key == col("settled_id"), "left_anti")


def with_match_flag(
    transactions: DataFrame,
    lines: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Add `is_matched`: whether any valid line matches the transaction on id, window and amount."""
    in_window = rule.in_window("created_date", "reference_date")
    lines = lines.select("transaction_id", "reference_date", "amount")
    joined = join_settlements(transactions, lines, "left", in_window, hot_ids)
    original_names = {f"internal_{name}": name for name in SHARED_COLUMNS}
    return (
        joined.withColumn("is_matched", is_true(amounts_match(rule)))
        .withColumnsRenamed(original_names)
        .groupBy(*transactions.columns)
        .agg(bool_or("is_matched").alias("is_matched"))
    )


def summarize_results(results: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by date, currency and category."""
    amount_columns = ("internal_amount", "processor_amount", "difference")
    return results.groupBy("reference_date", "currency", "category").agg(
        count("*").alias("result_count"),
        *[total(name).alias(name) for name in amount_columns],
    )
