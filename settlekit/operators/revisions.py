"""Incremental ledger updates that recompute only the affected transaction ids."""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    equal_null,
    isnull,
    lit,
    struct,
)

from settlekit.domain import SETTLEMENT_FIELDS, MatchRule
from settlekit.functions.labels import first_matching_label
from settlekit.functions.money import total
from settlekit.operators import matching
from settlekit.operators.calendars import collect_distinct_dates, is_in_dates
from settlekit.operators.changes import get_current_state
from settlekit.operators.frames import first_per_key, union_all
from settlekit.operators.settlements import SETTLEMENT_COLUMNS
from settlekit.operators.skew import HotKeys, lookup
from settlekit.storage.scratch import interim_storage, materialize
from settlekit.storage.tables import Table

# The ledger stores the remaining settlement fields with each result so it can be reconciled again.
STORED_COLUMNS = (
    *matching.RESULT_COLUMNS,
    *("settled_at", "processor_merchant_id", "processor_currency", "is_restated"),
)
LEDGER_ROW_KEY = ("transaction_id", "file_name", "line_no")


def mark_not_restated(settlements: DataFrame) -> DataFrame:
    """Mark settlements as coming from the regular files rather than a later delivery."""
    return settlements.withColumn("is_restated", lit(False))


def build_ledger_rows(
    transactions: DataFrame,
    settlements: DataFrame,
    rule: MatchRule,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    return matching.ledger(transactions, settlements, rule, hot_ids).select(
        *STORED_COLUMNS
    )


def extract_settlements(ledger: DataFrame) -> DataFrame:
    processor_columns = {
        name: col(f"processor_{name}") for name in matching.SHARED_COLUMNS
    }
    settlement_rows = ledger.filter(col("file_name").isNotNull())
    return settlement_rows.withColumns(processor_columns).select(
        *SETTLEMENT_COLUMNS, "is_restated"
    )


def filter_by_delivery(
    settlements: DataFrame, delivered_lines: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join settlements to delivered lines on date and processor reference."""
    join_key = concat(
        col("reference_date").cast("string"), "processor_reference"
    ).alias("slot")
    delivered_keys = delivered_lines.select(join_key).distinct()
    return lookup(settlements.select("*", join_key), delivered_keys, "slot", how).drop(
        "slot"
    )


def restate_settlements(
    settlements: DataFrame, delivered_lines: DataFrame
) -> DataFrame:
    """Replace settlements with the delivered lines that correct or resend them."""
    restated = delivered_lines.withColumn("is_restated", lit(True))
    lines = filter_by_delivery(settlements, delivered_lines, "anti").unionByName(
        restated
    )
    order_by = ["file_name", "line_no", "is_restated"]
    return first_per_key(lines, [*SETTLEMENT_FIELDS, "reference_date"], order_by)


def revise_ledger(
    table: Table,
    ids: DataFrame,
    changes: DataFrame,
    reference_dates: set[date],
    update_settlements: Callable[[DataFrame], DataFrame],
    rule: MatchRule,
    notes: Mapping,
) -> tuple[DataFrame, DataFrame]:
    """Reconcile `ids` again, update the ledger and return their old and new rows.

    `ids` must be distinct and materialized, and `changes` must hold their full change history.
    `update_settlements` maps their stored settlements to the new ones, which may differ only on
    `reference_dates`. Reads those partitions and the transactions' match windows, and rewrites
    only the partitions with changed rows.
    """
    with interim_storage(table.spark) as store:
        changes = store(changes.drop("description"))
        match_window = date.max - rule.window_start(date.max)
        offsets = [timedelta(days) for days in range(match_window.days + 1)]
        created_dates = collect_distinct_dates(changes, "created_date")
        dates = reference_dates | {
            day + offset for day in created_dates for offset in offsets
        }
        existing = lookup(table.read(dates), ids, "transaction_id", "semi")
        old = materialize(existing.select(*STORED_COLUMNS))
        settlements = store(update_settlements(extract_settlements(old)))
        new = materialize(
            build_ledger_rows(
                get_current_state(changes, "transaction_id"), settlements, rule
            )
        )

    changed_dates = collect_distinct_dates(
        old.exceptAll(new).union(new.exceptAll(old)), "reference_date"
    )
    unaffected = lookup(table.read(changed_dates), ids, "transaction_id", "anti")
    revised = new.filter(is_in_dates("reference_date", changed_dates))
    table.replace_dates(revised.unionByName(unaffected), changed_dates, notes=notes)
    return old, new


def diff_ledgers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ADDED, REMOVED and ALTERED rows with their `old`, `new` and `latest` values."""
    values = struct(
        *[name for name in matching.RESULT_COLUMNS if name not in LEDGER_ROW_KEY]
    )
    before, after = (
        df.select(struct(*LEDGER_ROW_KEY).alias("row"), values.alias(side))
        for side, df in (("old", old), ("new", new))
    )
    change_kind = first_matching_label(
        ADDED=isnull("old"), REMOVED=isnull("new"), otherwise="ALTERED"
    )
    changed_rows = before.join(after, "row", "full").filter(~equal_null("old", "new"))
    latest = coalesce("new", "old").alias("latest")
    return changed_rows.select(
        change_kind.alias("change_kind"), "row.*", "old", "new", latest
    )


def summarize_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the row counts and amounts of two ledgers by date, currency and category."""
    ledgers = {"before": before, "after": after}
    combined = union_all(
        df.withColumn("ledger", lit(name)) for name, df in ledgers.items()
    )
    ledger = col("ledger")
    return combined.groupBy("reference_date", "currency", "category").agg(
        *[count_if(ledger == name).alias(f"rows_{name}") for name in ledgers],
        *[
            total(f"{side}_amount", ledger == name).alias(f"{side}_{name}")
            for side in ("internal", "processor")
            for name in ledgers
        ],
    )
