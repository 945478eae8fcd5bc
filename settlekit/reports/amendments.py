"""Compliance reports on transactions and results amended after reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col, struct, when

from settlekit.domain import (
    DELETE,
    MATCHED,
    MISMATCHED,
    UNRECONCILED_INTERNAL,
    UNRECONCILED_PROCESSOR,
    MatchRule,
)
from settlekit.functions.labels import first_matching_label, is_true
from settlekit.functions.times import seconds_between
from settlekit.operators.changes import change_order, deduplicate_changes, is_op
from settlekit.operators.frames import union_all
from settlekit.operators.matching import amounts_match
from settlekit.operators.runs import with_run_details
from settlekit.operators.skew import find_hot_keys, lookup, with_running_values

# Transaction columns that affect reconciliation and reporting.
MATERIAL_COLUMNS = ("amount", "currency", "status", "merchant_id")


def find_material_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that deleted, restored or materially altered a transaction."""
    new = when(~is_op(DELETE), struct(*MATERIAL_COLUMNS))
    previous = {"before": struct(new.alias("values"))}
    lagged = with_running_values(
        changes, ["transaction_id"], change_order(changes), previous=previous
    )
    old = col("before.values")
    kind = first_matching_label(
        DELETED=new.isNull(), RESTORED=old.isNull(), otherwise="ALTERED"
    )
    return lagged.filter(col("before").isNotNull() & ~old.eqNullSafe(new)).select(
        col("id").alias("change_id"),
        "op",
        "changed_at",
        "transaction_id",
        kind.alias("change_kind"),
        *[
            values[name].alias(f"{prefix}_{name}")
            for name in MATERIAL_COLUMNS
            for prefix, values in (("old", old), ("new", new))
        ],
    )


def changes_after_reconciliation(
    changes: DataFrame, is_in_range: Column, results: DataFrame, runs: DataFrame
) -> DataFrame:
    """As-of join each material change to the latest result completed strictly before it.

    Changes with no earlier result are excluded. Changes and results are unioned and sorted into
    one timeline per transaction, so matching takes a single linear pass.
    """
    key = "transaction_id"
    amendments = find_material_changes(changes).filter(is_in_range)
    completion_times = runs.select(
        "run_id", col("completed_at").alias("reconciled_at")
    ).dropna()
    result_struct = struct("result_id", "run_id", "category", "reconciled_at").alias(
        "verdict"
    )
    result_events = lookup(results, completion_times, "run_id", "inner").select(
        key, col("reconciled_at").alias("changed_at"), result_struct
    )
    timeline = with_running_values(
        union_all([amendments, result_events]),
        [key],
        ["changed_at", asc_nulls_first("verdict.result_id")],
        find_hot_keys(changes.select(key).union(results.select(key)), key),
        previous={"last_verdict": col("verdict")},
    )
    late_changes = timeline.filter(
        col("verdict").isNull() & col("last_verdict").isNotNull()
    )
    return late_changes.select(*amendments.columns, "last_verdict.*")


def result_overrides(
    result_log: DataFrame, runs: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return result deletions and category changes, with the category implied by the amounts."""
    changes = with_running_values(
        deduplicate_changes(result_log, "id"),
        ["id"],
        change_order(result_log),
        find_hot_keys(result_log, "id"),
        previous={"before": struct("op", "category", "changed_at")},
    )
    before = col("before")
    new_category = when(~is_op(DELETE), col("category"))
    category_changed = ~new_category.eqNullSafe(before["category"])
    overrides = changes.filter((before["op"] != DELETE) & category_changed)
    expected_category = first_matching_label(
        **{
            MATCHED: amounts_match(rule),
            MISMATCHED: ~amounts_match(rule),
            UNRECONCILED_PROCESSOR: col("processor_amount").isNotNull(),
            UNRECONCILED_INTERNAL: col("internal_amount").isNotNull(),
        }
    )
    return with_run_details(overrides, runs).select(
        col("id").alias("result_id"),
        *(
            "op",
            "changed_at",
            "run_id",
            "reference_date",
            "transaction_id",
            "merchant_id",
        ),
        *("internal_amount", "processor_amount"),
        before["category"].alias("old_category"),
        new_category.alias("new_category"),
        expected_category.alias("amounts_category"),
        is_true(new_category == expected_category).alias("is_supported"),
        seconds_between(before["changed_at"], "changed_at").alias("seconds_after"),
    )
