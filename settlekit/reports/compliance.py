"""Compliance reports: payment audit trails and independent validation of stored results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    element_at,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from settlekit.domain import (
    COMPLETED,
    SETTLED,
    SETTLEMENT_ORDER,
    DEFAULT_MATCH_RULE,
    MatchRule,
)
from settlekit.functions.draws import deterministic_uniform
from settlekit.functions.labels import first_matching_label
from settlekit.functions.measures import has_status, is_discrepancy
from settlekit.functions.times import seconds_between
from settlekit.operators.changes import deduplicate_changes, op_rank
from settlekit.operators.frames import (
    last_per_key,
    prefix_columns,
    top_n_per_key,
    union_all,
)
from settlekit.operators.matching import categorize, join_settlements
from settlekit.operators.runs import RUN_ORDER, with_run_details
from settlekit.operators.settlements import get_last_settlements
from settlekit.operators.skew import HotKeys, lookup, with_running_values

OUTCOME_COLUMNS = ("category", "internal_amount", "processor_amount")

# Inverse sampling rates: one in N results is sampled for manual audit.
MATCH_SAMPLE_WEIGHT = 100
DISCREPANCY_SAMPLE_WEIGHT = 10


def audit_trail(
    transaction_log: DataFrame,
    settlements: DataFrame,
    result_log: DataFrame,
    runs: DataFrame,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Return each transaction's changes, settlements and results as numbered steps.

    The three sources use different clocks, so steps are ordered by stage, then by event time.
    """
    change_events = deduplicate_changes(transaction_log, "transaction_id").select(
        "transaction_id",
        lit(1).alias("stage_no"),
        col("changed_at").alias("event_at"),
        op_rank().alias("op_rank"),
        col("id").alias("source_id"),
        "op",
        col("status").alias("outcome"),
        "amount",
    )
    settlement_events = settlements.select(
        "transaction_id",
        lit(2).alias("stage_no"),
        col("settled_at").alias("event_at"),
        "reference_date",
        col("line_no").alias("source_id"),
        col("status").alias("outcome"),
        "amount",
        col("file_name").alias("own_file"),
    )
    result_events = with_run_details(
        deduplicate_changes(result_log, "transaction_id"), runs
    ).select(
        "transaction_id",
        lit(3).alias("stage_no"),
        col("changed_at").alias("event_at"),
        op_rank().alias("op_rank"),
        col("id").alias("source_id"),
        "op",
        col("category").alias("outcome"),
        coalesce("processor_amount", "internal_amount").alias("amount"),
        col("file_name").alias("run_file"),
        "run_id",
        "run_status",
    )
    steps = with_running_values(
        union_all([change_events, settlement_events, result_events]),
        ["transaction_id"],
        ["stage_no", "event_at", "op_rank", "reference_date", "own_file", "source_id"],
        hot_ids,
        totals={"step_no": lit(1)},
    )
    return steps.select(
        "transaction_id",
        col("step_no").cast("int"),
        element_at(lit(["CHANGE", "SETTLEMENT", "RESULT"]), col("stage_no")).alias(
            "stage"
        ),
        "event_at",
        "source_id",
        "op",
        "outcome",
        "amount",
        coalesce("own_file", "run_file").alias("file_name"),
        "run_id",
        "run_status",
    )


def audit_stored_results(
    results: DataFrame,
    transactions: DataFrame,
    settlements: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Return transactions whose latest stored result differs from a recomputed reconciliation."""
    # One settlement per id means no hot keys. Pairs outside the match window are unlinked below.
    joined = join_settlements(
        transactions,
        get_last_settlements(settlements),
        "full",
        hot_ids=HotKeys(("transaction_id",)),
    )
    in_window = rule.in_window("created_date", "reference_date")
    keep_internal = col("processor_id").isNull() | in_window
    paired = joined.withColumns(
        {
            name: when(keep_internal, col(name))
            for name in ("internal_id", "internal_amount")
        }
    )
    recomputed = categorize(paired, rule).select(
        "transaction_id",
        (datediff("reference_date", "created_date") > rule.window_days).alias(
            "is_late"
        ),
        coalesce("reference_date", "created_date").alias("ledger_date"),
        *prefix_columns("ledger", *OUTCOME_COLUMNS),
    )
    stored = last_per_key(
        results, ["transaction_id"], ["reference_date", "result_id"]
    ).select(
        "transaction_id",
        col("reference_date").alias("stored_date"),
        *prefix_columns("stored", *OUTCOME_COLUMNS),
    )

    def has_mismatch(name: str) -> Column:
        return ~col(f"stored_{name}").eqNullSafe(col(f"ledger_{name}"))

    finding = first_matching_label(
        NOT_STORED=col("stored_category").isNull(),
        NOT_IN_LEDGER=col("ledger_category").isNull(),
        LATE=has_mismatch("category") & col("is_late"),
        CATEGORY=has_mismatch("category"),
        AMOUNT=has_mismatch("internal_amount") | has_mismatch("processor_amount"),
        DATE=has_mismatch("date"),
    )
    comparison = stored.join(recomputed, "transaction_id", "full")
    compared_columns = comparison.drop("transaction_id", "is_late").columns
    findings = comparison.select(
        "transaction_id", finding.alias("finding"), *compared_columns
    )
    return findings.filter(col("finding").isNotNull())


def reversal_links(
    settlements: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Link each reversal to the latest prior settlement with the same transaction and currency."""
    payment = when(
        has_status(SETTLED), struct("processor_reference", "settled_at", "amount")
    )
    with_original = with_running_values(
        settlements.drop("merchant_id"),
        ["transaction_id", "currency"],
        SETTLEMENT_ORDER,
        hot,
        previous={"original": payment},
    )
    original = col("original")
    reversal_type = first_matching_label(
        NO_ORIGINAL=original.isNull(),
        FULL=rule.agree(col("amount"), original["amount"]),
        PARTIAL=col("amount") < original["amount"],
        otherwise="EXCESS",
    )
    return with_original.filter(~has_status(SETTLED)).select(
        "file_name",
        "line_no",
        "transaction_id",
        "currency",
        col("settled_at").alias("reversed_at"),
        col("amount").alias("reversed_amount"),
        original["processor_reference"].alias("original_reference"),
        original["settled_at"].alias("original_at"),
        original["amount"].alias("original_amount"),
        seconds_between(original["settled_at"], "settled_at").alias("seconds_between"),
        reversal_type.alias("extent"),
    )


def rerun_differences(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Return per-transaction differences between the last two completed runs of each file."""
    completed_runs = runs.filter(has_status(COMPLETED))
    reruns = (
        top_n_per_key(
            completed_runs, ["file_name"], [desc(name) for name in RUN_ORDER], 2
        )
        .groupBy("file_name")
        .agg(
            max_by("run_id", "rank_no").alias("old_run_id"),
            min_by("run_id", "rank_no").alias("new_run_id"),
        )
        .filter(col("old_run_id") != col("new_run_id"))
        .withColumn("run_id", explode(array("old_run_id", "new_run_id")))
    )

    def get_latest_outcome(prefix: str) -> Column:
        in_run = col("run_id") == col(f"{prefix}_run_id")
        return max_by(struct(*OUTCOME_COLUMNS), when(in_run, col("result_id"))).alias(
            prefix
        )

    comparison = (
        lookup(results, reruns, "run_id", "inner")
        .groupBy("transaction_id", "file_name", "old_run_id", "new_run_id")
        .agg(get_latest_outcome("old"), get_latest_outcome("new"))
    )
    old, new = col("old"), col("new")
    kind = first_matching_label(
        ADDED=old.isNull(), REMOVED=new.isNull(), otherwise="ALTERED"
    )
    return comparison.filter(~old.eqNullSafe(new)).select(
        "file_name",
        "transaction_id",
        kind.alias("change_kind"),
        "old_run_id",
        "new_run_id",
        *[
            col(s)[name].alias(f"{s}_{name}")
            for name in OUTCOME_COLUMNS
            for s in ("old", "new")
        ],
    )


def audit_sample(results: DataFrame, seed: int) -> DataFrame:
    """Return a stratified audit sample that is reproducible from the seed and result ids."""
    weight = when(is_discrepancy(), DISCREPANCY_SAMPLE_WEIGHT).otherwise(
        MATCH_SAMPLE_WEIGHT
    )
    uniform = deterministic_uniform(seed, "audit", "result_id")
    # The first predicate uses only the id, so Spark pushes it down to the change log before any
    # shuffle.
    return results.filter(
        (uniform * DISCREPANCY_SAMPLE_WEIGHT < 1) & (uniform * weight < 1)
    ).select(
        "result_id",
        "reference_date",
        "transaction_id",
        "merchant_id",
        "category",
        weight.alias("sample_weight"),
    )
