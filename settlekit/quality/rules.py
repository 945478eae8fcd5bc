"""Row-level data quality rules that either fail a load or produce a warning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from settlekit.domain import (
    CATEGORIES,
    MATCHED,
    MISMATCHED,
    TRANSACTION_STATUSES,
    UNRECONCILED_INTERNAL,
    UNRECONCILED_PROCESSOR,
)
from settlekit.errors import QualityError
from settlekit.functions.measures import has_category
from settlekit.functions.times import utc_date
from settlekit.operators.frames import union_all
from settlekit.operators.matching import amounts_match
from settlekit.operators.merchants import with_registered_flag
from settlekit.operators.runs import with_run_details
from settlekit.operators.skew import HotKeys, with_group_aggregates
from settlekit.storage.tables import Check

STOP = "STOP"
WARN = "WARN"


@dataclass(frozen=True)
class Rule:
    """A data quality rule. Rows in `population` fail it when `violated` is true."""

    name: str
    population: str
    violated: Column
    severity: str = WARN


def build_rule_populations(
    transactions: DataFrame,
    merchants: DataFrame,
    results: DataFrame,
    runs: DataFrame,
    settlements: DataFrame,
    hot_references: HotKeys | None = None,
) -> dict[str, DataFrame]:
    """Build the DataFrames to validate, enriched with the lookups and aggregates the rules need."""
    return {
        "transactions": with_registered_flag(transactions, merchants),
        "results": with_run_details(results, runs),
        "settlements": with_group_aggregates(
            settlements,
            ["processor_reference"],
            hot_references,
            reference_uses=count("processor_reference"),
        ),
    }


def standard_rules() -> list[Rule]:
    """Return the default data quality rules.

    Values that reports cannot interpret fail the load; incorrect or missing values only warn.
    """
    merchant = col("merchant_id")
    internal = col("internal_amount")
    processor = col("processor_amount")
    invalid_null_pattern = (
        internal.isNull() != has_category(UNRECONCILED_PROCESSOR)
    ) | (processor.isNull() != has_category(UNRECONCILED_INTERNAL))
    misclassified = (has_category(MATCHED) & ~amounts_match()) | (
        has_category(MISMATCHED) & amounts_match()
    )
    incorrect_difference = ~col("difference").eqNullSafe(F.abs(internal - processor))
    return [
        Rule("merchant_null", "transactions", merchant.isNull()),
        Rule(
            "merchant_unknown",
            "transactions",
            merchant.isNotNull() & ~col("is_registered"),
        ),
        Rule(
            "status_unknown",
            "transactions",
            ~col("status").isin(*TRANSACTION_STATUSES),
            STOP,
        ),
        Rule("amount_not_positive", "transactions", col("amount") <= 0),
        Rule("run_unknown", "results", col("run_status").isNull()),
        Rule("category_unknown", "results", ~col("category").isin(*CATEGORIES), STOP),
        Rule("null_pattern", "results", invalid_null_pattern),
        Rule("difference_wrong", "results", incorrect_difference),
        Rule("tolerance_wrong", "results", misclassified),
        Rule("reference_shared", "settlements", col("reference_uses") > 1),
        Rule(
            "misfiled", "settlements", utc_date("settled_at") != col("reference_date")
        ),
    ]


def evaluate_rules(rules: Sequence[Rule], rows: Mapping[str, DataFrame]) -> DataFrame:
    """Count the violations of every rule, in one pass over each population."""
    reports = []
    for population in dict.fromkeys(rule.population for rule in rules):
        rule_metrics = [
            struct(
                lit(rule.name).alias("rule_name"),
                lit(rule.severity).alias("severity"),
                count("*").alias("checked"),
                count_if(rule.violated).alias("violations"),
            )
            for rule in rules
            if rule.population == population
        ]
        aggregated = rows[population].agg(array(*rule_metrics).alias("lines"))
        reports.append(aggregated.select(inline("lines")))
    return union_all(reports)


def enforce_rules(report: DataFrame) -> None:
    """Raise QualityError if the report contains violations of any STOP rule."""
    failed = report.filter(
        (col("severity") == STOP) & (col("violations") > 0)
    ).collect()
    if failed:
        raise QualityError(
            ", ".join(f"{row.rule_name}: {row.violations} rows" for row in failed)
        )


def find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    counts = rows.groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.filter(col("row_count") > 1)


def count_unique(rows: DataFrame, *keys: str) -> int:
    """Return the row count, raising QualityError if there are duplicate keys.

    Key hashes are checked first, so the full keys are only shuffled if a duplicate hash is found.
    """
    per_hash = rows.groupBy(xxhash64(*keys)).count()
    row_count, hash_count = per_hash.agg(zeroifnull(F.sum("count")), count("*")).first()
    if row_count > hash_count and (
        duplicate := find_duplicate_keys(rows, *keys).first()
    ):
        raise QualityError(f"duplicate key: {duplicate.asDict()}")
    return row_count


def unique_key_check(*keys: str) -> Check:
    """Build a pre-publish check that enforces key uniqueness."""
    return lambda rows: count_unique(rows, *keys)
