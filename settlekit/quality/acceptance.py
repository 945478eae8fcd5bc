"""Dataset-level acceptance checks on the raw rows of a delivery."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from settlekit.domain import INSERT, REVERSED, UNRECONCILED_PROCESSOR, UPDATE
from settlekit.functions.measures import has_category, has_status, sum_or_zero
from settlekit.operators.changes import is_op
from settlekit.operators.frames import union_all
from settlekit.quality.controls import check_category_distribution
from settlekit.quality.profiles import formatting_defects
from settlekit.sources.layouts import EXTRACT_PREFIX, TRANSACTION_EXTRACTS


def _count_violations(rows: DataFrame, **checks: Column) -> DataFrame:
    counts = rows.agg(
        *[count.cast("bigint").alias(name) for name, count in checks.items()]
    )
    return counts.unpivot([], list(checks), "check_name", "violations")


def _check_referential_integrity(
    changes: DataFrame, lines: DataFrame, results: DataFrame
) -> DataFrame:
    """Count false orphans and orphan reversals using a single aggregation by transaction ID."""
    sources = {
        "known": changes,
        "called_unknown": results.filter(has_category(UNRECONCILED_PROCESSOR)),
        "reversed": lines.filter(has_status(REVERSED)),
    }
    tagged_ids = union_all(
        df.select("transaction_id", lit(1).alias(name)) for name, df in sources.items()
    )
    id_counts = (
        tagged_ids.filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(*[F.count(name).alias(name) for name in sources])
    )
    is_known = col("known") > 0
    return _count_violations(
        id_counts,
        false_orphans=sum_or_zero(when(is_known, col("called_unknown"))),
        orphan_reversals=sum_or_zero(when(~is_known, col("reversed"))),
    )


def run_acceptance_checks(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with its violation count. A failed check doesn't block the others."""
    first_extract, second_extract = (
        sources[name] for name in TRANSACTION_EXTRACTS.values()
    )
    changes = union_all(
        df for name, df in sources.items() if name.startswith(EXTRACT_PREFIX)
    )
    lines = sources["settlement_rows"]
    results = sources["reconciliation_results"]
    has_expected_drift = "payment_method" in set(second_extract.columns) - set(
        first_extract.columns
    )
    non_empty_sources = union_all(df.select(lit(1)).limit(1) for df in sources.values())
    is_out_of_bounds = col("lower_bound").isNotNull() & ~col("within_bounds")
    defects = formatting_defects()
    checks = [
        _count_violations(non_empty_sources, empty_sources=len(sources) - F.count("*")),
        _count_violations(
            changes,
            schema_drift=lit(0 if has_expected_drift else 1),
            null_merchants=count_if(col("merchant_id").isNull()),
        ),
        _count_violations(
            check_category_distribution(results),
            category_mix=count_if(is_out_of_bounds),
        ),
        _count_violations(
            sources["reconciliation_runs"],
            run_balance=F.abs(count_if(is_op(INSERT)) - count_if(is_op(UPDATE))),
        ),
        _count_violations(
            lines,
            missing_z=count_if(defects["missing_z"]),
            comma_amounts=count_if(defects["comma_amount"]),
            merchant_case=count_if(defects["merchant_case"]),
        ),
        _check_referential_integrity(changes, lines, results),
    ]
    return union_all(checks).withColumn("passed", col("violations") == 0)
