"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
)

from settlekit.domain import COMPLETED
from settlekit.functions.measures import has_status, is_discrepancy, sum_columns
from settlekit.functions.times import month_start
from settlekit.operators.merchants import with_merchant_details

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# Items tracked by the frequency sketch per potential heavy hitter. This keeps the error below
# one fifth of the share threshold.
TRACKED_PER_FREQUENT_ITEM = 20


def amount_quantiles(
    transactions: DataFrame, merchants: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of completed transaction amounts per month, currency and industry."""
    keys = ["month_start", "currency", "primary_cnae"]
    fractions = [percent / 100 for percent in percentiles]
    aggregated = (
        with_merchant_details(
            transactions.filter(has_status(COMPLETED)), merchants, "primary_cnae"
        )
        .withColumn("month_start", month_start("created_date"))
        .groupBy(*keys)
        .agg(
            count("*").alias("transaction_count"),
            percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("amounts"),
        )
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    exploded = aggregated.select(
        "*", explode(by_percentile).alias("percentile_no", "amount")
    )
    return exploded.select(*keys, "percentile_no", "transaction_count", "amount")


def daily_activity_sketches(settlements: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches (a few KB each) for distinct counts over any dates."""
    return settlements.groupBy("reference_date").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("merchant_id", DISTINCT_SKETCH_BITS).alias("merchant_sketch"),
        hll_sketch_agg("transaction_id", DISTINCT_SKETCH_BITS).alias(
            "transaction_sketch"
        ),
    )


def _merged_sketch_aggregates() -> list[Column]:
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(f"{name}_estimate")
        for name in ("merchant", "transaction")
    ]
    return [*sum_columns("line_count"), *estimates]


def activity_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Count lines and estimate distinct merchants and transactions for an inclusive date range."""
    return sketches.filter(col("reference_date").between(start, end)).agg(
        *_merged_sketch_aggregates()
    )


def trailing_activity(sketches: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Count lines and estimate distinct merchants and transactions over trailing windows.

    For each length in `window_days`, one window ends on each date in `sketches`.
    """
    day = col("reference_date")
    return (
        sketches.withColumn("period_days", explode(lit(list(window_days))))
        .withColumn(
            "period_end", explode(sequence(day, day + (col("period_days") - 1)))
        )
        .groupBy("period_end", "period_days")
        .agg(*_merged_sketch_aggregates(), F.max(day).alias("last_sketched"))
        .filter(col("last_sketched") == col("period_end"))
        .drop("last_sketched")
        .withColumnRenamed("period_end", "reference_date")
    )


def discrepancy_heavy_hitters(results: DataFrame, min_share: float) -> DataFrame:
    """Return merchants that account for at least `min_share` of a discrepancy category.

    Counts are approximate, so merchants below `min_share` may appear, but none below half of it.
    """
    max_items_tracked = round(TRACKED_PER_FREQUENT_ITEM / min_share)
    top_merchants = call_function(
        "approx_top_k",
        col("merchant_id"),
        lit(round(2 / min_share)),
        lit(max_items_tracked),
    )
    return (
        results.filter(is_discrepancy() & col("merchant_id").isNotNull())
        .groupBy("category")
        .agg(top_merchants.alias("frequent"), count("*").alias("category_total"))
        .select("category", inline("frequent"), "category_total")
        .withColumnsRenamed({"item": "merchant_id", "count": "count_estimate"})
        .filter(col("count_estimate") >= 0.75 * min_share * col("category_total"))
    )
