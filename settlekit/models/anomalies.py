"""Detect days on which a merchant's activity deviates from its baseline.

Four signals are monitored: payment count, amount mismatch rate, reversal rate and settlement
delay. Baselines are leave-one-out: each day is compared with the merchant's *other* days, so an
incident cannot mask itself. Sparse histories are shrunk toward the industry average. Deviations
are deviance residuals, which can be interpreted like z-scores even for small counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from settlekit.domain import REVERSED, SETTLEMENT_ORDER, DEFAULT_MATCH_RULE
from settlekit.functions.labels import first_matching_label
from settlekit.functions.measures import has_status, sum_columns
from settlekit.functions.times import HOUR, seconds_between
from settlekit.operators.calendars import fill_missing_dates
from settlekit.operators.frames import prefix_columns
from settlekit.operators.merchants import with_merchant_details
from settlekit.operators.skew import lookup, with_running_values
from settlekit.storage.scratch import materialize

MEASURES = (
    "transaction_count",
    "settled",
    "mismatches",
    "reversals",
    "delay",
    "delay_squared",
)
SIGNALS = ("volume", "mismatch", "reversal", "delay")

# Weight of the industry prior, as an equivalent number of the merchant's own settled payments.
INDUSTRY_PRIOR_WEIGHT = 30

# The L2 norm of four independent standard normal signals exceeds this about once in 1,000 days.
ANOMALY_THRESHOLD = 4.3


def aggregate_merchant_days(
    transactions_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Aggregate the measures by merchant and creation date. Delays are in log1p(hours)."""
    outcomes_df = lines_df.groupBy("transaction_id").agg(
        F.min(struct(*SETTLEMENT_ORDER, "amount")).alias("first"),
        bool_or(has_status(REVERSED)).alias("is_reversed"),
    )
    delay_hours = seconds_between("created_at", col("first.settled_at")) / HOUR
    log_delay = log1p(when(delay_hours < 0, 0).otherwise(delay_hours))
    is_mismatch = ~DEFAULT_MATCH_RULE.agree(col("amount"), col("first.amount"))
    return (
        transactions_df.filter(col("merchant_id").isNotNull())
        .join(outcomes_df, "transaction_id", "left")
        .groupBy("merchant_id", col("created_date").alias("business_date"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count("first").alias("settled"),
            count_if(is_mismatch).alias("mismatches"),
            count_if("is_reversed").alias("reversals"),
            zeroifnull(F.sum(log_delay)).alias("delay"),
            zeroifnull(F.sum(log_delay * log_delay)).alias("delay_squared"),
        )
    )


def fit_profiles(daily_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Build each merchant's baseline profile: first date, own totals and industry totals."""
    totals_df = daily_df.groupBy("merchant_id").agg(
        F.min("business_date").alias("first_date"), *sum_columns(*MEASURES)
    )
    enriched_df = with_merchant_details(totals_df, merchants_df, "primary_cnae")
    merchant_totals_df = materialize(enriched_df.fillna({"primary_cnae": "UNKNOWN"}))
    industry_totals_df = merchant_totals_df.groupBy("primary_cnae").agg(
        *sum_columns(*MEASURES)
    )
    return lookup(
        merchant_totals_df.select(
            "merchant_id",
            "primary_cnae",
            "first_date",
            *prefix_columns("own", *MEASURES),
        ),
        industry_totals_df.select(
            "primary_cnae", *prefix_columns("industry", *MEASURES)
        ),
        "primary_cnae",
    )


def _half_poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return half the Poisson deviance of an observed count."""
    log_term = when(observed > 0, observed * log(observed / expected)).otherwise(0)
    return log_term - (observed - expected)


def _deviance_residual(half_deviance: Column, direction: Column) -> Column:
    return signum(direction) * sqrt(2 * greatest(half_deviance, lit(0.0)))


def _baseline_rate(measure: str) -> Column:
    """Return the leave-one-day-out mean per settled payment, shrunk toward the industry rate."""
    industry_rate = (col(f"industry_{measure}") + 0.5) / (col("industry_settled") + 1)
    baseline_total = col(f"own_{measure}") - col(measure)
    baseline_settled = col("own_settled") - col("settled")
    return (baseline_total + INDUSTRY_PRIOR_WEIGHT * industry_rate) / (
        baseline_settled + INDUSTRY_PRIOR_WEIGHT
    )


def _rate_residual(measure: str) -> Column:
    observed = col(measure)
    trials = col("settled")
    expected = trials * col(f"usual_{measure}")
    half_deviance = _half_poisson_deviance(observed, expected) + _half_poisson_deviance(
        trials - observed, trials - expected
    )
    return _deviance_residual(half_deviance, observed - expected)


def _clip_if_incomplete(residual: Column) -> Column:
    """Clip negative residuals to 0 on days that may still get late settlements and reversals."""
    return when(col("is_open") & (residual < 0), 0.0).otherwise(residual)


def _with_expectations(daily_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Zero-fill missing days since each merchant's first date and add expected values.

    Expected volume scales with overall volume, so weekends and growth are not flagged.
    """
    totals_df = daily_df.groupBy("business_date").agg(
        F.sum("transaction_count").alias("volume")
    )
    volume = zeroifnull("volume")
    date_desc_window = Window.orderBy(desc("business_date"))
    calendar_df = materialize(
        fill_missing_dates(totals_df, "business_date").select(
            "business_date",
            volume.alias("business_today"),
            F.sum(volume).over(date_desc_window).alias("business_since"),
            F.max("business_date").over(date_desc_window).alias("last_date"),
        )
    )
    # Both broadcasts stay small because the calendar has only one row per date.
    first_dates_df = calendar_df.withColumnRenamed("business_date", "first_date").drop(
        "business_today"
    )
    filled_df = (
        profiles_df.join(broadcast(first_dates_df), "first_date")
        .withColumn("business_date", explode(sequence("first_date", "last_date")))
        .join(
            broadcast(calendar_df.select("business_date", "business_today")),
            "business_date",
        )
        .join(daily_df, ["merchant_id", "business_date"], "left")
        .fillna(0, list(MEASURES))
    )
    merchant_volume = col("transaction_count")
    total_volume = col("business_today")
    share = try_divide(
        col("own_transaction_count") - merchant_volume + 0.5,
        col("business_since") - total_volume,
    )
    return filled_df.withColumns(
        {
            "expected_count": coalesce(share * total_volume, merchant_volume),
            "is_open": DEFAULT_MATCH_RULE.in_window("business_date", "last_date"),
            **{f"usual_{measure}": _baseline_rate(measure) for measure in MEASURES[2:]},
        }
    )


def rank_anomalous_days(daily_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Compute four residuals per merchant day and rank by their combined `score`, descending."""
    count = col("transaction_count")
    settled = col("settled")
    # Floor the expectation at 1 on active days so a low-volume merchant's single payment is normal.
    expected = greatest("expected_count", least(count, lit(1)))
    delay_variance = greatest(
        col("usual_delay_squared") - col("usual_delay") ** 2, lit(0.01)
    )
    excess_delay = col("delay") - settled * col("usual_delay")
    residuals = {
        "volume": _deviance_residual(
            _half_poisson_deviance(count, expected), count - expected
        ),
        "mismatch": _rate_residual("mismatches"),
        "reversal": _clip_if_incomplete(_rate_residual("reversals")),
        "delay": _clip_if_incomplete(
            zeroifnull(try_divide(excess_delay, sqrt(settled * delay_variance)))
        ),
    }
    score = sqrt(sum(col(f"{name}_z") ** 2 for name in SIGNALS))
    max_abs_z = greatest(*[F.abs(f"{name}_z") for name in SIGNALS])
    main_signal = first_matching_label(
        **{name: F.abs(f"{name}_z") == max_abs_z for name in SIGNALS}
    )
    scored_df = (
        _with_expectations(daily_df, profiles_df)
        .select(
            "merchant_id",
            "business_date",
            "transaction_count",
            F.round("expected_count", 4).alias("expected_count"),
            "mismatches",
            "reversals",
            F.round(expm1(try_divide("delay", settled)), 4).alias(
                "typical_delay_hours"
            ),
            *[F.round(residuals[name], 4).alias(f"{name}_z") for name in SIGNALS],
        )
        .withColumns({"score": F.round(score, 4), "main_signal": main_signal})
        .withColumn("is_anomaly", col("score") >= ANOMALY_THRESHOLD)
    )
    # A global ranking is a single hot key, so rank it in slices like any other skewed group.
    single_group_df = materialize(scored_df).withColumn("group", lit(0))
    sort_order = [desc("score"), "merchant_id", "business_date"]
    return with_running_values(
        single_group_df, ["group"], sort_order, totals={"rank_no": lit(1)}
    ).drop("group")
