"""Forecast daily payment volume per merchant.

Most merchants have too few payments to estimate weekly seasonality or a trend, so the forecast is
top-down. Overall volume is modeled as a linear trend times a day-of-week factor. Each series (a
merchant and currency pair) is allocated a share of that volume, valued at its robust mean amount.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    greatest,
    hypot,
    lit,
    log,
    posexplode,
    try_divide,
    zeroifnull,
)

from settlekit.functions.measures import sum_columns
from settlekit.operators.frames import union_all
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import materialize

SERIES_KEYS = ("merchant_id", "currency")

# Half-life of the exponential decay weights used for the trend and each series' share.
HALF_LIFE_DAYS = 60

# Shrink the trend slope toward zero with a prior equivalent to this many days of flat volume.
FLAT_PRIOR_DAYS = 21

# A series' largest amount is nearly unchanged up to this multiple of its typical amount, and
# increasingly damped beyond it.
TICKET_SCALE = 10


def project_totals(
    count_by_date: Mapping[date, int], start: date, horizon_days: int
) -> list[float]:
    """Forecast daily totals for `horizon_days` days from `start`, given the earlier daily counts.

    Uses the full history, weighted toward recent dates. The slope is estimated within each day
    of the week to control for weekly seasonality.
    """
    if not count_by_date:
        return [0.0] * horizon_days
    day_offsets = np.arange((min(count_by_date) - start).days, 0)
    counts = np.zeros(len(day_offsets))
    counts[[(day - start).days for day in count_by_date]] = list(count_by_date.values())
    weights = 0.5 ** (-day_offsets / HALF_LIFE_DAYS)

    def sum_by_weekday(values: np.ndarray) -> np.ndarray:
        return np.bincount(day_offsets % 7, weights * values, 7)

    centered_offsets = (
        day_offsets
        - sum_by_weekday(day_offsets)[day_offsets % 7]
        / sum_by_weekday(np.ones(len(day_offsets)))[day_offsets % 7]
    )
    slope = (
        (weights * centered_offsets)
        @ counts
        / (weights @ centered_offsets**2 + FLAT_PRIOR_DAYS**3 / 12)
    )
    intercept = np.average(counts - slope * day_offsets, weights=weights)
    weekday_factors = (sum_by_weekday(counts) + 1) / (
        sum_by_weekday((intercept + slope * day_offsets).clip(min=0)) + 1
    )
    future_offsets = np.arange(horizon_days)
    return (
        (intercept + slope * future_offsets).clip(min=0)
        * weekday_factors[future_offsets % 7]
    ).tolist()


def aggregate_daily_series(transactions_df: DataFrame) -> DataFrame:
    """Materialize the count, total amount and max amount per series and date in scratch storage."""
    return materialize(
        transactions_df.filter(col("merchant_id").isNotNull())
        .groupBy(*SERIES_KEYS, "created_date")
        .agg(
            count("*").alias("count"),
            F.sum("amount").cast("double").alias("amount"),
            F.max("amount").cast("double").alias("largest"),
        )
    )


def _robust_mean_amount() -> Column:
    """Return a series' mean amount, damping the largest payment to limit one outlier's effect."""
    sum_excluding_max = col("amount") - col("largest")
    typical_amount = (sum_excluding_max + col("currency_ticket")) / col("history_count")
    scale = TICKET_SCALE * hypot(typical_amount, 0.01)
    damped_sum = sum_excluding_max + scale * asinh(col("largest") / scale)
    return greatest(damped_sum / col("history_count"), lit(0.0))


def forecast(daily_df: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Forecast each series' count and amount for `horizon_days` days from data before `start`."""
    history_df = daily_df.filter(col("created_date") < start)
    count_by_date = dict(history_df.groupBy("created_date").sum("count").collect())
    totals = project_totals(count_by_date, start, horizon_days)

    recency_weight = F.pow(0.5, datediff(lit(start), "created_date") / HALF_LIFE_DAYS)
    series_df = materialize(
        history_df.groupBy(*SERIES_KEYS).agg(
            F.sum("count").alias("history_count"),
            F.sum(col("count") * recency_weight).alias("weight"),
            F.sum("amount").alias("amount"),
            F.max("largest").alias("largest"),
        )
    )
    # Good-Turing: use single-payment series to estimate the share of payments from unseen series.
    known_share = 1 - count_if(col("history_count") == 1) / (F.sum("history_count") + 1)
    share = (
        col("weight") * series_df.agg(try_divide(known_share, F.sum("weight"))).scalar()
    )
    mean_amount = greatest(col("amount") / col("history_count"), lit(0.01))
    currency_means_df = series_df.groupBy("currency").agg(
        exp(avg(log(mean_amount))).alias("currency_ticket")
    )

    expected_count = zeroifnull(share * col("total"))
    return (
        lookup(series_df, currency_means_df, "currency")
        .select("*", posexplode(lit(totals)).alias("day_no", "total"))
        .select(
            *SERIES_KEYS,
            date_add(lit(start), "day_no").alias("forecast_date"),
            "history_count",
            expected_count.alias("expected_count"),
            (expected_count * _robust_mean_amount()).alias("expected_amount"),
        )
    )


def forecast_errors(
    forecast_df: DataFrame, daily_df: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Sum the absolute errors of each series' totals over the forecast horizon, by currency.

    Also reports the errors of a naive baseline that repeats the previous `horizon_days` days.
    """
    day_offset = datediff("created_date", lit(start))
    measures = ("count", "amount")
    dfs_by_source = {
        "model": forecast_df.withColumnsRenamed(
            {f"expected_{name}": name for name in measures}
        ),
        "naive": daily_df.filter(day_offset.between(-horizon_days, -1)),
        "actual": daily_df.filter(day_offset.between(0, horizon_days - 1)),
    }
    combined_df = union_all(
        df.select(
            *SERIES_KEYS, *[col(name).alias(f"{source}_{name}") for name in measures]
        )
        for source, df in dfs_by_source.items()
    )
    series_df = combined_df.groupBy(*SERIES_KEYS).agg(
        count("model_count").alias("forecasts"),
        *sum_columns(*combined_df.drop(*SERIES_KEYS).columns),
    )
    errors = [
        F.sum(F.abs(col(f"{source}_{name}") - col(f"actual_{name}"))).alias(
            f"{source}_{name}_error"
        )
        for name in measures
        for source in ("model", "naive")
    ]
    return (
        series_df.filter(col("forecasts") > 0)
        .groupBy("currency")
        .agg(
            count("*").alias("series_count"),
            *sum_columns("actual_count", "actual_amount"),
            *errors,
        )
    )
