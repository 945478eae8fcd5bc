"""Modeling jobs: discrepancy risk scoring, volume forecasting and merchant anomaly detection."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from settlekit.books import Books
from settlekit.domain import DEFAULT_MATCH_RULE
from settlekit.functions.times import date_literal
from settlekit.models import anomalies, forecast
from settlekit.models.risk import RiskModel, evaluate_scores
from settlekit.operators.matching import with_match_flag
from settlekit.operators.merchants import with_merchant_details
from settlekit.storage.scratch import materialize, output_folder
from settlekit.storage.tables import Release, Table

log = logging.getLogger(__name__)


def discrepancy_risk_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2025, 5, 1),
) -> DataFrame:
    """Score transactions created on or after `score_from` by their risk of not being matched.

    The model is trained only on transactions whose match windows closed before that date, then
    saved and reloaded for scoring. Scored transactions whose windows have since closed also get
    a ground-truth `label`, which is used to compute and store evaluation metrics.
    """
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    created_date = col("created_date")
    transactions = books.transactions.select(
        "transaction_id", "merchant_id", "amount", "currency", "status", "created_date"
    )
    outcomes = with_match_flag(
        transactions, books.valid_lines, hot_ids=books.hot_settled_ids
    )
    labelled = materialize(
        with_merchant_details(outcomes, books.merchants, "primary_cnae")
        .withColumn("label", (~col("is_matched")).cast("int"))
        .drop("amount", "is_matched")
    )

    training_cutoff = DEFAULT_MATCH_RULE.window_start(score_from - timedelta(1))
    with Release(spark, f"{out}/risk_model").replacement(model="") as model_dir:
        RiskModel.fit(labelled.filter(created_date <= training_cutoff)).save(model_dir)

    scored = RiskModel.load(spark, model_dir).score(
        labelled.filter(created_date >= score_from)
    )
    is_window_closed = created_date + DEFAULT_MATCH_RULE.window_days <= date_literal(
        books.latest_date
    )
    label = when(is_window_closed, col("label")).alias("label")
    scores_table = Table(spark, f"{out}/risks")
    scores_table.overwrite(scored.select("transaction_id", created_date, label, "risk"))
    metrics_table = Table(spark, f"{out}/risk_quality").overwrite(
        evaluate_scores(scores_table.read())
    )
    log.info("risk model quality: %s", metrics_table.read().first().asDict())
    return scores_table.read()


def volume_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2025, 5, 18),
    days: int = 14,
) -> DataFrame:
    """Forecast each merchant's daily completed volume, using only data before `first_date`.

    Also writes the forecast errors against any actuals available for the forecast horizon.
    """
    out = output_folder(spark, output_dir)
    actuals = forecast.aggregate_daily_series(
        Books(spark, source_dir).completed_transactions
    )
    table = Table(spark, f"{out}/volume_forecast")
    predictions = table.overwrite(forecast.forecast(actuals, first_date, days)).read()
    errors = forecast.forecast_errors(predictions, actuals, first_date, days)
    Table(spark, f"{out}/volume_forecast_errors").overwrite(errors)
    return predictions


def merchant_anomaly_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a baseline profile per merchant and rank all merchant-days by deviation from it."""
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    daily_metrics = materialize(
        anomalies.aggregate_merchant_days(books.transactions, books.valid_lines)
    )
    profiles_table = Table(spark, f"{out}/merchant_profiles")
    profiles_table.overwrite(anomalies.fit_profiles(daily_metrics, books.merchants))
    return anomalies.rank_anomalous_days(daily_metrics, profiles_table.read())
