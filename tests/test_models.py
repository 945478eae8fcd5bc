"""Tests for model accuracy on holdout data, data leakage, and edge-case histories."""

import math
import random
from datetime import date, timedelta

import pandas as pd
import pytest

from settlekit import Table
from settlekit.models.forecast import project_totals
from settlekit.plans import predictions
from settlekit.plans.reference_sql import with_shared_ctes
from tests.awkward import generate_edge_case_sources
from tests.builders import make_change, make_line, write_sources
from tests.oracle import assert_matches_sql, run_query, collect_sorted_rows

LABELS_SQL = """
    SELECT transaction_id, created_date,
           CASE WHEN created_date + 7 <= (FROM latest_day)
                THEN (transaction_id NOT IN (SELECT transaction_id FROM ledger
                                             WHERE category = 'MATCHED'))::INT END AS label
    FROM transactions WHERE created_date >= DATE '2025-05-01'
"""


def test_risk_model_meets_auc_and_calibration_thresholds(spark, data_dir, out):
    source = str(data_dir / "sf0.1")
    risks = predictions.discrepancy_risk_model(spark, source, out)
    assert_matches_sql(risks.drop("risk"), source, with_shared_ctes(LABELS_SQL))

    scored = risks.dropna().toPandas()
    ranks = scored.risk.rank()
    is_positive = scored.label == 1
    auc = (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert auc >= 0.57
    assert abs(scored.risk.mean() - is_positive.mean()) <= 0.05
    reported = Table(spark, f"{out}/risk_quality").read().first()
    assert reported.area_under_roc == pytest.approx(auc, abs=0.001)


def test_risk_model_does_not_leak_future_settlements(spark, awkward_dir, tmp_path):
    sources = generate_edge_case_sources(seed=7)
    april_rows = [
        row for row in sources["settlement_rows"] if "2025-04" in row["file_name"]
    ]
    april_source = write_sources(tmp_path, **sources | {"settlement_rows": april_rows})
    risks, risks_without_may = (
        collect_sorted_rows(
            predictions.discrepancy_risk_model(spark, source), "transaction_id", "risk"
        )
        for source in (awkward_dir, april_source)
    )
    assert risks and risks == risks_without_may
    assert all(0 <= risk <= 1 for _, risk in risks)


def test_forecast_beats_naive_two_week_baseline(spark, data_dir, out):
    source = str(data_dir / "sf0.1")
    series_keys = ["merchant_id", "currency"]
    forecast = predictions.volume_forecast(spark, source, out).toPandas()
    sql = """
        SELECT merchant_id, currency, created_date - DATE '2025-05-18', 1, amount::DOUBLE
        FROM transactions WHERE status = 'COMPLETED' AND merchant_id IS NOT NULL
        QUALIFY min(created_date) OVER (PARTITION BY merchant_id, currency) < DATE '2025-05-18'
    """
    paid = pd.DataFrame(
        run_query(source, with_shared_ctes(sql)),
        columns=[*series_keys, "day", "count", "amount"],
    )
    history_counts = paid[paid.day < 0].groupby(series_keys).size()
    assert len(forecast) == 14 * len(history_counts)
    assert forecast.groupby(series_keys).history_count.max().equals(history_counts)

    daily_actual = paid[paid.day >= 0].groupby("day").size().to_numpy()
    daily_forecast = forecast.groupby("forecast_date").expected_count.sum().to_numpy()
    assert abs(daily_actual - daily_forecast).sum() <= 0.12 * daily_actual.sum()

    errors = Table(spark, f"{out}/volume_forecast_errors").read()
    reported = errors.where("currency = 'BRL'").first()
    for measure in ("count", "amount"):
        predicted = forecast.groupby(series_keys)[f"expected_{measure}"].sum()
        actual, naive = (
            period.groupby(series_keys)[measure]
            .sum()
            .reindex(predicted.index)
            .fillna(0)
            for period in (
                paid[paid.day.between(0, 13)],
                paid[paid.day.between(-14, -1)],
            )
        )
        model_error, naive_error = (
            abs(estimate - actual)[:, "BRL"].sum() for estimate in (predicted, naive)
        )
        assert model_error < naive_error
        assert reported[f"model_{measure}_error"] == pytest.approx(model_error)
        assert reported[f"naive_{measure}_error"] == pytest.approx(naive_error)


def test_forecast_does_not_leak_holdout_data(spark, tmp_path):
    history = [
        make_change(1, -5.0, "2025-05-17T23:59:59"),
        make_change(2, 1e12, merchant_id="MERCH_2"),
    ]
    holdout = [
        make_change(number, created="2025-05-18T00:00:00") for number in range(3, 50)
    ]
    history_dir = write_sources(tmp_path / "before", transactions_batch_1=history)
    full_dir = write_sources(tmp_path / "after", transactions_batch_1=history + holdout)
    forecast, with_holdout = (
        collect_sorted_rows(predictions.volume_forecast(spark, path))
        for path in (history_dir, full_dir)
    )
    assert len(forecast) == 28 and forecast == with_holdout
    assert all(
        math.isfinite(value) and value >= 0 for row in forecast for value in row[-2:]
    )


def test_injected_anomalies_rank_first(spark, tmp_path):
    anomalies = {
        ("MERCH_0", 5): "volume",
        ("MERCH_1", 9): "volume",
        ("MERCH_2", 12): "mismatch",
        ("MERCH_3", 15): "reversal",
        ("MERCH_4", 14): "delay",
    }
    rng, changes, lines = random.Random(3), [], []
    for merchant in (f"MERCH_{number}" for number in range(12)):
        for day_no in range(1, 22):
            day = date(2025, 3, day_no)
            anomaly = anomalies.get((merchant, day_no))
            injected_counts = {("MERCH_0", 5): 80, ("MERCH_1", 9): 0}
            for _ in range(
                injected_counts.get((merchant, day_no), rng.randint(18, 24))
            ):
                number, settled_date = len(changes), day + timedelta(
                    6 if anomaly == "delay" else 1
                )
                is_mismatched = rng.random() < (0.7 if anomaly == "mismatch" else 0.04)
                is_reversed = rng.random() < (0.7 if anomaly == "reversal" else 0.02)
                changes.append(
                    make_change(number, created=f"{day}T09:00:00", merchant_id=merchant)
                )
                lines.append(
                    make_line(
                        number, "11.00" if is_mismatched else "10.00", str(settled_date)
                    )
                    | {"settled_at": f"{settled_date}T{rng.randrange(24):02}:00:00Z"}
                    | {"status": "REVERSED" if is_reversed else "SETTLED"}
                )
    # Apply an early cutoff so that only the fastest settlements are observed for the last day.
    observed_lines = [row for row in lines if row["settled_at"] < "2025-03-22T08"]
    source = write_sources(
        tmp_path, transactions_batch_1=changes, settlement_rows=observed_lines
    )
    ranked = (
        predictions.merchant_anomaly_model(spark, source).orderBy("rank_no").collect()
    )

    assert [row.rank_no for row in ranked] == list(range(1, 12 * 21 + 1))
    top_signals = {
        (row.merchant_id, row.business_date.day): row.main_signal for row in ranked[:5]
    }
    assert top_signals == anomalies
    assert 5 <= sum(row.is_anomaly for row in ranked) <= 7


def test_anomaly_scores_are_finite_on_edge_case_data(spark, awkward_dir):
    scores = collect_sorted_rows(
        predictions.merchant_anomaly_model(spark, awkward_dir), "score"
    )
    assert scores and all(math.isfinite(score) for (score,) in scores)


def test_inactive_merchant_is_scored_on_zero_volume_days(spark, tmp_path):
    active_changes = [
        make_change(day, created=f"2025-03-{day}T09:00:00") for day in range(10, 20)
    ]
    inactive_change = make_change(
        1, created="2025-03-12T09:00:00", merchant_id="MERCH_2"
    )
    source = write_sources(
        tmp_path, transactions_batch_1=[*active_changes, inactive_change]
    )
    daily_scores = predictions.merchant_anomaly_model(spark, source).where(
        "merchant_id = 'MERCH_2'"
    )
    counts = [
        count
        for _, count in collect_sorted_rows(
            daily_scores, "business_date", "transaction_count"
        )
    ]
    assert counts == [1] + [0] * 7


def test_project_totals_uses_full_history_and_handles_single_day():
    start = date(2025, 5, 18)
    constant_history = {start - timedelta(days_ago): 100 for days_ago in range(1, 301)}
    assert project_totals(constant_history, start, 7) == pytest.approx([100] * 7)
    history_with_spike = constant_history | {start - timedelta(250): 5_000}
    assert project_totals(history_with_spike, start, 7) != pytest.approx([100] * 7)
    assert project_totals({start - timedelta(1): 10}, start, 2) == pytest.approx(
        [10, 10]
    )
