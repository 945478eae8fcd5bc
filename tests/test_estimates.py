"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from settlekit import Table
from settlekit.plans import finance, operations
from settlekit.plans.reference_sql import with_shared_ctes
from settlekit.reports.estimates import activity_between
from tests.oracle import run_query, collect_sorted_rows


@pytest.fixture(params=["awkward", "large"])
def source(request, awkward_dir, data_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def test_quantiles_are_within_rank_error(spark, source):
    sql = """
        SELECT date_trunc('month', created_date)::DATE, currency, primary_cnae,
               list(amount ORDER BY amount)
        FROM transactions LEFT JOIN merchants USING (merchant_id)
        WHERE status = 'COMPLETED' GROUP BY ALL
    """
    amounts_by_group = {
        tuple(group): amounts
        for *group, amounts in run_query(source, with_shared_ctes(sql))
    }
    estimates = collect_sorted_rows(finance.approx_amount_quantiles(spark, source))
    assert len(estimates) == 3 * len(amounts_by_group)
    for *group, percentile, group_size, estimate in estimates:
        amounts = amounts_by_group[tuple(group)]
        assert group_size == len(amounts) and estimate in amounts
        assert (
            bisect_left(amounts, estimate)
            <= (percentile / 100 + 0.002) * group_size + 1
        )
        assert (
            bisect_right(amounts, estimate)
            >= (percentile / 100 - 0.002) * group_size - 1
        )


def test_distinct_counts_are_within_five_percent(spark, source, out):
    sql = """
        SELECT day, days, count(*), count(DISTINCT merchant_id), count(DISTINCT transaction_id)
        FROM (SELECT DISTINCT reference_date AS day, unnest([1, 7, 30]) AS days FROM settlements)
        JOIN settlements ON day - reference_date BETWEEN 0 AND days - 1 GROUP BY ALL
    """
    exact_counts = {
        (day, window_days): counts
        for day, window_days, *counts in run_query(source, with_shared_ctes(sql))
    }
    estimates = collect_sorted_rows(finance.approx_active_counts(spark, source, out))
    assert len(estimates) == len(exact_counts)
    for day, window_days, line_count, *distinct_counts in estimates:
        assert line_count == exact_counts[day, window_days][0]
        assert distinct_counts == pytest.approx(
            exact_counts[day, window_days][1:], rel=0.05, abs=2
        )

    sketches_df = Table(spark, f"{out}/daily_activity_sketches").read()
    [weekly_counts] = collect_sorted_rows(
        activity_between(sketches_df, date(2025, 5, 3), date(2025, 5, 9))
    )
    assert weekly_counts == pytest.approx(exact_counts[date(2025, 5, 9), 7], rel=0.05)


def test_heavy_hitters_include_all_frequent_merchants_and_exclude_rare_ones(
    spark, source
):
    sql = """
        SELECT category, merchant_id, count(*), sum(count(*)) OVER (PARTITION BY category)
        FROM effective_results WHERE category <> 'MATCHED' AND merchant_id IS NOT NULL
        GROUP BY category, merchant_id
    """
    heavy_hitters = collect_sorted_rows(
        operations.approx_discrepancy_heavy_hitters(spark, source)
    )
    estimates = {
        (category, merchant): counts for category, merchant, *counts in heavy_hitters
    }
    for category, merchant, count, total in run_query(source, with_shared_ctes(sql)):
        if (category, merchant) in estimates:
            estimate, reported_total = estimates.pop((category, merchant))
            assert reported_total == total and count >= 0.005 * total
            assert abs(estimate - count) <= 0.005 * total
        else:
            assert count < 0.01 * total
    assert heavy_hitters and not estimates
