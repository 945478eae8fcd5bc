"""Tests that compare reports on two small datasets with manually calculated results.

Each example specifies the columns to compare and the expected rows. Transaction IDs are written
as T1, T2 and so on, dates and timestamps omit the year, and a dash represents null.
"""

import hashlib
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timezone
from typing import NamedTuple

import pytest

from settlekit.cli import discover_jobs
from tests.builders import (
    make_change,
    make_line,
    make_merchant,
    result,
    run,
    make_uuid,
    write_sources,
)
from tests.oracle import collect_sorted_rows


def make_reconciliation_result(
    result_id: int,
    txn_no: int,
    category: str,
    internal_amount,
    processor_amount,
    **overrides,
) -> dict:
    """Build a reconciliation result whose run ID is the first digit of the two-digit result ID."""
    amounts = {"internal_amount": internal_amount, "processor_amount": processor_amount}
    record = result(
        result_id,
        result_id // 10,
        category,
        transaction_id=make_uuid(txn_no),
        **amounts,
    )
    difference = internal_amount and round(abs(internal_amount - processor_amount), 2)
    return (
        record
        | {"difference": difference, "_timestamp": "2025-03-02T02:10:00+00:00"}
        | overrides
    )


def partner_entry(
    entry_id: int, event_kind: str, amount_minor: int, payment_uuid: str | None
) -> dict:
    return {
        "entry_id": entry_id,
        "payment_uuid": payment_uuid,
        "seller_code": "merch_1",
        "amount_minor": amount_minor,
        "currency_number": 986,
        "event_time": datetime(2025, 3, 5, tzinfo=timezone.utc),
        "event_kind": event_kind,
    }


# T1 is matched and reversed, T2 is underpaid, T3 is replayed and never settled, T4 has a null
# merchant and settles late, T5 is deleted, T6 failed, and T9 is an orphan reversal.
MARCH_SOURCES = {
    "transactions_batch_1": [
        make_change(1, 100.0, "2025-03-01T12:00:00"),
        make_change(2, 50.0, "2025-03-01T12:00:00", status="PENDING"),
        make_change(2, 50.0, "2025-03-01T12:00:00", op="U", at="2025-03-02T09:00:00"),
        make_change(3, 30.0, "2025-03-02T12:00:00", merchant_id="MERCH_2"),
        make_change(3, 30.0, "2025-03-02T12:00:00", merchant_id="MERCH_2", id=33),
        make_change(4, 20.0, "2025-03-01T12:00:00", merchant_id=None),
        make_change(5, 5.0, "2025-03-02T12:00:00"),
    ],
    "transactions_batch_2": [
        make_change(5, 5.0, "2025-03-02T12:00:00", op="D", at="2025-05-02T00:00:00"),
        make_change(
            6, 0.1, "2025-03-04T12:00:00", merchant_id="MERCH_2", status="FAILED"
        )
        | {"payment_method": "pix"},
    ],
    "settlement_rows": [
        make_line(1, "100.01", "2025-03-02"),
        make_line(2, "48,00", "2025-03-02"),
        make_line(
            1, "100.01", "2025-03-04", status="REVERSED", processor_reference="REF-1R"
        ),
        make_line(9, "7.00", "2025-03-04", status="REVERSED"),
        make_line(4, "20.00", "2025-03-10", merchant_id="MERCH_2"),
        make_line(8, "?", "2025-03-04"),
    ],
    "reconciliation_runs": [
        run(1, "2025-03-02", "IN_PROGRESS", op="I"),
        run(1, "2025-03-02", total_transactions=2),
        run(2, "2025-03-02", total_transactions=2),
        run(3, "2025-03-04", "FAILED"),
        run(4, "2025-03-10"),
    ],
    "reconciliation_results": [
        make_reconciliation_result(11, 2, "MATCHED", 50.0, 50.0),
        make_reconciliation_result(
            11,
            2,
            "MISMATCHED",
            50.0,
            50.0,
            op="U",
            _timestamp="2025-03-02T03:10:00+00:00",
        ),
        make_reconciliation_result(21, 1, "MATCHED", 100.0, 100.01),
        make_reconciliation_result(22, 2, "MISMATCHED", 50.0, 48.0),
        make_reconciliation_result(31, 9, "UNRECONCILED_PROCESSOR", None, 7.0),
        make_reconciliation_result(
            41, 4, "UNRECONCILED_PROCESSOR", None, 20.0, merchant_id="MERCH_2"
        ),
    ],
    "enterprise_company": [
        make_merchant(1, trade_name="Old"),
        make_merchant(
            1, trade_name="Old", op="U", _timestamp="2025-03-05T00:00:00+00:00"
        ),
        make_merchant(
            1, trade_name="New", op="U", _timestamp="2025-03-10T00:00:00+00:00"
        ),
        make_merchant(
            2,
            trade_name="Other",
            tax_document="00.000.001/0002-00",
            primary_cnae="0222200",
        ),
    ],
    "partner_settlements": [
        partner_entry(1, "PAID", 20_000, "A" * 32),
        partner_entry(2, "REFUND", -3_000, "A" * 32),
        partner_entry(3, "FEE", -500, None),
        partner_entry(3, "FEE", -500, None),
    ],
}

# T1 has a split payout, T2 settles in another currency, T21 is an outlier, and T22 is charged twice.
EDGE_CASE_SOURCES = {
    "transactions_batch_1": [
        *(make_change(txn_no, 9.0 + txn_no) for txn_no in range(1, 21)),
        make_change(21, 1_000.0),
        make_change(22, 5.0, "2025-03-14T12:00:00", merchant_id="MERCH_2"),
        make_change(23, 5.0, "2025-03-14T12:02:00", merchant_id="MERCH_2"),
        make_change(24, 5.0, "2025-03-14T12:04:01", merchant_id="MERCH_2"),
        make_change(25, 40.0, "2025-04-30T12:00:00", merchant_id="MERCH_2"),
        make_change(26, 8.0, "2025-05-01T12:00:00", merchant_id="MERCH_2"),
    ],
    "settlement_rows": [
        make_line(1, "4.00"),
        make_line(1, "6.00"),
        make_line(2, "11.00", currency="USD"),
    ],
    "reconciliation_runs": [run(day, f"2025-03-0{day}") for day in (1, 2, 3, 5)],
    "reconciliation_results": [
        result(n, (1, 2, 3, 5)[n % 4], "MISMATCHED") for n in range(40)
    ],
}


class Example(NamedTuple):
    columns: str
    rows: list[str]
    where: str = "true"
    books: str = "march"


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


CATEGORY_COLUMNS = "matched mismatched unreconciled_processor unreconciled_internal"

EXAMPLES = {
    "daily_health": Example(
        f"reference_date result_count {CATEGORY_COLUMNS} discrepancy_rate merchants_affected",
        ["03-02 2 1 1 0 0 0.5 1", "03-10 1 0 0 1 0 1.0 1"],
    ),
    "discrepancy_trend": Example(
        "reference_date daily_rate trailing_rate prior_rate rate_change is_rising",
        ["03-08 - 0.5 - - -", "03-09 - - 0.5 - -", "03-10 1.0 1.0 0.5 0.5 True"],
        where="day(reference_date) >= 8",
    ),
    "run_health": Example(
        "reference_date run_count failed_runs longest_seconds uncovered_lines health",
        ["03-02 2 0 1800 0 OK", "03-03 0 0 - 0 NO_RUN", "03-04 1 1 - 3 INCOMPLETE"],
        where="day(reference_date) <= 4",
    ),
    "unsettled_aging": Example(
        "age_days status is_overdue transaction_count amount merchant_count",
        ["8 COMPLETED True 1 30.00 1", "6 FAILED False 1 0.10 1"],
    ),
    "overdue_transactions": Example(
        "transaction_id trade_name expected_by window_last_date hours_overdue window_closed",
        ["T3 Other 03-04T12:00 03-09 156 True"],
    ),
    "mismatch_worklist": Example(
        "reference_date rank_no transaction_id trade_name difference",
        ["03-02 1 T2 New 2.00"],
    ),
    "merchant_scorecard": Example(
        f"merchant_id {CATEGORY_COLUMNS} reversals discrepancy_rate amount_at_stake",
        [
            "MERCH_1 2 1 1 0 2 0.5 9.00",
            "MERCH_2 0 0 1 2 0 1.0 50.10",
            "- 0 0 0 1 0 1.0 20.00",
        ],
    ),
    "discrepancy_backlog": Example(
        "reference_date category raised cleared amount_differs backlog",
        ["03-02 MISMATCHED 1 0 1 1", "03-10 UNRECONCILED_PROCESSOR 1 1 0 0"],
    ),
    "rule_sensitivity": Example(
        f"window_name tolerance_amount {CATEGORY_COLUMNS}",
        ["1 0.00 0 2 3 3", "1 0.01 1 1 3 3", "NONE 0.00 1 3 1 2", "NONE 0.01 3 1 1 2"],
        where="window_name IN ('1', 'NONE') AND tolerance_amount <= 0.01",
    ),
    "settlement_lag_percentiles": Example(
        "merchant_id settled_count p50_seconds max_seconds share_within_48h",
        ["MERCH_1 2 90000 90000 1.0", "- 1 781200 781200 0.0"],
    ),
    "replayed_transactions": Example(
        "transaction_id insert_count first_id last_id amounts_differ has_delete",
        ["T3 2 3 33 False False"],
    ),
    "missing_merchant_recovery": Example(
        "transaction_id recovered_merchant_id merchants_named is_registered",
        ["T4 MERCH_2 1 True"],
    ),
    "false_processor_orphans": Example(
        "result_id transaction_id finding", ["41 T4 OUTSIDE_WINDOW"]
    ),
    "orphan_reversals": Example(
        "transaction_id amount was_deleted has_settled_line", ["T9 7.00 False False"]
    ),
    "late_settlements": Example(
        "transaction_id merchant_id lag_days within_tolerance only_filed_late",
        ["T4 MERCH_2 9 True False"],
    ),
    "amounts_out_of_bounds": Example(
        "transaction_id breach bounded_amount adjustment", ["T6 LOW 0.50 0.40"]
    ),
    "daily_volume": Example(
        "business_date internal_amount line_count gross_amount reversed_amount net_amount",
        [
            "03-01 170.00 0 0.00 0.00 0.00",
            "03-02 30.00 2 148.01 0.00 148.01",
            "03-04 0.00 2 7.00 107.01 -100.01",
            "03-10 0.00 1 20.00 0.00 20.00",
        ],
    ),
    "consolidated_volume": Example(
        "level_name month_start primary_cnae merchant_id line_count gross_amount net_amount",
        [
            "MERCHANT 03-01 0111301 MERCH_1 4 155.01 48.00",
            "MERCHANT 03-01 0222200 MERCH_2 1 20.00 20.00",
            "INDUSTRY 03-01 0111301 - 4 155.01 48.00",
            "INDUSTRY 03-01 0222200 - 1 20.00 20.00",
            "MONTH 03-01 - - 5 175.01 68.00",
            "CURRENCY - - - 5 175.01 68.00",
        ],
    ),
    "volume_bridge": Example(
        "*", ["03-01 BRL 200.10 50.10 0.01 -2.00 100.01 27.00 275.02"]
    ),
    "merchant_statement": Example(
        "merchant_id entry_no transaction_id movement balance",
        [
            "MERCH_1 1 T1 100.01 100.01",
            "MERCH_1 2 T2 48.00 148.01",
            "MERCH_1 3 T1 -100.01 48.00",
            "MERCH_1 4 T9 0.00 48.00",
            "MERCH_2 1 T4 20.00 20.00",
        ],
    ),
    "open_balance_rollforward": Example(
        "business_date opening_balance opened_amount cleared_amount closing_balance open_count",
        ["03-02 170.00 30.00 150.00 50.00 2", "03-10 50.00 0.00 20.00 30.00 1"],
        where="cleared_amount > 0",
    ),
    "merchant_concentration": Example(
        "merchant_id amount rank_no share cumulative_share",
        ["MERCH_1 150.00 1 0.833 0.833", "MERCH_2 30.00 2 0.167 1.0"],
    ),
    "payment_method_mix": Example(
        "method_label transaction_count completed_amount failure_rate match_rate",
        ["NOT_CAPTURED 4 200.00 0.0 0.25", "pix 1 0.00 1.0 0.0"],
    ),
    "month_close_restatements": Example(
        "transaction_id month_start change_kind closed_amount present_amount",
        ["T5 03-01 REMOVED 5.00 -"],
    ),
    "settlement_cohorts": Example(
        "cohort_date days_after cohort_size settled_count",
        ["03-01 0 3 0", "03-01 1 3 2", "03-01 9 3 3", "03-02 0 1 0", "03-02 1 1 0"],
        where="days_after NOT BETWEEN 2 AND 8",
    ),
    "partner_fee_summary": Example(
        "*", ["MERCH_1 03-01 BRL 1 5.00 1 200.00 30.00 165.00 0.025"]
    ),
    "processor_receipts": Example(
        "business_date processor line_count gross_amount fee_amount amount_due gross_share",
        [
            "03-02 MAIN 2 148.01 0.00 148.01 1.0",
            "03-04 MAIN 2 7.00 0.00 -100.01 1.0",
            "03-05 PARTNER 2 200.00 5.00 165.00 1.0",
            "03-10 MAIN 1 20.00 0.00 20.00 1.0",
        ],
    ),
    "audit_trail": Example(
        "step_no stage op outcome amount run_id",
        [
            "1 CHANGE I PENDING 50.00 -",
            "2 CHANGE U COMPLETED 50.00 -",
            "3 SETTLEMENT - SETTLED 48.00 -",
            "4 RESULT I MATCHED 50.00 1",
            "5 RESULT I MISMATCHED 48.00 2",
            "6 RESULT U MISMATCHED 50.00 1",
        ],
        where=f"transaction_id = '{make_uuid(2)}'",
    ),
    "audit_stored_results": Example(
        "transaction_id finding stored_date ledger_date",
        ["T1 DATE 03-02 03-04", "T3 NOT_STORED - 03-02"]
        + ["T6 NOT_STORED - 03-04", "T9 NOT_STORED - 03-04"],
    ),
    "build_reconciliation_fact": Example(
        "result_id reference_date currency internal_status processor_status trade_name",
        [
            "21 03-02 BRL COMPLETED REVERSED New",
            "22 03-02 BRL COMPLETED SETTLED New",
            "41 03-10 BRL COMPLETED SETTLED Other",
        ],
    ),
    "transaction_history": Example(
        "transaction_id version_no status valid_from valid_to is_current ended_by_delete",
        [
            "T2 1 PENDING 03-01T12:00 03-02T09:00 False False",
            "T2 2 COMPLETED 03-02T09:00 - True False",
            "T5 1 COMPLETED 03-02T12:00 05-02T00:00 False True",
        ],
        where="id IN (2, 5)",
    ),
    "merchant_history": Example(
        "merchant_id version_no trade_name valid_to is_current",
        [
            "MERCH_1 1 Old 03-10T00:00 False",
            "MERCH_1 2 New - True",
            "MERCH_2 1 Other - True",
        ],
    ),
    "transactions_as_of": Example(
        "id changed_since",
        ["1 False", "2 False", "33 False", "4 False", "5 True", "6 False"],
    ),
    "merchant_at_transaction_time": Example(
        "transaction_id standing registered_as_of",
        ["T1 REGISTERED 01-01T00:00", "T2 REGISTERED 01-01T00:00", "T4 NO_MERCHANT -"],
        where="merchant_id IS DISTINCT FROM 'MERCH_2'",
    ),
    "merchant_ownership_groups": Example(
        "*", ["MERCH_1 MERCH_1 2 True 180.00", "MERCH_2 MERCH_1 2 True 180.00"]
    ),
    "reversal_links": Example(
        "transaction_id original_reference seconds_between extent",
        ["T1 REF-1 172800 FULL", "T9 - - NO_ORIGINAL"],
    ),
    "rerun_differences": Example(
        "transaction_id change_kind old_run_id new_run_id"
        " old_processor_amount new_processor_amount",
        ["T1 ADDED 1 2 - 100.01", "T2 ALTERED 1 2 50.00 48.00"],
    ),
    "changes_after_reconciliation": Example(
        "transaction_id change_kind old_status new_status result_id reconciled_at",
        ["T2 ALTERED PENDING COMPLETED 22 03-02T02:30"],
    ),
    "result_overrides": Example(
        "result_id old_category new_category amounts_category is_supported seconds_after",
        ["11 MATCHED MISMATCHED MATCHED False 3600"],
    ),
    "load_runs": Example(
        "run_id duration_seconds attempt is_effective",
        ["1 1800 1 False", "2 1800 2 True", "3 1800 1 False", "4 1800 1 True"],
    ),
    "load_merchants": Example(
        "trade_name tax_digits", ["New 00000001000100", "Other 00000001000200"]
    ),
    "category_mix_check": Example(
        "category result_count share within_bounds",
        ["UNRECONCILED_PROCESSOR 1 0.333 False", "UNRECONCILED_INTERNAL 0 0.0 False"],
        where="category LIKE 'UN%'",
    ),
    "run_change_balance": Example(
        "run_id finding", ["1 BALANCED", "2 NO_INSERT", "3 NO_INSERT", "4 NO_INSERT"]
    ),
    "control_totals": Example(
        "reference_date declared_total file_lines processor_results is_balanced",
        ["03-02 2 2 2 True", "03-04 0 3 0 False", "03-10 1 1 1 True"],
    ),
    "run_totals": Example("*", ["03-02 1 2", "03-04 1 3", "03-10 1 1"]),
    "source_freshness": Example(
        "*",
        ["settlement_rows 6 3 03-02 03-10 6 53"],
        where="source_name = 'settlement_rows'",
    ),
    "settlement_defect_profile": Example(
        "reference_date line_count comma_amount defect_share",
        ["03-02 2 1 0.5", "03-04 3 0 0.0", "03-10 1 0 0.0"],
    ),
    "flag_dirty_settlements": Example("line_no amount", ["3 48,00"]),
    "settlement_quarantine": Example(
        "line_no reference_date faults amount", ["7 03-04 amount ?"]
    ),
    "latest_settlement_day": Example("reference_date transaction_id", ["03-10 T4"]),
    "null_merchants": Example("batch transaction_id", ["1 T4"]),
    "results_with_runs": Example(
        "result_id reference_date run_status", ["31 03-04 FAILED"], where="run_id = 3"
    ),
    "transactions_with_merchants": Example(
        "transaction_id trade_name",
        ["T1 New", "T2 New", "T3 Other", "T4 -", "T6 Other"],
    ),
    "load_metrics": Example(
        "source_name rows_read rows_rejected rows_dropped rows_written rows_repaired",
        ["transactions 4 0 3 1 0", "settlements 2 0 0 2 1", "results 4 0 2 2 0"],
        where="business_date = '2025-03-02'",
    ),
    "quality_report": Example(
        "rule_name checked violations",
        ["merchant_null 5 1", "tolerance_wrong 5 1"],
        where="violations > 0",
    ),
    "dataset_acceptance_checks": Example(
        "check_name violations",
        ["category_mix 4", "run_balance 3", "false_orphans 1", "null_merchants 1"]
        + ["comma_amounts 1", "orphan_reversals 1"],
        where="NOT passed",
    ),
    "multiple_settlements": Example(
        "transaction_id payout_count paid_amount finding",
        ["T1 2 10.00 SPLIT"],
        books="oddities",
    ),
    "side_disagreements": Example(
        "transaction_id category merchant_differs currency_differs",
        ["T2 MATCHED False True"],
        books="oddities",
    ),
    "possible_double_charges": Example(
        "first_transaction_id last_at charge_count excess_amount",
        ["T22 03-14T12:02 2 5.00"],
        books="oddities",
    ),
    "amount_outliers": Example(
        "transaction_id group_size median_amount median_deviation score",
        ["T21 21 20.00 5.00 196.0"],
        books="oddities",
    ),
    "merchant_discrepancy_streaks": Example(
        "*", ["MERCH_1 03-01 03-03 3 30 30 False"], books="oddities"
    ),
    "discrepancy_drivers": Example(
        "segment prior_rows prior_discrepancies recent_rows contribution",
        ["MERCH_1 22 21 0 -0.808", "MERCH_2 4 4 1 0.846"],
        where="dimension_name = 'merchant'",
        books="oddities",
    ),
    "volume_growth_sources": Example(
        "month_start prior_amount gained_amount grown_amount shrunk_amount lost_amount amount",
        [
            "03-01 0.00 1405.00 0.00 0.00 0.00 1405.00",
            "04-01 1405.00 0.00 25.00 0.00 1390.00 40.00",
            "05-01 40.00 0.00 0.00 32.00 0.00 8.00",
        ],
        books="oddities",
    ),
    "audit_sample": Example(
        "result_id sample_weight",
        [
            f"{n} 10"
            for n in range(40)
            if int(md5(f"42:audit:{n}")[:8], 16) < 0.1 * 2**32
        ],
        books="oddities",
    ),
    "dataset_fingerprint": Example(
        "bucket_name row_count digest",
        [
            f"000 2 {md5(make_uuid(5) + '|' + make_uuid(6))}",
            f"TOTAL 2 {md5(md5(make_uuid(5) + '|' + make_uuid(6)))}",
        ],
        where="source_name = 'transactions_batch_2'",
    ),
}


def shown(value) -> str:
    if isinstance(value, date):
        return (
            f"{value:%m-%dT%H:%M}" if isinstance(value, datetime) else f"{value:%m-%d}"
        )
    if isinstance(value, float):
        return str(round(value, 3))
    if isinstance(value, str) and re.match("[0-9a-f]{8}-", value):
        return f"T{int(value[:8], 16)}"
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently and yield futures of their rows, keyed by job name."""
    source_dirs = {
        name: write_sources(tmp_path_factory.mktemp(name), **sources)
        for name, sources in (("march", MARCH_SOURCES), ("oddities", EDGE_CASE_SOURCES))
    }

    def run_example(name: str) -> list[str]:
        example = EXAMPLES[name]
        report_df = discover_jobs()[name](spark, source_dirs[example.books]).filter(
            example.where
        )
        return [
            " ".join(map(shown, row))
            for row in collect_sorted_rows(report_df, *example.columns.split())
        ]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {case["name"]: pool.submit(run_example, **case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    assert sorted(outcomes[name].result()) == sorted(EXAMPLES[name].rows)
