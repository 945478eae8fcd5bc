"""Tests for match rule boundary cases and the jobs that write reconciliation results."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from settlekit import Books, MatchRule, Table, TableSet
from settlekit.errors import SourceError
from settlekit.plans import ledger, loads, reconciliation
from settlekit.storage.run_log import RunLog
from tests.builders import (
    HEADER,
    make_change,
    make_csv_line,
    make_line,
    run,
    make_uuid,
    write_sources,
    write_text,
)
from tests.oracle import collect_sorted_rows

DAY = date(2025, 3, 15)
CATEGORY_ABBREVIATIONS = {
    "MATCHED": "M",
    "MISMATCHED": "MM",
    "UNRECONCILED_PROCESSOR": "UP",
    "UNRECONCILED_INTERNAL": "UI",
}

# Each case is (change records, settlement lines, expected categories). Categories are listed for
# the daily run, the open-items run, the ledger, and the ledger without a match window.
CASES = {
    "equal": ([make_change(1, 100.0)], [make_line(1, "100.00")], ("M", "M", "M", "M")),
    "on the tolerance": (
        [make_change(2, 100.0)],
        [make_line(2, "100.01")],
        ("M", "M", "M", "M"),
    ),
    "a cent beyond": (
        [make_change(3, 100.0)],
        [make_line(3, "100.02")],
        ("MM", "MM", "MM", "MM"),
    ),
    "processor only": ([], [make_line(4)], ("UP", "UP", "UP", "UP")),
    "internal only": ([make_change(5)], [], ("UI", "UI", "UI", "UI")),
    "first second": (
        [make_change(6, created="2025-03-08T00:00:00")],
        [make_line(6)],
        ("M", "M", "M", "M"),
    ),
    "late": (
        [make_change(7, created="2025-03-07T23:59:59")],
        [make_line(7)],
        ("UP", "UP", "UI UP", "M"),
    ),
    "last second": (
        [make_change(8, created="2025-03-15T23:59:59")],
        [make_line(8)],
        ("M", "M", "M", "M"),
    ),
    "dirty text": (
        [make_change(9, 152.3)],
        [
            make_line(
                9, "152,30", merchant_id="merch_1", settled_at="2025-03-15T10:00:00"
            )
        ],
        ("M", "M", "M", "M"),
    ),
    "replayed": (
        [make_change(10, merchant_id=None), make_change(10, merchant_id=None, id=99)],
        [make_line(10)],
        ("M", "M", "M", "M"),
    ),
    "any status": (
        [make_change(11, status="FAILED")],
        [make_line(11, status="REVERSED")],
        ("M",) * 4,
    ),
    "settled before": (
        [make_change(12)],
        [make_line(12, day="2025-03-14")],
        ("UI", "", "M", "M"),
    ),
    "created after": (
        [make_change(13, created="2025-03-16T00:00:00")],
        [],
        ("", "", "UI", "UI"),
    ),
    "deleted": (
        [make_change(14), make_change(14, op="D")],
        [make_line(14)],
        ("UP", "UP", "UP", "UP"),
    ),
    "moved out of the window": (
        [
            make_change(15),
            make_change(
                15, created="2025-03-01T00:00:00", at="2025-03-20T00:00:00", op="U"
            ),
        ],
        [make_line(15)],
        ("UP", "UP", "UI UP", "M"),
    ),
    "repeated line": (
        [make_change(16)],
        [make_line(16), make_line(16, "10,0")],
        ("M", "M", "M", "M"),
    ),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("cases"),
        transactions_batch_1=[
            row for changes, _, _ in CASES.values() for row in changes
        ],
        settlement_rows=[row for _, lines, _ in CASES.values() for row in lines]
        + [make_line(50, "?")],
    )


def test_boundary_cases(spark, cases_dir):
    books = Books(spark, cases_dir)
    results_by_mode = [
        reconciliation.reconcile_day(spark, cases_dir),
        reconciliation.reconcile_day_open_items(spark, cases_dir),
        books.ledger(),
        books.ledger(MatchRule(window_days=None)),
    ]
    rows_by_mode = [
        collect_sorted_rows(results, "transaction_id", "category")
        for results in results_by_mode
    ]
    for number, (case, (_, _, expected)) in enumerate(CASES.items(), start=1):
        actual = [
            " ".join(
                CATEGORY_ABBREVIATIONS[c] for id_, c in rows if id_ == make_uuid(number)
            )
            for rows in rows_by_mode
        ]
        assert tuple(actual) == expected, case


def test_tolerance_is_configurable(spark, cases_dir):
    strict_ledger = Books(spark, cases_dir).ledger(MatchRule(tolerance=Decimal(0)))
    assert (make_uuid(2), "MISMATCHED") in collect_sorted_rows(
        strict_ledger, "transaction_id", "category"
    )
    with pytest.raises(TypeError):
        MatchRule(tolerance=0.01)


def test_payment_settled_late_by_both_processors_is_flagged_on_internal_row(
    spark, tmp_path
):
    partner_entry = {
        "entry_id": 1,
        "payment_uuid": make_uuid(1).replace("-", ""),
        "amount_minor": 1000,
        "currency_number": 986,
        "event_time": datetime(2025, 3, 15, tzinfo=timezone.utc),
        "event_kind": "PAID",
    }
    source = write_sources(
        tmp_path,
        transactions_batch_1=[make_change(1, created="2025-03-01T12:00:00")],
        settlement_rows=[make_line(1), make_line(2)],
        partner_settlements=[partner_entry],
    )
    results = reconciliation.reconcile_all_processors(spark, source)
    assert collect_sorted_rows(
        results, "transaction_id", "processor", "settled_by_both"
    ) == [
        (make_uuid(1), "MAIN", True),
        (make_uuid(1), None, True),
        (make_uuid(1), "PARTNER", True),
        (make_uuid(2), "MAIN", False),
    ]


def test_rerun_overwrites_only_target_date_partition(spark, cases_dir, out):
    reconciliation.reconcile_backfill(spark, cases_dir, out)
    table = Table(spark, f"{out}/daily_results")
    original_rows = collect_sorted_rows(table.read().drop("run_id"))
    other_partition_files = table.read([date(2025, 3, 14)]).inputFiles()

    reconciliation.reconcile_day(spark, cases_dir, out, DAY)

    assert collect_sorted_rows(table.read().drop("run_id")) == original_rows
    assert table.read([date(2025, 3, 14)]).inputFiles() == other_partition_files
    assert collect_sorted_rows(
        Table(spark, f"{out}/daily_quarantine").read(), "amount"
    ) == [("?",)]
    run_log = RunLog(spark, f"{out}/daily_runs")
    assert collect_sorted_rows(
        run_log.read(), "reference_date", "status", "file_count", "line_count"
    ) == [
        (date(2025, 3, 14), "COMPLETED", 1, 1),
        (DAY, "COMPLETED", 1, 15),
        (DAY, "COMPLETED", 1, 15),
    ]
    assert run_log.entries.read().filter("status = 'IN_PROGRESS'").count() == 3
    latest_run_id = collect_sorted_rows(run_log.read(), "started_at", "run_id")[-1][1]
    assert set(collect_sorted_rows(table.read([DAY]), "run_id")) == {(latest_run_id,)}


def test_daily_run_fails_on_missing_csv_column_and_keeps_previous_results(
    spark, tmp_path, out
):
    source = write_sources(
        tmp_path, transactions_batch_1=[make_change(1)], settlement_rows=None
    )
    write_text(tmp_path / "csv/a/settlement_2025-03-15.csv", HEADER, make_csv_line(1))
    job_kwargs = {"output_dir": out, "settlement_dir": str(tmp_path / "csv")}
    expected = [("MATCHED", "a/settlement_2025-03-15.csv", 2)]
    results = reconciliation.reconcile_day(spark, source, **job_kwargs)
    assert collect_sorted_rows(results, "category", "file_name", "line_no") == expected

    write_text(
        tmp_path / "csv/b/settlement_2025-03-15.csv", "transaction_id", make_uuid(2)
    )
    with pytest.raises(SourceError, match="b/settlement_2025-03-15.csv"):
        reconciliation.reconcile_day(spark, source, **job_kwargs)

    stored = Table(spark, f"{out}/daily_results").read()
    assert collect_sorted_rows(stored, "category", "file_name", "line_no") == expected
    statuses = collect_sorted_rows(RunLog(spark, f"{out}/daily_runs").read(), "status")
    assert statuses == [("COMPLETED",), ("FAILED",)]


def test_daily_run_from_transaction_table_does_not_require_extracts(
    spark, cases_dir, tmp_path, out
):
    loads.load_transactions(spark, cases_dir, out)
    lines = [row for _, lines, _ in CASES.values() for row in lines]
    source = write_sources(tmp_path, transactions_batch_1=None, settlement_rows=lines)
    results = reconciliation.reconcile_day(
        spark, source, transaction_table=f"{out}/transactions"
    )
    assert collect_sorted_rows(results) == collect_sorted_rows(
        reconciliation.reconcile_day(spark, cases_dir)
    )


def test_daily_run_fails_on_missing_source(spark, tmp_path, out):
    source = write_sources(
        tmp_path, transactions_batch_2=None, settlement_rows=[make_line(1)]
    )
    with pytest.raises(SourceError, match="transactions_batch_2"):
        reconciliation.reconcile_day(spark, source, out)
    assert not Table(spark, f"{out}/daily_results").exists()


def test_latest_date_skips_files_without_valid_lines(spark, tmp_path):
    source = write_sources(
        tmp_path, settlement_rows=[make_line(1), make_line(2, "?", day="2025-03-20")]
    )
    assert Books(spark, source).latest_date == DAY


def test_transactions_created_reads_only_requested_date_range(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    out_of_range = [
        make_change(n, created=f"2025-0{n % 2 * 4 + 1}-01T12:00:00")
        for n in range(2, 40)
    ]
    tz_offset_change = make_change(0) | {"created_at": "2025-03-16T01:00:00+03:00"}
    books = Books(
        spark,
        write_sources(
            tmp_path,
            transactions_batch_1=[tz_offset_change, make_change(1), *out_of_range],
        ),
    )
    transactions = books.transactions_created(date(2025, 3, 8), DAY)
    assert collect_sorted_rows(transactions, "id") == [(0,), (1,)]
    plan = transactions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(_timestamp,2025-03-13)") == 2
    assert plan.index("WindowGroupLimit") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (reconciliation.reconcile_day, {}),
        (reconciliation.reconcile_day_open_items, {}),
        (reconciliation.reconcile_backfill, {"first_date": date(2025, 3, 14)}),
        (ledger.refresh_ledger_incremental, {}),
    ],
)
def test_date_scoped_jobs_push_down_date_filter(
    spark, cases_dir, settings, monkeypatch, job, options
):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    job(spark, cases_dir, **options)
    assert any(
        plan.count("GreaterThanOrEqual(created_at,2025-03-") == 2 for plan in plans
    )


def test_gated_rerun_with_truncated_file_keeps_last_good_results(spark, tmp_path, out):
    sources = {
        "transactions_batch_1": [make_change(1), make_change(2), make_change(3)],
        "reconciliation_runs": [run(1, total_transactions=2), run(2, "2025-03-16")],
    }
    other_file_line = make_line(
        3, day="2025-03-16", file_name="other/settlement_2025-03-16.csv"
    )
    oversized_file_lines = [
        make_line(1, day="2025-03-16"),
        make_line(4, "?", day="2025-03-16"),
    ]
    valid_source = write_sources(
        tmp_path / "a", **sources, settlement_rows=[make_line(1), make_line(2)]
    )
    invalid_source = write_sources(
        tmp_path / "b",
        **sources,
        settlement_rows=[make_line(1), other_file_line, *oversized_file_lines],
    )

    reconciliation.gated_daily_runs(spark, valid_source, out)
    assert collect_sorted_rows(
        reconciliation.gated_daily_runs(spark, invalid_source, out)
    ) == [
        (DAY, 2, "FAILED", 0, 1, 0, 0, 0, 0, 0, 0),
        (date(2025, 3, 16), 3, "COMPLETED", 1, 1, 1, 1, 0, 0, 2, 1),
    ]
    tables = TableSet(spark, f"{out}/gated")
    assert (
        collect_sorted_rows(tables.table("results").read(), "run_id")
        == [(1,)] * 3 + [(3,)] * 3
    )
    assert collect_sorted_rows(tables.table("runs").read(), "run_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert (
        collect_sorted_rows(tables.table("held_lines").read(), "reason")
        == [("wrong_total",)] * 3
    )
