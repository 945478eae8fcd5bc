"""Tests that the stored ledger matches a full rebuild as new dates, corrections and files arrive."""

from datetime import date

import pytest

from settlekit import Books, Table
from settlekit.operators.matching import RESULT_COLUMNS
from settlekit.plans import ledger
from tests.builders import (
    HEADER,
    make_change,
    make_csv_line,
    make_line,
    make_uuid,
    write_rows,
    write_sources,
    write_text,
)
from tests.oracle import dates_rewritten, collect_sorted_rows


@pytest.fixture
def table(spark, out) -> Table:
    return Table(spark, f"{out}/ledger")


def assert_matches_full_ledger(table: Table, source_dir: str) -> None:
    expected_df = Books(table.spark, source_dir).ledger()
    assert collect_sorted_rows(table.read(), *RESULT_COLUMNS) == collect_sorted_rows(
        expected_df, *RESULT_COLUMNS
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, out, table
):
    assert not ledger.refresh_ledger_incremental(spark, awkward_dir, out).isEmpty()
    assert (
        min(partition_dir[-10:] for partition_dir in table.superseded_folders())
        >= "2025-05-03"
    )
    with dates_rewritten(table) as rewritten:
        assert ledger.refresh_ledger_incremental(spark, awkward_dir, out).isEmpty()
    assert not rewritten
    assert_matches_full_ledger(table, awkward_dir)


def test_refresh_backfills_missed_dates_late_files_and_corrections(
    spark, tmp_path, out, table
):
    created_dates = {1: "03-08", 2: "01-10", 3: "02-01", 4: "02-15", 5: "02-20"}
    changes = [
        make_change(number, created=f"2025-{day}T12:00:00")
        for number, day in created_dates.items()
    ]
    lines = [
        make_line(3, day="2025-02-02"),
        make_line(4, day="2025-02-16"),
        make_line(9, day="2025-03-14"),
    ]
    initial_dir = write_sources(
        tmp_path / "a", transactions_batch_1=changes, settlement_rows=lines
    )
    ledger.reconcile_ledger(spark, initial_dir, out)

    correction = make_change(
        3, 12.0, "2025-02-01T12:00:00", op="U", at="2025-02-03T08:00:00"
    )
    lines += [
        make_line(1, day="2025-03-15"),
        make_line(8, day="2025-03-16"),
        make_line(2, day="2025-01-11"),
    ]
    changes.append(correction)
    updated_dir = write_sources(
        tmp_path, transactions_batch_1=changes, settlement_rows=lines
    )
    late_delete = make_change(5, created="2025-02-20T12:00:00", op="D")
    write_rows(
        tmp_path / "transactions_batch_3.parquet", "transactions_batch_2", [late_delete]
    )

    with dates_rewritten(table) as rewritten:
        diff_df = ledger.refresh_ledger_incremental(spark, updated_dir, out)
    assert_matches_full_ledger(table, updated_dir)
    assert rewritten.isdisjoint({date(2025, 2, 16), date(2025, 3, 14)})
    assert (make_uuid(3), "ALTERED") in collect_sorted_rows(
        diff_df, "transaction_id", "change_kind"
    )


def test_corrections_rewrite_only_changed_partitions(spark, tmp_path, out, table):
    late_kwargs = {"at": "2025-04-01T00:00:00"}
    changes = [
        make_change(number, created=f"2025-03-0{number}T12:00:00")
        for number in (1, 2, 3)
    ] + [
        make_change(1, created="2025-03-01T12:00:00", op="D", **late_kwargs),
        make_change(
            2,
            created="2025-03-02T12:00:00",
            op="U",
            description="only reworded",
            **late_kwargs,
        ),
        make_change(3, created="2025-03-09T12:00:00", op="U", **late_kwargs),
    ]
    source_dir = write_sources(
        tmp_path, transactions_batch_1=changes, settlement_rows=[make_line(3)]
    )
    diff_df = ledger.refresh_ledger_for_corrections(spark, source_dir, out)
    assert collect_sorted_rows(
        diff_df, "change_kind", "transaction_id", "new_category"
    ) == [
        ("ALTERED", make_uuid(3), "MATCHED"),
        ("REMOVED", make_uuid(1), None),
        ("REMOVED", make_uuid(3), None),
    ]
    assert_matches_full_ledger(table, source_dir)
    assert sorted(
        partition_dir[-2:] for partition_dir in table.superseded_folders()
    ) == ["01", "03", "15"]
    assert ledger.refresh_ledger_for_corrections(spark, source_dir, out).isEmpty()


def test_late_deliveries_accumulate_and_persist_after_partition_refresh(
    spark, tmp_path, out, table
):
    sources = {"transactions_batch_1": [make_change(1), make_change(2), make_change(3)]}
    initial_dir = write_sources(
        tmp_path / "a", **sources, settlement_rows=[make_line(1, "9.00")]
    )
    write_text(
        tmp_path / "first/x/settlement_2025-03-15.csv",
        HEADER,
        make_csv_line(1),
        "short",
    )
    write_text(
        tmp_path / "second/y/settlement_2025-03-16.csv",
        HEADER,
        make_csv_line(2),
        "brief",
    )
    for inbox in ("first", "second"):
        ledger.reconcile_late_deliveries(spark, initial_dir, out, str(tmp_path / inbox))
    with dates_rewritten(table) as rewritten:
        ledger.reconcile_late_deliveries(
            spark, initial_dir, out, str(tmp_path / "first")
        )
    assert not rewritten
    quarantine_df = Table(spark, f"{out}/inbox_quarantine").read()
    assert collect_sorted_rows(quarantine_df, "line_text") == [("brief",), ("short",)]

    updated_dir = write_sources(
        tmp_path / "b", **sources, settlement_rows=[make_line(1, "9.00"), make_line(3)]
    )
    ledger.refresh_ledger_incremental(spark, updated_dir, out)
    assert collect_sorted_rows(table.read(), "file_name", "line_no", "category") == [
        ("feed/settlement_2025-03-15.csv", 3, "MATCHED"),
        ("x/settlement_2025-03-15.csv", 2, "MATCHED"),
        ("y/settlement_2025-03-16.csv", 2, "MATCHED"),
    ]
