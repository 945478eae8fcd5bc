"""Tests for incremental warehouse loads, quality checks, reports and exports."""

import json
import random
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, xxhash64

from settlekit import Table, Warehouse
from settlekit.errors import QualityError, SourceError
from settlekit.plans import compliance, finance, operations, warehouse
from settlekit.quality.rules import STOP, Rule, count_unique
from tests.builders import (
    make_change,
    make_line,
    make_merchant,
    result,
    run,
    write_sources,
)
from tests.costs import costs
from tests.oracle import collect_sorted_rows

SOURCES = {
    "transactions_batch_1": [make_change(1)],
    "settlement_rows": [make_line(1), make_line(2, "?")],
    "reconciliation_runs": [run(1, total_transactions=2)],
    "reconciliation_results": [result(1, 1)],
    "enterprise_company": [make_merchant(1)],
}


def collect_table_rows(spark, output_dir: str) -> dict[str, list[tuple]]:
    tables = warehouse.read_warehouse(spark, output_dir)
    return {
        name: collect_sorted_rows(df, *sorted(df.columns))
        for name, df in tables.items()
    }


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("built"))
    warehouse.build_warehouse(spark, awkward_dir, output_dir)
    return output_dir


def test_failed_build_preserves_previous_warehouse(spark, tmp_path, out, caplog):
    warehouse.build_warehouse(
        spark, write_sources(tmp_path / "good", **SOURCES), out, strict=True
    )
    assert "1 settlement lines were quarantined" in caplog.text

    def build(name: str, source_overrides: dict, **options) -> None:
        source_dir = write_sources(tmp_path / name, **SOURCES | source_overrides)
        warehouse.build_warehouse(spark, source_dir, out, **options)

    with pytest.raises(SourceError, match="enterprise_company"):
        build("incomplete", {"enterprise_company": None})
    with pytest.raises(QualityError, match="duplicate key"):
        build(
            "clashing",
            {"settlement_rows": [make_line(1, line_no=2), make_line(2, line_no=2)]},
        )
    with pytest.raises(QualityError, match="declared total"):
        build("cut short", {"settlement_rows": [make_line(1)]}, strict=True)
    with pytest.raises(QualityError, match="too_small"):
        min_amount_rule = Rule("too_small", "transactions", col("amount") < 11, STOP)
        build("ruled", {}, extra_rules=[min_amount_rule])

    row_counts = {
        name: len(rows) for name, rows in collect_table_rows(spark, out).items()
    }
    assert row_counts == dict.fromkeys(warehouse.TABLE_SPECS, 1) | {"finance_daily": 2}
    stages_df = Table(spark, f"{out}/warehouse_stages").read()
    failed_stages = collect_sorted_rows(stages_df.filter("status = 'FAILED'"), "stage")
    assert failed_stages == [("check_sources",)] * 3 + [("fact_settlement",)]


def test_incremental_loads_with_skipped_days_match_full_build(
    spark, awkward_dir, built, out
):
    warehouse.load_warehouse_day(spark, awkward_dir, out, date(2025, 5, 2))
    warehouse.load_warehouse_day(spark, awkward_dir, out, date(2026, 1, 1))
    assert collect_table_rows(spark, out) == collect_table_rows(spark, built)
    with pytest.raises(SourceError, match="already holds"):
        warehouse.load_warehouse_day(spark, awkward_dir, out, date(2025, 5, 2))


def test_daily_load_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, out
):
    deleted_at = "2025-03-20T08:00:00"
    extra_rows = {
        "transactions_batch_1": [make_change(2, created="2025-03-02T12:00:00")],
        "transactions_batch_2": [
            make_change(2, created="2025-03-02T12:00:00", op="D", at=deleted_at)
        ],
        "settlement_rows": [
            make_line(3, day="2025-03-20"),
            make_line(3, file_name="settlement_latest.csv"),
        ],
    }
    sources = SOURCES | {
        name: SOURCES.get(name, []) + rows for name, rows in extra_rows.items()
    }
    source_dir = write_sources(tmp_path, **sources)
    report_df = warehouse.load_warehouse_day(spark, source_dir, out)
    assert collect_sorted_rows(
        report_df.filter("rows_before <> rows_after OR rows_arrived > 0")
    ) == [
        ("compliance_history", date(2025, 3, 20), 0, 1, 1),
        ("fact_settlement", date(2025, 3, 20), 0, 1, 1),
        ("fact_transaction", date(2025, 3, 2), 1, 0, 0),
        ("finance_daily", date(2025, 3, 2), 1, 0, None),
        ("finance_daily", date(2025, 3, 20), 0, 1, None),
        ("quarantine", None, 0, 1, 1),
    ]
    tables = Warehouse(spark, out)
    superseded = [
        folder
        for name in warehouse.TABLE_SPECS
        for folder in tables[name].superseded_folders()
    ]
    assert {folder[-10:] for folder in superseded if "date=" in folder} == {
        "2025-03-02"
    }

    rows_before_rerun = collect_table_rows(spark, out)
    warehouse.load_warehouse_day(spark, source_dir, out)
    assert collect_table_rows(spark, out) == rows_before_rerun


def test_reports_run_without_sources_and_prune_partitions(spark, built):
    def get_scanned_dates(report_df, table_name: str) -> set[str]:
        files = [
            Path(file) for file in report_df.inputFiles() if f"/{table_name}/" in file
        ]
        return {file.parent.name[-5:] for file in files}

    start_date = date(2025, 5, 1)
    end_date = date(2025, 5, 4)
    backlog_df = operations.discrepancy_backlog(
        spark, None, built, start_date, end_date
    )
    assert (
        set()
        < get_scanned_dates(backlog_df, "fact_result")
        <= {"05-01", "05-02", "05-03", "05-04"}
    )

    through_april_df = finance.volume_growth_sources(
        spark, None, built, last_month=date(2025, 4, 9)
    )
    assert {
        day[:2] for day in get_scanned_dates(through_april_df, "fact_transaction")
    } == {"04"}
    from_may_df = finance.volume_growth_sources(
        spark, None, built, first_month=end_date
    )
    all_months_df = finance.volume_growth_sources(spark, None, built)
    assert collect_sorted_rows(through_april_df) + collect_sorted_rows(
        from_may_df
    ) == collect_sorted_rows(all_months_df)

    changes_df = compliance.changes_after_reconciliation(
        spark, None, built, start_date, end_date
    )
    assert max(get_scanned_dates(changes_df, "compliance_history")) <= "05-04"
    all_changes = collect_sorted_rows(
        compliance.changes_after_reconciliation(spark, None, built)
    )
    assert collect_sorted_rows(changes_df) == [
        row for row in all_changes if start_date <= row[2].date() <= end_date
    ]


def test_manifest_exposes_last_successful_export_without_duplicates(
    spark, built, monkeypatch
):
    def count_manifest_rows(manifest_path: str) -> dict[str, int]:
        manifest = json.loads(Path(built, manifest_path).read_text())
        return {
            name: len(duckdb.read_parquet(manifest[name]))
            for name in warehouse.TABLE_SPECS
        }

    for _ in range(2):
        warehouse.export_warehouse_snapshot(spark, None, built)
    monkeypatch.setattr(warehouse, "_control_totals", lambda tables: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.export_warehouse_snapshot(spark, None, built)

    expected = {
        name: len(rows) for name, rows in collect_table_rows(spark, built).items()
    }
    assert count_manifest_rows("warehouse_snapshot/manifest.json") == expected
    assert count_manifest_rows("warehouse/manifest.json") == expected
    assert len(list(Path(built, "warehouse_snapshot/_loads").iterdir())) == 2


@pytest.fixture
def bulky(tmp_path) -> tuple[str, int]:
    """Write sources padded with long random strings and return their directory and payload size."""
    rng = random.Random(0)
    # The descriptions and references are synthetic test data.
    payloads = [rng.randbytes(2_000).hex() for _ in range(200)]
    changes = [
        make_change(n, description=payload) for n, payload in enumerate(payloads)
    ]
    lines = [
        make_line(n, processor_reference=payload) for n, payload in enumerate(payloads)
    ]
    sources = SOURCES | {"transactions_batch_1": changes, "settlement_rows": lines}
    return write_sources(tmp_path / "bulky", **sources), sum(map(len, payloads))


def test_initial_load_shuffles_history_and_settlements_once_on_write(spark, bulky, out):
    source_dir, payload_bytes = bulky
    with costs(spark) as metrics:
        warehouse.load_warehouse_day(spark, source_dir, out, date(2025, 3, 20))
    # Current transactions need two shuffles; history, settlements and settlement volume need one each.
    assert metrics["shuffleWriteBytes"] < 6 * payload_bytes


def test_hash_collisions_are_not_treated_as_duplicate_keys(spark):
    df = spark.sql("SELECT * FROM VALUES (1, NULL), (NULL, 1) AS keys(a, b)")
    assert df.select(xxhash64("a", "b")).distinct().count() == 1
    assert count_unique(df, "a", "b") == 2


def test_snapshot_export_limits_shuffle_and_compresses_output(spark, bulky, out):
    source_dir, payload_bytes = bulky
    with costs(spark) as metrics:
        warehouse.export_warehouse_snapshot(spark, source_dir, out)
    assert metrics["shuffleWriteBytes"] < 6 * payload_bytes
    manifest = json.loads(Path(out, "warehouse_snapshot/manifest.json").read_text())
    file_glob = Path(manifest["fact_settlement"])
    total_length = duckdb.sql(
        f"SELECT sum(len(processor_reference)) FROM '{file_glob}'"
    )
    assert total_length.fetchall() == [(payload_bytes,)]
    assert (
        sum(file.stat().st_size for file in file_glob.parent.glob(file_glob.name))
        < 0.75 * payload_bytes
    )
