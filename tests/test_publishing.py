"""Tests for republishing, resumable publishing and exports."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from settlekit import Books, Release, Table
from settlekit.domain import SETTLEMENT_FIELDS
from settlekit.errors import QualityError
from settlekit.operators.matching import RESULT_COLUMNS
from settlekit.plans import loads, publishing, quality
from settlekit.plans.reference_sql import with_shared_ctes
from settlekit.storage.run_log import RunLog
from tests.builders import HEADER, make_line, result, run, write_sources
from tests.oracle import assert_matches_sql, collect_sorted_rows


def test_republish_rewrites_only_dates_with_failed_or_superseded_runs(
    spark, tmp_path, out
):
    runs = [run(1, "2025-03-01"), run(2, "2025-03-02", "FAILED"), run(3), run(4)]
    results = [result(number, run_id=number) for number in (1, 2, 3, 4)]
    source = write_sources(
        tmp_path, reconciliation_runs=runs, reconciliation_results=results
    )
    report = publishing.republish_dates(spark, source, out)
    assert [row[1:4] for row in collect_sorted_rows(report)] == [
        (False, 1, 1),
        (True, 1, 0),
        (True, 2, 1),
    ]
    assert collect_sorted_rows(Table(spark, f"{out}/results").read(), "result_id") == [
        (1,),
        (4,),
    ]
    assert len(list(Path(out).glob("results/_loads/*/reference_date=2025-03-01"))) == 1


def test_failed_publish_resumes_from_committed_partitions(spark, awkward_dir, out):
    def reject_may_rows(written_df):
        if not written_df.filter("month(reference_date) = 5").isEmpty():
            raise QualityError("refused")

    table = Table(spark, f"{out}/stepwise_ledger")
    with pytest.raises(QualityError):
        publishing.publish_ledger_in_steps(
            spark, awkward_dir, out, check=reject_may_rows
        )
    april_dates = table.dates()
    april_files = table.read().inputFiles()
    assert {day.month for day in april_dates} == {4}

    report = publishing.publish_ledger_in_steps(spark, awkward_dir, out)
    assert {
        (day.month, attempt) for day, attempt, *_ in collect_sorted_rows(report)
    } == {(4, 1), (5, 2)}
    assert table.read(april_dates).inputFiles() == april_files
    ledger = Books(spark, awkward_dir).ledger()
    assert collect_sorted_rows(table.read(), *RESULT_COLUMNS) == collect_sorted_rows(
        ledger, *RESULT_COLUMNS
    )

    paths_before_rerun = sorted(Path(table.path).rglob("*"))
    publishing.publish_ledger_in_steps(spark, awkward_dir, out)
    assert sorted(Path(table.path).rglob("*")) == paths_before_rerun
    attempts = collect_sorted_rows(
        RunLog(spark, f"{table.path}_attempts").read(), "started_at", "status"
    )
    assert [status for _, status in attempts] == ["FAILED", "COMPLETED", "COMPLETED"]


def test_simulated_failure_aborts_and_discards_uncommitted_partition(
    spark, awkward_dir, out
):
    publishing.resume_after_failure(spark, awkward_dir, out)
    table = Table(spark, f"{out}/stepwise_ledger", "reference_date")
    stored_count = sum(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    )
    assert (
        stored_count
        == table.read().count()
        == Books(spark, awkward_dir).ledger().count()
    )
    attempts = collect_sorted_rows(
        RunLog(spark, f"{table.path}_attempts").read(), "started_at", "status"
    )
    assert [status for _, status in attempts] == ["FAILED", "COMPLETED"]


def test_settlement_export_round_trips_without_dirty_rows(spark, data_dir, out):
    source = str(data_dir / "sf0.001")
    publishing.export_settlement_files(spark, source, out)
    export_dir = Release(spark, f"{out}/settlement_export").current_folder()

    columns = ("reference_date", *SETTLEMENT_FIELDS)
    reloaded = Books(spark, export_dir)
    original = Books(spark, source)
    assert collect_sorted_rows(reloaded.lines, *columns) == collect_sorted_rows(
        original.settlements, *columns
    )
    assert quality.flag_dirty_settlements(spark, export_dir).isEmpty()
    assert {
        part_file.read_text().split("\n")[0]
        for part_file in Path(export_dir).rglob("part-*")
    } == {HEADER}


def test_export_round_trip_preserves_quotes_and_newlines(spark, awkward_dir, out):
    publishing.export_settlement_files(spark, awkward_dir, out)
    export_dir = Release(spark, f"{out}/settlement_export").current_folder()
    columns = ("reference_date", *SETTLEMENT_FIELDS)
    original = collect_sorted_rows(Books(spark, awkward_dir).settlements, *columns)
    assert any("\n" in (row[6] or "") for row in original)
    assert (
        collect_sorted_rows(loads.load_settlements(spark, export_dir), *columns)
        == original
    )


def test_new_export_replaces_previous_export(spark, tmp_path, out):
    for day in ("2025-03-15", "2025-03-16"):
        source = write_sources(tmp_path / day, settlement_rows=[make_line(1, day=day)])
        publishing.export_settlement_files(spark, source, out)
    export_dir = Path(Release(spark, f"{out}/settlement_export").current_folder())
    dir_names = sorted(
        part_file.parent.name for part_file in export_dir.rglob("part-*")
    )
    assert dir_names == ["reference_date=2025-03-16", "settlement_latest.csv"]
    manifest = json.loads(Path(out, "settlement_export/manifest.json").read_text())
    assert manifest["daily"] == f"{export_dir}/settlements"
    assert manifest["latest"] == f"{export_dir}/settlement_latest.csv"


def test_exported_change_batches_preserve_transactions(spark, awkward_dir, out):
    publishing.export_change_batches(spark, awkward_dir, out)
    export_dir = Release(spark, f"{out}/change_export").current_folder()
    exported, original = (
        collect_sorted_rows(
            Books(spark, source).transactions.drop("batch", "payment_method")
        )
        for source in (export_dir, awkward_dir)
    )
    assert exported == original
    for name in ("transactions_batch_1.parquet", "transactions_batch_2.parquet"):
        part_file = pq.ParquetFile(next(Path(export_dir, name).glob("part-*")))
        assert (
            part_file.schema_arrow.names
            == pq.read_schema(Path(awkward_dir, name)).names
        )
        assert part_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_rebuilt_extracts_match_ledger(spark, awkward_dir, out):
    run_log = publishing.rebuild_run_log(spark, awkward_dir, out)
    expected_sql = """
        SELECT run_id, unnest(['I', 'U']) AS op, unnest(['IN_PROGRESS', 'COMPLETED']) AS status,
               reference_date, 'settlement_' || reference_date || '.csv' AS file_name,
               coalesce(lines, 0) AS total_transactions, result_count
        FROM (SELECT reference_date, count(*) AS result_count,
                     row_number() OVER (ORDER BY reference_date) AS run_id
              FROM ledger GROUP BY reference_date)
        LEFT JOIN (SELECT reference_date, count(*) AS lines FROM settlement_lines GROUP BY ALL)
             USING (reference_date)
    """
    without_timestamps = run_log.drop("started_at", "completed_at")
    assert_matches_sql(without_timestamps, awkward_dir, with_shared_ctes(expected_sql))
    timestamp_checks = run_log.selectExpr("op", "completed_at >= started_at").distinct()
    assert collect_sorted_rows(timestamp_checks) == [("I", None), ("U", True)]

    rebuilt = Books(spark, Release(spark, f"{out}/rebuilt_extracts").current_folder())
    columns = (
        "reference_date",
        "transaction_id",
        "category",
        "internal_amount",
        "processor_amount",
    )
    ledger = Books(spark, awkward_dir).ledger()
    assert collect_sorted_rows(
        rebuilt.effective_results, *columns
    ) == collect_sorted_rows(ledger, *columns)
