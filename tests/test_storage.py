"""Tests for versioned tables, upserts and temporary storage."""

import itertools
import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from settlekit import Books, Table, TableSet
from settlekit.errors import QualityError, StorageError
from settlekit.operators.frames import create_small_df
from settlekit.operators.merges import CdcTable, upsert
from settlekit.plans import loads
from settlekit.quality.rules import unique_key_check
from settlekit.storage.scratch import interim_storage, materialize, scratch_folder
from tests.builders import (
    HEADER,
    make_change,
    make_csv_line,
    make_line,
    write_sources,
    write_text,
)
from tests.oracle import collect_sorted_rows

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "day date, key int")


@pytest.fixture
def table(spark, out, rows) -> Table:
    return Table(spark, out, "day").overwrite(
        rows((FIRST, 1), (SECOND, 2), (THIRD, 3), (None, 4))
    )


def test_replace_dates_clears_empty_partitions_and_preserves_others(table, rows):
    snapshot_df = table.read()
    untouched_files = table.read([THIRD]).inputFiles()
    table.replace_dates(rows((FIRST, 9)), [FIRST, SECOND])
    assert collect_sorted_rows(table.read()) == [(FIRST, 9), (THIRD, 3), (None, 4)]
    assert table.read([THIRD]).inputFiles() == untouched_files
    assert snapshot_df.count() == 4
    reopened_table = Table(table.spark, table.path)
    superseded = sorted(
        Path(folder).name for folder in reopened_table.superseded_folders()
    )
    assert superseded == [f"day={FIRST}", f"day={SECOND}"]


def test_replace_dates_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(StorageError, match=str(SECOND)):
        table.replace_dates(rows((SECOND, 9)), [FIRST])
    assert table.read().count() == 4


def test_failed_quality_check_leaves_table_unchanged(table, rows):
    with pytest.raises(QualityError, match="duplicate key"):
        table.overwrite(rows((FIRST, 7), (SECOND, 7)), check=unique_key_check("key"))
    assert collect_sorted_rows(table.read(), "key") == [(1,), (2,), (3,), (4,)]


def test_manifest_lists_only_current_files(table, rows):
    table.replace_dates(rows((FIRST, 9)), [FIRST])
    with pytest.raises(QualityError):
        table.overwrite(rows((FIRST, 7), (SECOND, 7)), check=unique_key_check("key"))
    manifest_files = json.loads(Path(table.path, "manifest.json").read_text())["files"]
    keys = duckdb.read_parquet(manifest_files).select("key").fetchall()
    assert sorted(keys) == [(2,), (3,), (4,), (9,)]
    assert len(table.superseded_folders()) == 1


def test_table_set_writes_are_visible_to_readers_only_after_commit(spark, out, rows):
    tables = TableSet(spark, out)
    for name in "ab":
        tables.table(name, "day").overwrite(rows((FIRST, 1)))
    assert tables.table("a").exists() and not TableSet(spark, out).table("a").exists()
    tables.commit({"read": "so far"})
    reopened = TableSet(spark, out)
    assert (reopened.table("b").read().count(), reopened.notes()) == (
        1,
        {"read": "so far"},
    )


def test_conflicting_concurrent_write_is_rejected(table, rows):
    with pytest.raises(StorageError, match="another job"):
        table.overwrite(
            rows((FIRST, 7)), check=lambda _: table.overwrite(rows((FIRST, 8)))
        )
    assert collect_sorted_rows(table.read()) == [(FIRST, 8)]


def test_empty_table_preserves_schema(table, rows):
    empty_df = table.overwrite(rows()).read()
    assert (empty_df.dtypes, empty_df.count()) == ([("day", "date"), ("key", "int")], 0)


def test_append_is_idempotent_per_batch_id(spark, out, rows):
    table = Table(spark, out)
    for batch_id in (0, 1, 1):
        table.append(rows((FIRST, batch_id)), batch_id)
    assert collect_sorted_rows(table.read(), "key") == [(0,), (1,)]


def test_upsert_moves_and_deletes_rows(table, rows):
    untouched_files = table.read([THIRD]).inputFiles()
    upsert(table, rows((SECOND, 1)), "key", touched=rows((None, 1), (None, 4)))
    assert collect_sorted_rows(table.read()) == [(SECOND, 1), (SECOND, 2), (THIRD, 3)]
    assert table.read([THIRD]).inputFiles() == untouched_files


def test_cdc_table_state_is_independent_of_arrival_order(spark, tmp_path, out):
    ops_by_scenario = {"deleted": "IUD", "inserted again": "IDI"}
    cases = list(itertools.product(ops_by_scenario, itertools.permutations(range(3))))
    changes = [
        make_change(
            case_id,
            op=op,
            at=f"2025-03-2{step}T00:00:00",
            status=scenario,
            description=str(batch),
        )
        for case_id, (scenario, arrival_order) in enumerate(cases)
        for step, (op, batch) in enumerate(
            zip(ops_by_scenario[scenario], arrival_order)
        )
    ]
    log_df = Books(
        spark, write_sources(tmp_path, transactions_batch_1=changes)
    ).transaction_log
    cdc_table = CdcTable(Table(spark, out, "created_date"), "transaction_id")
    for batch in "0120":
        cdc_table.apply(log_df.filter(log_df.description == batch))
    assert (
        collect_sorted_rows(cdc_table.table.read(), "status")
        == [("inserted again",)] * 6
    )
    assert cdc_table.deletes.read().count() == 12


def test_transaction_merge_is_incremental_and_idempotent(spark, tmp_path, out):
    first_source_dir = write_sources(
        tmp_path / "a", transactions_batch_1=[make_change(1), make_change(2)]
    )
    loads.merge_transaction_changes(spark, first_source_dir, out, batch=1)
    table = Table(spark, f"{out}/merged_transactions")
    assert "payment_method" not in table.read().columns

    extract = [
        make_change(2, op="D"),
        make_change(3, created="2025-05-05T00:00:00", payment_method="pix"),
    ]
    second_source_dir = write_sources(
        tmp_path / "b", transactions_batch_1=None, transactions_batch_2=extract
    )
    actions_df = loads.merge_transaction_changes(spark, second_source_dir, out)
    assert collect_sorted_rows(actions_df, "id", "action") == [
        (1, "UNCHANGED"),
        (2, "DELETED"),
        (3, "INSERTED"),
    ]
    rerun_df = loads.merge_transaction_changes(spark, second_source_dir, out)
    assert collect_sorted_rows(rerun_df, "id", "action") == [
        (1, "UNCHANGED"),
        (3, "UNCHANGED"),
    ]
    assert collect_sorted_rows(table.read(), "id", "payment_method") == [
        (1, None),
        (3, "pix"),
    ]


def test_repeated_settlement_merge_audits_replaced_values_once(spark, tmp_path, out):
    source_dir = write_sources(tmp_path, settlement_rows=[make_line(1), make_line(2)])
    write_text(
        tmp_path / "inbox/settlement_2025-03-16.csv",
        HEADER,
        make_csv_line(2, "12.00"),
        "short",
    )
    for expected_action in ("UPDATED", "RESENT"):
        merged_df = loads.merge_settlement_deliveries(
            spark, source_dir, out, str(tmp_path / "inbox")
        )
        assert collect_sorted_rows(merged_df, "amount", "action") == [
            (10, "KEPT"),
            (12, expected_action),
        ]
    replaced_df = Table(spark, f"{out}/settlements_by_reference_replaced").read()
    assert collect_sorted_rows(replaced_df, "processor_reference", "amount") == [
        ("REF-2", Decimal("10.00"))
    ]
    assert collect_sorted_rows(
        Table(spark, f"{out}/inbox_quarantine").read(), "line_text"
    ) == [("short",)]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows((FIRST, 1))).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_interim_storage_deletes_files_on_exit(spark, rows):
    with interim_storage(spark) as store:
        file = Path(store(rows((FIRST, 1))).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")
