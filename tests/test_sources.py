"""Tests for reading extracts, CSV files and additional processor feeds."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from settlekit import Books, Table
from settlekit.errors import SourceError
from settlekit.functions.money import parse_amount
from settlekit.plans import ledger, loads, quality, warehouse
from settlekit.sources.layouts import BIGINT, TEXT, SourceSchema
from settlekit.sources.processors import ProcessorFeed
from settlekit.sources.settlement_files import read_settlement_files, read_text_lines
from tests.builders import (
    HEADER,
    make_change,
    make_csv_line,
    make_line,
    make_merchant,
    make_uuid,
    write_rows,
    write_sources,
    write_text,
)
from tests.oracle import collect_sorted_rows


def rewrite_parquet(path, transform) -> None:
    pq.write_table(transform(pq.read_table(path)), path)


def test_load_fails_on_missing_column(spark, tmp_path, out):
    source = write_sources(tmp_path, transactions_batch_1=[make_change(1)])
    rewrite_parquet(
        tmp_path / "transactions_batch_1.parquet", lambda table: table.drop(["amount"])
    )
    with pytest.raises(SourceError, match="lacks required columns: amount"):
        loads.load_transactions(spark, source, out)
    assert not Table(spark, f"{out}/transactions").exists()


def test_added_column_is_preserved_and_logged(spark, tmp_path, out, caplog):
    source = write_sources(
        tmp_path,
        transactions_batch_1=[make_change(1)],
        transactions_batch_2=[make_change(2)],
    )
    batch_path = tmp_path / "transactions_batch_2.parquet"
    rewrite_parquet(
        batch_path, lambda table: table.append_column("channel", pa.array(["app"]))
    )
    loads.load_transactions(spark, source, out)
    stored = Table(spark, f"{out}/transactions").read()
    assert collect_sorted_rows(stored, "id", "channel") == [(1, None), (2, "app")]
    assert "transactions_batch_2 adds columns: payment_method, channel" in caplog.text


def test_additional_extract_is_included_in_change_log(spark, tmp_path):
    source = write_sources(
        tmp_path, transactions_batch_1=[make_change(1), make_change(2)]
    )
    new_changes = [make_change(1, op="D"), make_change(3)]
    write_rows(
        tmp_path / "transactions_batch_3.parquet", "transactions_batch_2", new_changes
    )
    assert collect_sorted_rows(Books(spark, source).transactions, "id", "batch") == [
        (2, 1),
        (3, 3),
    ]


def test_additional_extract_is_included_in_quality_checks(spark, tmp_path):
    source = write_sources(tmp_path, settlement_rows=[make_line(3, status="REVERSED")])
    write_rows(
        tmp_path / "transactions_batch_3.parquet",
        "transactions_batch_2",
        [make_change(3)],
    )
    acceptance = quality.dataset_acceptance_checks(spark, source)
    assert ("orphan_reversals", 0, True) in collect_sorted_rows(acceptance)
    assert (3, "amount", True, 1, 1, "SAME") in collect_sorted_rows(
        quality.schema_drift_report(spark, source)
    )
    for check in (quality.source_freshness, quality.dataset_fingerprint):
        row_counts = collect_sorted_rows(
            check(spark, source), "source_name", "row_count"
        )
        assert ("transactions_batch_3", 1) in row_counts


def test_all_loads_fail_on_missing_csv_column(spark, tmp_path, out):
    source = write_sources(tmp_path, settlement_rows=None)
    write_text(tmp_path / "csv/settlement_2025-03-15.csv", HEADER, make_csv_line(1))
    loads.load_settlements(spark, source, out)
    header_without_amount = HEADER.replace("amount", "x")
    write_text(
        tmp_path / "csv/settlement_2025-03-15.csv",
        header_without_amount,
        make_csv_line(1),
    )
    for job in (
        loads.load_settlements,
        ledger.reconcile_ledger,
        warehouse.build_warehouse,
    ):
        with pytest.raises(SourceError, match="lacks required columns"):
            job(spark, source, out)
    assert Table(spark, f"{out}/settlements").read().count() == 1


def test_parses_multiline_fields_and_isolates_unclosed_quotes(spark, tmp_path):
    # The malformed lines are synthetic test data.
    references = [
        '"a\n\n""b""\r\nc"',
        '"ends\n"',
        '"\nstarts"',
        '"open',
        "plain",
        '"open',
        "last",
    ]
    lines = [
        make_csv_line(1, processor_reference=reference) for reference in references
    ]
    write_text(tmp_path / "settlement_2025-03-15.csv", HEADER, *lines)
    parsed = read_settlement_files(spark, str(tmp_path))
    assert sorted(
        collect_sorted_rows(parsed, "line_no", "processor_reference", "defect")
    ) == [
        (2, 'a\n\n"b"\r\nc', None),
        (6, "ends\n", None),
        (8, "\nstarts", None),
        (10, None, "MALFORMED"),
        (11, "plain", None),
        (12, None, "MALFORMED"),
        (13, "last", None),
    ]


def test_ingest_appends_new_files_and_overwrites_redelivered_files(
    spark, tmp_path, out
):
    deliveries = [
        (15, [make_csv_line(1), "bad"]),
        (16, [make_csv_line(2), "worse"]),
        (16, [make_csv_line(3)]),
    ]
    for number, (day, lines) in enumerate(deliveries):
        write_text(tmp_path / f"{number}/settlement_2025-03-{day}.csv", HEADER, *lines)
        loads.ingest_settlement_files(
            spark, str(tmp_path), out, str(tmp_path / str(number))
        )
    accepted = Table(spark, f"{out}/inbox_accepted").read()
    assert collect_sorted_rows(accepted, "transaction_id") == [
        (make_uuid(1),),
        (make_uuid(3),),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{out}/inbox_quarantine").read(), "line_text"
    ) == [("bad",)]


def test_column_names_resolve_case_insensitively_and_by_alias(spark, tmp_path):
    source = write_sources(tmp_path, enterprise_company=[make_merchant(1)])
    aliases = {"op": "Op", "tax_document": "document"}
    rewrite_parquet(
        tmp_path / "enterprise_company.parquet",
        lambda table: table.rename_columns(aliases),
    )
    merchants = Books(spark, source).merchants
    assert collect_sorted_rows(merchants, "op", "tax_document") == [
        ("I", "00000001000100")
    ]


def test_dropped_and_retyped_columns_are_reported_as_schema_drift(spark, tmp_path):
    source = write_sources(tmp_path, transactions_batch_2=[make_change(2)])
    rewrite_parquet(
        tmp_path / "transactions_batch_2.parquet",
        lambda table: table.drop(["description", "id"]).append_column(
            "id", pa.array(["2"])
        ),
    )
    report = quality.schema_drift_report(spark, source).filter(
        "drift <> 'SAME' AND batch = 2"
    )
    assert collect_sorted_rows(report, "column_name", "drift", "is_present") == [
        ("description", "DROPPED", False),
        ("id", "RETYPED", True),
        ("payment_method", "ADDED", True),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, settings):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    line_counts = {"a b+c/big.csv": 900, "small.csv": 3, "tiny.csv": 1}
    for name, count in line_counts.items():
        write_text(
            tmp_path / "in box" / name,
            *[f"é{number}" for number in range(1, count + 1)],
        )
    expected = {
        (name, n, f"é{n}")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    }
    assert (
        set(collect_sorted_rows(read_text_lines(spark, str(tmp_path / "in box"))))
        == expected
    )


def test_files_outside_date_range_are_pruned(spark, tmp_path):
    for day in range(1, 8):
        write_text(tmp_path / f"2024-01-01/settlement_2025-03-0{day}.csv", str(day))
    write_text(tmp_path / "reference_date=2025-03-03/part-0.csv", "piece")
    lines = read_text_lines(spark, str(tmp_path), date(2025, 3, 2), date(2025, 3, 3))
    assert collect_sorted_rows(lines, "line_text") == [("2",), ("3",), ("piece",)]
    assert lines.rdd.getNumPartitions() <= 3


def test_file_discovery_finds_daily_files_and_ignores_undated_copy(spark, tmp_path):
    source = write_sources(tmp_path, settlement_rows=None)
    with pytest.raises(SourceError, match="settlement_rows"):
        Books(spark, source).raw("settlement_rows")
    write_text(
        tmp_path / "processor/settlement_2025-03-15.csv",
        HEADER,
        make_csv_line(1),
        ending="\r\n",
    )
    write_text(tmp_path / "settlement_newest.csv", HEADER, make_csv_line(1))
    lines = Books(spark, source).raw_lines
    assert collect_sorted_rows(lines, "file_name", "status") == [
        ("settlement_2025-03-15.csv", "SETTLED")
    ]


def test_empty_directory_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="no settlement files"):
        read_text_lines(spark, str(tmp_path))


def test_ingest_maps_columns_by_header_and_quarantines_bad_records(
    spark, tmp_path, out
):
    # The malformed lines are synthetic test data.
    inbox = tmp_path / "inbox"
    name = "settlement_2025-03-15.csv"
    write_text(
        inbox / "a" / name,
        HEADER,
        make_csv_line(1),
        "",
        make_csv_line(2, "1,5"),
        make_csv_line(3, "x"),
    )
    write_text(
        inbox / "b" / name,
        '\ufeffSTATUS,"Amount",note, currency ,settled_at,'
        "processor_reference,merchant_id,transaction_id",
        f'settled,"87,40","a ""b""",brl,2025-03-15T13:00:00,,merch_1,{make_uuid(4).upper()}',
        ending="\r\n",
    )
    write_text(inbox / "c" / name, HEADER.replace("amount", "value"), make_csv_line(5))
    write_text(inbox / "d" / name, HEADER)

    for _ in range(2):
        lines = loads.ingest_settlement_files(
            spark, str(tmp_path), out, inbox_dir=str(inbox)
        )

    assert collect_sorted_rows(
        lines, "file_name", "line_no", "outcome", "faults", "amount"
    ) == [
        (f"a/{name}", 2, "ACCEPTED", None, Decimal("10.00")),
        (f"a/{name}", 4, "MALFORMED", None, None),
        (f"a/{name}", 5, "REJECTED", "amount", None),
        (f"b/{name}", 2, "ACCEPTED", None, Decimal("87.40")),
        (f"c/{name}", 2, "BAD_HEADER", None, None),
    ]
    quarantined = Table(spark, f"{out}/inbox_quarantine").read()
    assert collect_sorted_rows(quarantined, "line_text") == [
        (make_csv_line(2, "1,5"),),
        (make_csv_line(3, "x"),),
        (make_csv_line(5),),
    ]


def test_new_processor_requires_only_column_mapping(spark, tmp_path, out):
    source = write_sources(tmp_path)
    entries = {
        "seq": [1, 2],
        "payment": [make_uuid(1), make_uuid(2)],
        "value": ["3,50", "lots"],
    }
    pq.write_table(pa.table(entries), tmp_path / "third.parquet")
    feed = ProcessorFeed(
        processor="THIRD",
        source_name="third",
        layout=SourceSchema({"seq": BIGINT, "payment": TEXT, "value": TEXT}),
        entry_key="seq",
        mapping=lambda: {
            "transaction_id": col("payment"),
            "merchant_id": lit("MERCH_1"),
            "amount": parse_amount(col("value")),
            "currency": lit("EUR"),
            "settled_at": timestamp_seconds(lit(86_399)),
            "processor_reference": col("seq").cast("string"),
            "status": lit("SETTLED"),
        },
    )
    unified = loads.unify_processor_feeds(spark, source, out, feeds=[feed])
    assert collect_sorted_rows(
        unified, "processor", "reference_date", "settled_at", "amount"
    ) == [
        ("THIRD", date(1970, 1, 1), datetime(1970, 1, 1, 23, 59, 59), Decimal("3.50"))
    ]
    rejected = Table(spark, f"{out}/feed_quarantine").read()
    assert collect_sorted_rows(rejected, "source_position", "faults") == [(2, "amount")]
