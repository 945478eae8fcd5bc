"""Tests for quality gates, rules, load metrics, fingerprints and outage diagnosis."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from settlekit import Table
from settlekit.errors import QualityError
from settlekit.operators.frames import create_small_df
from settlekit.plans import quality
from settlekit.quality.fingerprints import fingerprint_tables
from settlekit.quality.rules import STOP, Rule
from tests.builders import make_change, make_line, result, run, write_sources
from tests.oracle import collect_sorted_rows


def test_quality_gate_holds_incomplete_file_and_publishes_others(spark, tmp_path, out):
    days = ["2025-03-01", "2025-03-02", "2025-03-03"]
    lines = [make_line(number, day=day) for number, day in enumerate(days)] + [
        make_line(2, day=days[2])
    ]
    runs = [run(1, days[0]), run(2, days[1], total_transactions=5)]
    source = write_sources(tmp_path, settlement_rows=lines, reconciliation_runs=runs)
    quality.quality_gate(spark, source, out)

    def read_table_rows(table_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(Table(spark, f"{out}/{table_name}").read(), *columns)

    assert read_table_rows("file_verdicts", "verdict", "reasons") == [
        ("PASS", None),
        ("STOP", "wrong_total"),
        ("WARN", "no_declared_total,repeat_lines"),
    ]
    assert read_table_rows("gated_settlements", "processor_reference") == [
        ("REF-0",),
        ("REF-2",),
    ]
    assert read_table_rows("held_lines", "processor_reference") == [("REF-1",)]


def test_custom_rule_fails_load_after_report_is_written(spark, tmp_path, out):
    source = write_sources(
        tmp_path, transactions_batch_1=[make_change(1), make_change(2, currency="JPY")]
    )
    rule = Rule("foreign_currency", "transactions", col("currency") != "BRL", STOP)
    with pytest.raises(QualityError, match="foreign_currency: 1 rows"):
        quality.quality_report(spark, source, out, extra_rules=[rule], enforce=True)
    report = collect_sorted_rows(Table(spark, f"{out}/quality_report").read())
    assert len(report) == 12 and ("foreign_currency", "STOP", 2, 1) in report


def test_each_load_appends_its_own_metrics(spark, tmp_path, out):
    source = write_sources(
        tmp_path,
        settlement_rows=[make_line(1, "10,0"), make_line(1), make_line(2, "?")],
    )
    for _ in range(2):
        metrics = quality.load_metrics(spark, source, out)
    assert collect_sorted_rows(metrics) == [
        ("settlements", date(2025, 3, 15), 3, 1, 1, 1, 1)
    ]
    assert (
        Table(spark, f"{out}/load_metrics").read().select("load_id").distinct().count()
        == 2
    )


def test_missing_source_is_logged_without_aborting_checks(spark, tmp_path, caplog):
    source = write_sources(
        tmp_path, settlement_rows=[make_line(1, "1,5")], reconciliation_runs=None
    )
    checks = dict(
        collect_sorted_rows(
            quality.dataset_acceptance_checks(spark, source).drop("passed")
        )
    )
    assert (len(checks), checks["empty_sources"], checks["comma_amounts"]) == (10, 5, 1)
    assert "missing source" in caplog.text and "reconciliation_runs" in caplog.text

    row_counts = dict(
        collect_sorted_rows(
            quality.source_freshness(spark, source), "source_name", "row_count"
        )
    )
    assert len(row_counts) == 8
    assert (row_counts["reconciliation_runs"], row_counts["enterprise_company"]) == (
        None,
        0,
    )


def test_fingerprint_handles_multiple_arrow_batches_and_duplicates(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    ids = [f"abc{number}" for number in range(25)] + ["abc1"] * 1_234 + ["abcé"]
    df = create_small_df(spark, [(value,) for value in ids], "id string")
    bucket_digest = hashlib.md5("|".join(sorted(ids)).encode()).hexdigest()
    assert collect_sorted_rows(fingerprint_tables({"copy": df}, "id")) == [
        ("copy", "TOTAL", len(ids), hashlib.md5(bucket_digest.encode()).hexdigest()),
        ("copy", "abc", len(ids), bucket_digest),
    ]


def test_diagnosis_reports_root_cause_for_each_outage_type(spark, tmp_path):
    def march_date(day: int) -> str:
        return f"2025-03-{day:02}"

    runs = [run(n, march_date(n)) for n in (1, 3, 4, 5, 6)]
    runs += [
        run(7, march_date(7), "FAILED"),
        run(8, march_date(8), "IN_PROGRESS"),
        run(11, march_date(1), "FAILED"),
    ]
    source = write_sources(
        tmp_path,
        transactions_batch_1=[
            make_change(n, created=f"{march_date(n)}T09:00:00") for n in range(1, 9)
        ],
        settlement_rows=[
            make_line(n, day=march_date(n)) for n in (1, 5, 6, 6, 6, 7, 8, 9)
        ]
        + [make_line(4, "?", march_date(4))],
        reconciliation_runs=runs,
        reconciliation_results=[result(1, 1), result(6, 6), result(7, 7)],
    )
    findings = quality.outage_diagnosis(spark, source)
    outage_columns = [F.day("outage_start"), "outage_days", "is_ongoing"]
    actual = findings.select(F.day("reference_date"), "stage", "cause", *outage_columns)
    assert collect_sorted_rows(actual) == [
        (2, "DELIVERY", "NO_FILES", 2, 4, False),
        (3, "DELIVERY", "FILE_MISSING", 2, 4, False),
        (4, "DELIVERY", "FILE_UNREADABLE", 2, 4, False),
        (5, "RESULTS", "RESULTS_MISSING", 2, 4, False),
        (6, "RESULTS", "RESULTS_INCOMPLETE", None, None, False),
        (7, "RUN", "RUN_FAILED", 7, 3, True),
        (8, "RUN", "RUN_STUCK", 7, 3, True),
        (9, "CHANGE_FEED", "FEED_SILENT", 7, 3, True),
        (9, "RUN", "RUN_NOT_STARTED", 7, 3, True),
    ]
