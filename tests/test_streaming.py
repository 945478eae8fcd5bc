"""Tests that streaming jobs match batch results despite out-of-order data and crashes."""

import random
from collections.abc import Callable
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from settlekit import Table, TableSet
from settlekit.errors import SourceError
from settlekit.plans import streams
from settlekit.plans.reference_sql import reference_sql
from settlekit.sources.layouts import TRANSACTION_EXTRACTS
from settlekit.storage.tables import _VersionedStore
from tests.builders import (
    HEADER,
    make_change,
    make_csv_line,
    make_line,
    result,
    run,
    write_rows,
    write_sources,
    write_text,
)
from tests.costs import costs
from tests.oracle import assert_matches_sql, dates_rewritten, collect_sorted_rows

EXTRACTS = list(TRANSACTION_EXTRACTS.values())


@pytest.fixture
def replay(awkward_dir, tmp_path, out, monkeypatch):
    """Return a function that runs a streaming job over three chunks of randomly ordered rows.

    On the second chunk, the job crashes after publishing its table but before Spark commits the
    micro-batch. The restart therefore reprocesses that batch before moving on to the third chunk.
    """

    def write_chunk(sources: list[str], chunk_index: int) -> None:
        for source in sources:
            rows = pq.read_table(f"{awkward_dir}/{source}.parquet").to_pylist()
            random.Random(0).shuffle(rows)
            write_rows(
                tmp_path / "landing" / source / f"{chunk_index}.parquet",
                source,
                rows[chunk_index::3],
            )

    def run_with_restart(
        job: Callable[..., DataFrame], sources: list[str], table_name: str
    ) -> DataFrame:
        landing_dir = str(tmp_path / "landing")
        run_stream = partial(
            job, landing_dir=landing_dir, output_dir=out, files_per_batch=1
        )
        original_publish = _VersionedStore._publish

        def publish_and_crash(table, *args, **kwargs):
            original_publish(table, *args, **kwargs)
            if table.path.endswith(table_name):
                raise RuntimeError("crashed")

        write_chunk(sources, 0)
        run_stream()
        write_chunk(sources, 1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(_VersionedStore, "_publish", publish_and_crash)
            run_stream()
        write_chunk(sources, 2)
        return run_stream()

    return run_with_restart


def test_settlement_files_stream_matches_batch(spark, awkward_dir, replay, out):
    job = partial(streams.follow_settlement_files, spark, awkward_dir)
    totals_df = replay(job, ["settlement_rows"], "daily_results")
    assert_matches_sql(totals_df, awkward_dir, reference_sql("follow_settlement_files"))
    quarantine_df = Table(spark, f"{out}/received_quarantine").read()
    assert_matches_sql(
        quarantine_df, awkward_dir, reference_sql("settlement_quarantine")
    )


def test_transaction_changes_stream_matches_batch(spark, awkward_dir, replay):
    current_df = replay(
        partial(streams.follow_transaction_changes, spark), EXTRACTS, "transactions"
    )
    assert_matches_sql(
        current_df, awkward_dir, reference_sql("follow_transaction_changes")
    )


def test_settled_volume_stream_matches_batch(spark, awkward_dir, replay):
    hourly_volume_df = replay(
        partial(streams.follow_settled_volume, spark), ["settlement_rows"], "volume"
    )
    assert_matches_sql(
        hourly_volume_df, awkward_dir, reference_sql("follow_settled_volume")
    )


def test_settlement_status_stream_matches_batch(spark, awkward_dir, replay):
    job = partial(streams.follow_settlement_status, spark)
    status_df = replay(job, [*EXTRACTS, "settlement_rows"], "settlement_status")
    assert_matches_sql(
        status_df, awkward_dir, reference_sql("follow_settlement_status")
    )


def test_daily_health_stream_matches_batch(spark, awkward_dir, replay):
    job = partial(streams.follow_daily_health, spark, awkward_dir)
    health_df = replay(job, ["reconciliation_results"], "live_results")
    assert_matches_sql(health_df, awkward_dir, reference_sql("follow_daily_health"))


def test_new_csv_file_rewrites_only_its_date_partition(spark, tmp_path, out):
    source_dir = write_sources(
        tmp_path, transactions_batch_1=[make_change(1), make_change(2)]
    )
    landing_dir = tmp_path / "landing"
    results_table = Table(spark, f"{out}/daily_results")
    run_stream = partial(
        streams.follow_settlement_files,
        spark,
        source_dir,
        str(landing_dir),
        out,
        csv=True,
    )
    write_text(landing_dir / "a/settlement_2025-03-15.csv", HEADER, make_csv_line(1))
    write_text(landing_dir / "a/settlement_2025-03-30.csv", HEADER, make_csv_line(3))
    run_stream()
    untouched_files = results_table.read([date(2025, 3, 30)]).inputFiles()

    write_text(
        landing_dir / "b/settlement_2025-03-15.csv",
        HEADER,
        make_csv_line(1),
        make_csv_line(2),
    )
    run_stream()
    assert results_table.read([date(2025, 3, 30)]).inputFiles() == untouched_files
    assert collect_sorted_rows(
        results_table.read([date(2025, 3, 15)]), "file_name", "line_no", "category"
    ) == [
        ("a/settlement_2025-03-15.csv", 2, "MATCHED"),
        ("b/settlement_2025-03-15.csv", 3, "MATCHED"),
    ]

    all_files = results_table.read().inputFiles()
    run_stream()
    assert results_table.read().inputFiles() == all_files


def test_stream_ingests_new_extract_and_fails_on_missing_columns(spark, tmp_path, out):
    run_stream = partial(streams.follow_transaction_changes, spark, str(tmp_path), out)
    null_merchant_change = make_change(1, merchant_id=None)
    write_rows(
        tmp_path / "transactions_batch_1/a.parquet", EXTRACTS[0], [null_merchant_change]
    )
    run_stream()
    write_rows(
        tmp_path / "transactions_batch_3/b.parquet", EXTRACTS[1], [make_change(2)]
    )
    assert collect_sorted_rows(run_stream(), "id", "amount") == [(1, 10), (2, 10)]

    invalid_file = tmp_path / "transactions_batch_3/c.parquet"
    write_rows(invalid_file, EXTRACTS[1], [make_change(1, op="U")])
    pq.write_table(
        pq.read_table(invalid_file).drop(["amount", "merchant_id"]), invalid_file
    )
    with pytest.raises(
        SourceError, match="c.parquet lacks required columns: merchant_id,amount"
    ):
        run_stream()
    stored_df = Table(spark, f"{out}/live_transactions").read()
    assert collect_sorted_rows(stored_df, "batch", "amount") == [(1, 10), (3, 10)]


def test_single_date_batch_does_not_recount_or_rewrite_other_partitions(
    spark, tmp_path, out
):
    source_dir = write_sources(tmp_path, reconciliation_runs=[run(1)])
    landing_dir = tmp_path / "landing"

    def ingest_day(day: int) -> None:
        created_at = f"2025-03-{day}T09:00:00"
        row_by_source = {
            EXTRACTS[0]: make_change(day, created=created_at),
            "settlement_rows": make_line(day, day=created_at[:10]),
            "reconciliation_results": result(day, 1, created_at=f"{created_at}+00:00"),
        }
        for name, row in row_by_source.items():
            write_rows(landing_dir / name / f"{day}.parquet", name, [row])
        streams.follow_settlement_status(spark, str(landing_dir), out)
        streams.follow_daily_health(spark, source_dir, str(landing_dir), out)

    ingest_day(10)
    events_table, status_table = (
        Table(spark, f"{out}/settlement_{name}") for name in ("events", "status")
    )
    with dates_rewritten(events_table) as event_dates, dates_rewritten(
        status_table
    ) as status_dates:
        ingest_day(20)
    assert event_dates == status_dates == {date(2025, 3, 20)}
    assert (
        not TableSet(spark, f"{out}/live_results").table("counts").superseded_folders()
    )
    assert collect_sorted_rows(
        Table(spark, f"{out}/live_daily_health").read(), "result_count"
    ) == [(2,)]


def test_status_batch_writes_only_new_events_and_status_rows(spark, tmp_path, out):
    run_stream = partial(streams.follow_settlement_status, spark, str(tmp_path), out)
    ids = range(100)
    write_rows(
        tmp_path / EXTRACTS[0] / "a.parquet", EXTRACTS[0], [make_change(n) for n in ids]
    )
    write_rows(
        tmp_path / "settlement_rows/a.parquet",
        "settlement_rows",
        [make_line(n) for n in ids],
    )
    run_stream()
    backdated_change = make_change(
        1, created="2025-01-01T12:00:00", at="2025-03-20T12:00:00", op="U"
    )
    write_rows(tmp_path / EXTRACTS[0] / "b.parquet", EXTRACTS[0], [backdated_change])
    with costs(spark) as metrics:
        status_df = run_stream()
    assert collect_sorted_rows(status_df.groupBy("standing").count()) == [
        ("MATCHED", 99),
        ("OUTSIDE_WINDOW", 1),
    ]
    assert metrics["outputRecords"] == 1 + len(ids)


def test_compaction_merges_fragmented_partitions_and_keeps_appends_idempotent(
    spark, out
):
    table = Table(spark, out, "day")
    days = [date(2025, 3, day) for day in (1, 2, 2, 2)]
    for batch_id, day in enumerate(days):
        batch_df = spark.range(batch_id, batch_id + 1).withColumn("day", lit(day))
        table.append(batch_df, batch_id)
    with dates_rewritten(table) as rewritten_dates:
        table.compact(most_loads=2).append(batch_df, batch_id)
    assert rewritten_dates == {date(2025, 3, 2)}
    assert len(table.read().inputFiles()) == 2
    assert collect_sorted_rows(table.read()) == list(enumerate(days))


def test_results_are_not_shuffled_per_window_date(spark, tmp_path, out):
    changes = [make_change(n, created="2025-03-10T12:00:00") for n in range(500)]
    source_dir = write_sources(tmp_path, transactions_batch_1=changes)
    lines = [make_line(day, day=f"2025-03-{day}") for day in range(10, 18)]
    write_rows(tmp_path / "landing/settlement_rows/a.parquet", "settlement_rows", lines)
    with costs(spark) as metrics:
        streams.follow_settlement_files(
            spark, source_dir, str(tmp_path / "landing"), out
        )
    assert Table(spark, f"{out}/daily_results").read().count() == len(lines) * len(
        changes
    )
    assert metrics["shuffleWriteRecords"] < 2 * len(changes)
