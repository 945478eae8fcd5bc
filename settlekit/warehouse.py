"""Warehouse table definitions, full refreshes and incremental loads."""

import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from settlekit.books import Books
from settlekit.domain import COMPLETED, DELETE, FAILED
from settlekit.errors import QualityError, SourceError
from settlekit.functions.times import utc_date
from settlekit.operators.calendars import collect_distinct_dates, is_in_dates
from settlekit.operators.changes import deduplicate_changes, is_op, get_latest_changes
from settlekit.operators.frames import create_small_df, union_all
from settlekit.operators.merchants import build_merchant_dimension
from settlekit.operators.merges import (
    Dates,
    CdcTable,
    find_dates_with_keys,
    overwrite_changed_partitions,
    upsert,
)
from settlekit.operators.runs import with_run_details, build_run_dimension
from settlekit.operators.settlements import deduplicate_within_date, volume_lines
from settlekit.operators.skew import repartition_unless_skewed, find_hot_keys, lookup
from settlekit.progress import Progress
from settlekit.quality import rules
from settlekit.quality.controls import check_file_totals
from settlekit.reports.finance import daily_volume
from settlekit.reports.operations import daily_health
from settlekit.session import run_concurrently
from settlekit.sources.extracts import added_columns
from settlekit.sources.layouts import CORE_SOURCES, get_source_schema
from settlekit.sources.settlement_files import require_headers
from settlekit.storage.scratch import Materializer, interim_storage
from settlekit.storage.tables import HIGH_COMPRESSION_CODEC, Table, TableSet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table's unique key and optional date partition column."""

    key: tuple[str, ...]
    date_column: str | None = None


TABLE_SPECS = {
    "dim_merchant": TableSpec(("merchant_id",)),
    "dim_run": TableSpec(("run_id",), "reference_date"),
    "fact_transaction": TableSpec(("transaction_id",), "created_date"),
    "fact_settlement": TableSpec(("file_name", "line_no"), "reference_date"),
    "fact_result": TableSpec(("result_id",), "reference_date"),
    "quarantine": TableSpec(("file_name", "line_no"), "reference_date"),
    "compliance_history": TableSpec(("id", "op", "changed_at"), "change_date"),
    "operations_daily": TableSpec(("reference_date",), "reference_date"),
    "finance_daily": TableSpec(("business_date", "currency"), "business_date"),
}
SUMMARY_TABLES = ("operations_daily", "finance_daily")

# State for incremental loads: tombstones, which take precedence over older late-arriving changes,
# and results of runs that are not currently effective but may become so.
STATE_TABLE_SPECS = {
    "deleted_transactions": TableSpec(("id", "changed_at", "batch")),
    "idle_results": TableSpec(("result_id",), "change_month"),
}

STAGE_SCHEMA = (
    "build string, stage string, status string, seconds double, row_count bigint"
)


def list_change_log_sources(books: Books) -> list[str]:
    return [
        name
        for name in books.with_further_extracts(CORE_SOURCES)
        if name != "settlement_rows"
    ]


class Warehouse(TableSet):
    """The latest published warehouse snapshot in an output folder, indexed by table name."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, f"{output_dir}/warehouse", HIGH_COMPRESSION_CODEC)
        self.stages = Table(spark, f"{output_dir}/warehouse_stages")

    def __getitem__(self, name: str) -> Table:
        date_column = (TABLE_SPECS | STATE_TABLE_SPECS)[name].date_column
        return self.table(name, *([date_column] if date_column else []))

    def read(self) -> dict[str, DataFrame]:
        """Return the nine public tables, keyed by name."""
        tables = run_concurrently(
            self.spark, *[self[name].read for name in TABLE_SPECS]
        )
        return dict(zip(TABLE_SPECS, tables, strict=True))


@dataclass(frozen=True)
class QualityGate:
    """Optional checks that fail a load on STOP rule violations or control total mismatches."""

    row_rules: Sequence[rules.Rule] = ()
    declared_totals: bool = False

    def check(self, books: Books, cdc_batch: Books, settlement_batch: Books) -> None:
        """Validate the incoming CDC records and settlement lines before they are loaded."""
        if self.declared_totals:
            file_checks = check_file_totals(
                settlement_batch.raw_lines, books.effective_runs
            )
            if failed_file := file_checks.filter("is_stopped").first():
                raise QualityError(
                    f"{failed_file.file_name} contradicts its declared total"
                )
        if self.row_rules:
            populations = rules.build_rule_populations(
                cdc_batch.transactions,
                books.merchants,
                cdc_batch.results,
                books.runs,
                settlement_batch.settlements,
            )
            rules.enforce_rules(rules.evaluate_rules(self.row_rules, populations))


def _build_run_rows(books: Books) -> DataFrame:
    return build_run_dimension(books.runs).join(
        books.runs.select("run_id", "changed_at"), "run_id"
    )


def _build_history_rows(changes: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_changes(changes, "transaction_id")
    return deduplicated_df.withColumn("change_date", utc_date("changed_at"))


def _split_results(results: DataFrame) -> dict[str, DataFrame]:
    """Split results with run details by target table, based on whether their run is effective."""
    is_effective = col("run_status").isNotNull()
    month = trunc(utc_date("changed_at"), "month")
    return {
        "fact_result": results.filter(is_effective),
        "idle_results": results.filter(~is_effective).withColumn("change_month", month),
    }


class _WarehouseLoad:
    """A single load, whose writes are not visible to readers until the warehouse commits."""

    def __init__(self, warehouse: Warehouse, materialize: Materializer):
        self.tables = warehouse
        self.store = materialize
        self.spark = warehouse.spark
        self.load_id = uuid.uuid4().hex
        self.rewritten: dict[str, Dates] = {}
        self.row_counts: dict[str, int] = {}
        self.stages: list[tuple] = []

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Log a stage's status, duration and, if it wrote a table, row count."""
        status, start_time = FAILED, time.monotonic()
        try:
            yield
            status = COMPLETED
        finally:
            seconds = time.monotonic() - start_time
            row_count = self.row_counts.get(name, 0)
            self.stages.append((self.load_id, name, status, seconds, row_count))
            log.info(
                "%s: %s after %.1f s with %d rows", name, status, seconds, row_count
            )

    def _write(self, writers: Mapping[str, Callable[[Table], Dates | None]]) -> None:
        """Run each writer, then check key uniqueness in the dates it returns (all if None)."""

        def write_and_validate(name: str) -> None:
            with self.stage(name):
                dates = self.rewritten[name] = writers[name](self.tables[name])
                written_df = self.tables[name].read(dates)
                key = (TABLE_SPECS | STATE_TABLE_SPECS)[name].key
                self.row_counts[name] = rules.count_unique(written_df, *key)

        run_concurrently(
            self.spark, *[partial(write_and_validate, name) for name in writers]
        )

    def _overwrite(
        self, dfs: Mapping[str, DataFrame], prepartitioned: Collection[str] = ()
    ) -> None:
        def overwrite(name: str, table: Table) -> None:
            table.overwrite(dfs[name], arranged=name in prepartitioned)

        self._write({name: partial(overwrite, name) for name in dfs})

    def rebuild(self, books: Books) -> None:
        results, _, hot_change_ids, hot_settlement_ids = run_concurrently(
            self.spark,
            lambda: self.store(with_run_details(books.results, books.effective_runs)),
            lambda: books.parse_lines_once(self.store),
            lambda: books.hot_changed_ids,
            lambda: books.hot_settled_ids,
        )
        # Duplicates share a date, so one shuffle both colocates them and partitions the output.
        # Duplicates of a hot key must be pre-aggregated first, which costs an extra shuffle.
        changes = books.transaction_log
        lines = books.valid_lines
        prepartitioned = set()
        if not hot_change_ids:
            changes = changes.repartitionByRange("changed_at", "transaction_id")
            prepartitioned.add("compliance_history")
        if not hot_settlement_ids:
            lines = lines.repartitionByRange(
                "reference_date", "settled_at", "transaction_id"
            )
            prepartitioned.add("fact_settlement")
        tombstones = get_latest_changes(
            books.transaction_log.filter(is_op(DELETE)), "transaction_id"
        )
        self._overwrite(
            {
                "dim_merchant": build_merchant_dimension(books.merchants),
                "dim_run": _build_run_rows(books),
                "fact_transaction": books.transactions,
                "deleted_transactions": tombstones,
                "compliance_history": _build_history_rows(changes),
                "fact_settlement": deduplicate_within_date(lines),
                "quarantine": books.faulty_lines,
                **_split_results(results),
            },
            prepartitioned,
        )
        # Build the summaries from the stored facts, which are already parsed and deduplicated.
        health = self._health(None)
        volume = self._volume(None)
        self._overwrite({"operations_daily": health, "finance_daily": volume})

    def revise(
        self, books: Books, cdc_batch: Books, settlement_batch: Books, file_dates: Dates
    ) -> None:
        """Incrementally load new CDC records and the settlement lines for `file_dates`."""
        materialize, tables = self.store, self.tables
        old_runs = tables["dim_run"].read()
        changes, runs, _ = run_concurrently(
            self.spark,
            lambda: materialize(cdc_batch.transaction_log),
            lambda: materialize(_build_run_rows(books)),
            lambda: settlement_batch.parse_lines_once(materialize),
        )
        tombstones = tables["deleted_transactions"]
        cdc_table = CdcTable(tables["fact_transaction"], "transaction_id", tombstones)

        def overwrite_partitions(df: DataFrame, table: Table) -> Dates:
            table.replace_dates(df, file_dates)
            return file_dates

        def merge_history(table: Table) -> Dates:
            dates = collect_distinct_dates(changes, utc_date("changed_at"))
            table.replace_dates(
                _build_history_rows(union_all([table.read(dates), changes])), dates
            )
            return dates

        def refresh_merchants(table: Table) -> None:
            if not cdc_batch.merchant_log.isEmpty():
                table.overwrite(build_merchant_dimension(books.merchants))

        self._write(
            {
                "dim_merchant": refresh_merchants,
                "dim_run": lambda table: overwrite_changed_partitions(table, runs),
                "fact_transaction": lambda _: cdc_table.apply(changes),
                "compliance_history": merge_history,
                "fact_settlement": partial(
                    overwrite_partitions, settlement_batch.settlements
                ),
                "quarantine": partial(
                    overwrite_partitions, settlement_batch.faulty_lines
                ),
                **self._result_writers(cdc_batch.result_log, old_runs, runs),
            }
        )
        result_dates = self.rewritten["fact_result"]
        volume_dates = self._volume_dates(file_dates)
        self._write(
            {
                "operations_daily": partial(self._resum, self._health, result_dates),
                "finance_daily": partial(self._resum, self._volume, volume_dates),
            }
        )

    def _result_writers(
        self, result_changes: DataFrame, old_runs: DataFrame, runs: DataFrame
    ) -> dict[str, Callable[[Table], Dates]]:
        """Return upsert writers for changed results and results whose effective run changed."""
        old_effective, new_effective = (
            df.filter("is_effective").select(
                "run_id", "reference_date", "file_name", "status"
            )
            for df in (old_runs, runs)
        )
        changed_runs = self.store(
            old_effective.exceptAll(new_effective).union(
                new_effective.exceptAll(old_effective)
            )
        )
        facts = self.tables["fact_result"].read(
            collect_distinct_dates(changed_runs, "reference_date")
        )
        existing_df = union_all([facts, self.tables["idle_results"].read()])
        changed_run_results = lookup(
            existing_df, changed_runs.select("run_id").distinct(), "run_id", "semi"
        )

        result_changes = result_changes.withColumnRenamed("id", "result_id")
        combined_df = union_all([changed_run_results, result_changes]).select(
            *result_changes.columns
        )
        affected_df = self.store(
            with_run_details(
                get_latest_changes(combined_df, "result_id"), new_effective
            )
        )
        return {
            name: partial(upsert, rows=df, key="result_id", touched=affected_df)
            for name, df in _split_results(affected_df.filter(~is_op(DELETE))).items()
        }

    def _resum(
        self, summarize: Callable[[Dates], DataFrame], dates: Dates, table: Table
    ) -> Dates:
        return overwrite_changed_partitions(table, self.store(summarize(dates)), dates)

    def _health(self, dates: Dates | None) -> DataFrame:
        return daily_health(self.tables["fact_result"].read(dates))

    def _related_settlements(self, dates: Dates | None) -> DataFrame:
        """Return all settlements for IDs seen on `dates`, as resends and reversals span dates."""
        table = self.tables["fact_settlement"]
        if dates is None:
            return table.read()
        ids = table.read(dates).select("transaction_id").distinct()
        return lookup(table.read(), ids, "transaction_id", "semi")

    def _volume_dates(self, file_dates: Dates) -> Dates:
        table = self.tables["fact_settlement"]
        ids = table.read(file_dates).select("transaction_id")
        related_dates = find_dates_with_keys(table.read(), "reference_date", ids)
        return self.rewritten["fact_transaction"] | file_dates | related_dates

    def _volume(self, dates: Dates | None) -> DataFrame:
        hot_ids = find_hot_keys(
            self.tables["fact_settlement"].read(dates), "transaction_id"
        )
        lines = volume_lines(
            repartition_unless_skewed(self._related_settlements(dates), hot_ids),
            hot_ids,
        )
        volume = daily_volume(self.tables["fact_transaction"].read(dates), lines)
        return (
            volume
            if dates is None
            else volume.filter(is_in_dates("business_date", dates))
        )


def _check_sources(books: Books) -> None:
    sources = books.with_further_extracts(CORE_SOURCES)
    if errors := books.problems(*sources):
        raise SourceError("; ".join(errors.values()))
    for source in sources:
        if new_columns := added_columns(books.raw(source), get_source_schema(source)):
            log.warning("%s adds columns: %s", source, ", ".join(new_columns))


def load_warehouse(
    warehouse: Warehouse,
    books: Books,
    quality_gate: QualityGate = QualityGate(),
    anew: bool = False,
) -> None:
    """Load the source data into the warehouse and publish all tables atomically.

    Set `anew` for a full refresh. Otherwise the load is incremental: it reads only unprocessed data
    and rewrites only the affected date partitions. Every stage is logged to `warehouse_stages`.
    """
    spark = books.spark
    anew = anew or not warehouse.exists()
    loaded = Progress.from_notes({} if anew else warehouse.notes())
    with interim_storage(spark) as materialize:
        load = _WarehouseLoad(warehouse, materialize)
        try:
            with load.stage("check_sources"):
                _check_sources(books)
                available = Progress.of(books, list_change_log_sources(books))
                if loaded.is_ahead_of(available):
                    raise SourceError(
                        "the warehouse already holds later dates than these"
                    )
                file_dates = {*loaded.dates_revised_by(available), None}
                cdc_batch = loaded.unread_changes(books, available)
                settlement_batch = books.filed_on(file_dates)
                require_headers(settlement_batch.raw_lines)
                quality_gate.check(books, cdc_batch, settlement_batch)
            if anew:
                load.rebuild(books)
            else:
                load.revise(books, cdc_batch, settlement_batch, file_dates)
            warehouse.commit(loaded.then(available).as_notes())
        finally:
            stages = create_small_df(spark, load.stages, STAGE_SCHEMA)
            warehouse.stages.append(stages.coalesce(1))
    if quarantined_count := load.row_counts["quarantine"]:
        log.warning("%d settlement lines were quarantined", quarantined_count)


def get_or_build_warehouse(
    spark: SparkSession, source_dir: str | None, output_dir: str
) -> Warehouse:
    """Return the warehouse in `output_dir`, building it from the sources if it doesn't exist."""
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists():
        if not source_dir:
            raise SourceError(f"missing source: no warehouse in {output_dir}")
        load_warehouse(warehouse, Books(spark, source_dir))
    return warehouse
