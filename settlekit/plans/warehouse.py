"""Jobs that build, load and export the warehouse, and build the reconciliation fact table."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from settlekit.books import Books
from settlekit.functions.measures import sum_columns
from settlekit.functions.money import MONEY_TOTAL_TYPE
from settlekit.functions.times import date_literal, utc_date
from settlekit.operators.frames import union_all
from settlekit.operators.runs import with_run_details, build_run_dimension
from settlekit.operators.skew import find_hot_keys, lookup
from settlekit.progress import arrived_through
from settlekit.quality.rules import Rule, standard_rules
from settlekit.reports.facts import reconciliation_fact
from settlekit.session import run_concurrently
from settlekit.storage.scratch import interim_storage, output_folder
from settlekit.storage.tables import Release, Table, write_parquet
from settlekit.warehouse import (
    TABLE_SPECS,
    SUMMARY_TABLES,
    QualityGate,
    Warehouse,
    list_change_log_sources,
    load_warehouse,
    get_or_build_warehouse,
)


def _build_quality_gate(strict: bool, extra_rules: Sequence[Rule]) -> QualityGate:
    return QualityGate(
        [*(standard_rules() if strict else ()), *extra_rules], declared_totals=strict
    )


def _select_table_counts(name: str, rows: DataFrame, **counts: Column) -> DataFrame:
    date_col = (
        col(TABLE_SPECS[name].date_column)
        if TABLE_SPECS[name].date_column
        else date_literal(None)
    )
    count_cols = [
        count.cast("bigint").alias(column) for column, count in counts.items()
    ]
    return rows.select(
        lit(name).alias("table_name"), date_col.alias("business_date"), *count_cols
    )


def read_warehouse(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Return the tables from the last successful load, keyed by name."""
    return Warehouse(spark, output_dir).read()


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settlement_dir: str | None = None,
    strict: bool = False,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Build all nine warehouse tables from the raw sources and publish them together.

    The build fails on a missing source, a missing column, a duplicate key or a violated STOP rule
    in `extra_rules`. With `strict`, it also fails on a violated standard STOP rule or a file that
    doesn't match its declared total. After a failure, readers still see the last successful build.
    Every stage is logged to `warehouse_stages`. Returns row counts by table and business date.
    """
    books = Books(spark, source_dir, settlement_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    load_warehouse(
        warehouse, books, _build_quality_gate(strict, extra_rules), anew=True
    )
    combined = union_all(
        _select_table_counts(*table) for table in warehouse.read().items()
    )
    return combined.groupBy("table_name", "business_date").agg(
        F.count("*").alias("row_count")
    )


def _arrived_on(day: date, rows: DataFrame) -> Column:
    """Return whether a row's CDC event or settlement line arrived on `day`. False for summary rows."""
    if "changed_at" in rows.columns:
        return utc_date("changed_at") == day
    if "line_no" in rows.columns:
        return coalesce("reference_date", lit(day)) == day
    return lit(False)


def load_warehouse_day(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    reference_date: date | None = None,
    settlement_dir: str | None = None,
    strict: bool = False,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Run the nightly incremental load through a date, by default the latest with settlements.

    Loads all unprocessed data that arrived through that date, including missed days and
    late-arriving files, and rewrites only the affected date partitions. Fails under the same
    conditions as `build_warehouse`, or if the warehouse is already loaded past the date. If no
    warehouse exists, one is first built as of the previous day. Returns row counts by table and
    business date, before and after the load.
    """
    books = Books(spark, source_dir, settlement_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    day = reference_date or books.latest_date or date.today()
    gate = _build_quality_gate(strict, extra_rules)
    as_of = partial(arrived_through, books, list_change_log_sources(books))
    if not warehouse.exists():
        load_warehouse(warehouse, as_of(day - timedelta(1), undated=False), gate)
    tables_before = warehouse.read()
    load_warehouse(warehouse, as_of(day, undated=True), gate)

    count_dfs = [
        _select_table_counts(name, df, rows_before=lit(1))
        for name, df in tables_before.items()
    ] + [
        _select_table_counts(
            name, df, rows_after=lit(1), rows_arrived=_arrived_on(day, df)
        )
        for name, df in warehouse.read().items()
    ]
    grouped = union_all(count_dfs).groupBy("table_name", "business_date")
    counts = grouped.agg(*sum_columns("rows_before", "rows_after", "rows_arrived"))
    is_summary = col("table_name").isin(*SUMMARY_TABLES)
    return counts.withColumn("rows_arrived", when(~is_summary, col("rows_arrived")))


def _control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    outcome_columns = {
        "fact_transaction": "status",
        "fact_settlement": "status",
        "fact_result": "category",
    }
    facts = union_all(
        tables[name].select(
            lit(name).alias("table_name"),
            col(TABLE_SPECS[name].date_column).alias("business_date"),
            col(outcome_column).alias("outcome"),
            *[
                c
                for c in ("transaction_id", "currency", "amount")
                if c in tables[name].columns
            ],
        )
        for name, outcome_column in outcome_columns.items()
    )
    return facts.groupBy("table_name", "business_date", "currency", "outcome").agg(
        F.count("*").alias("row_count"),
        count_distinct("transaction_id").alias("transaction_count"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
    )


def export_warehouse_snapshot(
    spark: SparkSession, source_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Export all warehouse tables and their control totals as plain Parquet, and return the totals.

    `warehouse_snapshot/manifest.json` maps each table, and `control_totals`, to the files of the
    last complete export. Every file contains all columns of its table, so any tool can read it.
    The totals are computed from the exported files.
    """
    out = output_folder(spark, output_dir)
    warehouse = get_or_build_warehouse(spark, source_dir, out)
    file_globs = {
        name: f"{name}/*.parquet" for name in (*TABLE_SPECS, "control_totals")
    }
    with Release(spark, f"{out}/warehouse_snapshot").replacement(
        **file_globs
    ) as snapshot_dir:

        def export_table(name: str) -> tuple[str, DataFrame]:
            df = warehouse[name].read()
            return name, write_parquet(
                df, f"{snapshot_dir}/{name}", compression=warehouse.compression
            )

        exported = dict(
            run_concurrently(
                spark, *[partial(export_table, name) for name in TABLE_SPECS]
            )
        )
        return write_parquet(
            _control_totals(exported), f"{snapshot_dir}/control_totals"
        )


def build_reconciliation_fact(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the effective results enriched with business date, currency, statuses and merchant details.

    Results whose run is missing from the run log have no date and go to `results_of_unknown_runs`.
    """
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    fact_table = Table(spark, f"{out}/reconciliation_fact", "reference_date")
    orphan_table = Table(spark, f"{out}/results_of_unknown_runs")
    runs = build_run_dimension(books.runs).select(
        "run_id", "reference_date", "file_name", "is_effective"
    )
    with interim_storage(spark) as materialize:
        results, settlements = run_concurrently(
            spark,
            lambda: materialize(lookup(books.results, runs, "run_id")),
            lambda: books.settlements,
        )
        hot_ids = find_hot_keys(results, "transaction_id")
        effective_results = results.filter("is_effective").drop("is_effective")
        fact = reconciliation_fact(
            effective_results, books.transactions, settlements, books.merchants, hot_ids
        )
        orphan_results = results.filter(col("is_effective").isNull()).select(
            *books.results.columns
        )
        run_concurrently(
            spark,
            lambda: fact_table.overwrite(fact),
            lambda: orphan_table.overwrite(orphan_results.hint("rebalance")),
        )
    return fact_table.read()


def results_with_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current results of all runs, joined with each run's date, file and status."""
    books = Books(spark, source_dir)
    return with_run_details(books.results, books.runs).drop("op")
