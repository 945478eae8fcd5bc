"""Data quality and pipeline monitoring jobs."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, when

from settlekit.books import Books
from settlekit.operators.frames import create_empty_df
from settlekit.operators.settlements import daily_line_totals
from settlekit.operators.skew import find_hot_keys, lookup
from settlekit.quality import (
    acceptance,
    controls,
    diagnosis,
    fingerprints,
    profiles,
    rules,
)
from settlekit.session import run_concurrently
from settlekit.sources.extracts import read_with_inferred_schema
from settlekit.sources.layouts import CORE_SOURCES, SOURCES, get_source_schema
from settlekit.storage.scratch import materialize, output_folder
from settlekit.storage.tables import Table

log = logging.getLogger(__name__)


def _load_available_sources(
    books: Books, sources: Sequence[str]
) -> tuple[dict[str, DataFrame], list[str]]:
    """Return the raw DataFrames by source name, and the names of any unusable sources.

    Unusable sources are logged and replaced with empty DataFrames.
    """
    sources = books.with_further_extracts(sources)
    errors = books.problems(*sources)
    source_dfs = {name: books.raw(name) for name in sources if name not in errors}
    for name, error in errors.items():
        log.warning(error)
        source_dfs[name] = create_empty_df(
            books.spark, get_source_schema(name).required_schema()
        )
    return source_dfs, list(errors)


def quality_gate(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each settlement file and publish the settlements from files without a STOP verdict.

    Verdicts are written with their reasons, and the raw lines of rejected files go to `held_lines`.
    """
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    books.parse_lines_once(materialize)
    settlements = materialize(books.settlements)
    computed_verdicts = controls.file_verdicts(
        books.lines, settlements, books.effective_runs
    )
    verdicts = Table(spark, f"{out}/file_verdicts").overwrite(computed_verdicts).read()
    rejected_files = verdicts.filter(col("verdict") == rules.STOP).select("file_name")
    published_table = Table(spark, f"{out}/gated_settlements", "reference_date")
    held_table = Table(spark, f"{out}/held_lines")
    run_concurrently(
        spark,
        lambda: published_table.overwrite(
            lookup(settlements, rejected_files, "file_name", "anti")
        ),
        lambda: held_table.overwrite(
            lookup(books.raw_lines, rejected_files, "file_name", "semi")
        ),
    )
    line_counts = (
        published_table.read()
        .groupBy("file_name")
        .agg(count("*").alias("published_lines"))
    )
    return (
        verdicts.drop("reasons")
        .join(line_counts, "file_name", "left")
        .fillna({"published_lines": 0})
    )


def quality_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    extra_rules: Sequence[rules.Rule] = (),
    enforce: bool = False,
) -> DataFrame:
    """Write a report of null, domain, uniqueness, referential integrity and consistency violations.

    `extra_rules` extend the standard rules and override any with the same name. If `enforce` is
    set, a violated STOP rule raises after the report is written.
    """
    books = Books(spark, source_dir)
    populations = rules.build_rule_populations(
        books.transactions,
        books.merchants,
        books.results,
        books.runs,
        books.settlements,
        find_hot_keys(books.line_keys, "processor_reference"),
    )
    rules_by_name = {
        rule.name: rule for rule in (*rules.standard_rules(), *extra_rules)
    }
    table = Table(spark, f"{output_folder(spark, output_dir)}/quality_report")
    report = table.overwrite(
        rules.evaluate_rules([*rules_by_name.values()], populations)
    ).read()
    if enforce:
        rules.enforce_rules(report)
    return report


def dataset_acceptance_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check a delivered data set as a whole. A missing source is named and counts as empty."""
    sources, _ = _load_available_sources(Books(spark, source_dir), CORE_SOURCES)
    return acceptance.run_acceptance_checks(sources)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each source's size and freshness. Missing sources are logged and get a null row count."""
    sources, missing = _load_available_sources(Books(spark, source_dir), [*SOURCES])
    row_count = when(~col("source_name").isin(missing), col("row_count"))
    return profiles.profile_freshness(sources).withColumn("row_count", row_count)


def load_metrics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute counts covering every input row of a load and append them to the metrics table."""
    books = Books(spark, source_dir)
    metrics = controls.load_metrics(
        books.transaction_log,
        books.lines,
        books.result_log,
        books.runs,
        books.effective_results,
    )
    load_id = uuid.uuid4().hex
    with_metadata = metrics.withColumns(
        {"load_id": lit(load_id), "loaded_at": current_timestamp()}
    )
    table = Table(spark, f"{output_folder(spark, output_dir)}/load_metrics").append(
        with_metadata
    )
    return table.read().filter(col("load_id") == load_id).select(*metrics.columns)


def settlement_defect_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the known formatting defects in the processor's files per day."""
    return profiles.profile_defects(Books(spark, source_dir).raw_lines)


def flag_dirty_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw lines counted in the defect profile, to send back to the processor."""
    return profiles.find_lines_with_defects(Books(spark, source_dir).raw_lines)


def null_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transaction extract rows with a null `merchant_id`."""
    changes = Books(spark, source_dir).transaction_log.filter(
        col("merchant_id").isNull()
    )
    return changes.select(
        "batch", "id", "op", "changed_at", "transaction_id", "amount", "currency"
    )


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the columns present in each transaction extract and their completeness."""
    books = Books(spark, source_dir)
    extract_dfs = [
        read_with_inferred_schema(spark, books.path(source))
        for source in books.extracts
    ]
    return profiles.detect_schema_drift(
        dict(zip(books.batches, extract_dfs, strict=True))
    )


def category_mix_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each category's share of the effective results against its expected range."""
    return controls.check_category_distribution(
        Books(spark, source_dir).effective_results
    )


def run_change_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that every run has an opening insert and a closing update in the change log."""
    return controls.run_change_balance(Books(spark, source_dir).run_log)


def run_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the file and line counts that each reference date's runs should declare."""
    return daily_line_totals(Books(spark, source_dir).raw_lines)


def control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tie out, per day, the declared totals, the lines in the files and the stored results."""
    books = Books(spark, source_dir)
    return controls.control_totals(
        books.effective_runs, books.raw_lines, books.effective_results
    )


def dataset_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash the transaction IDs in each extract so that copies or reruns can be compared."""
    books = Books(spark, source_dir)
    sources = (*books.extracts, "reconciliation_results")
    return fingerprints.fingerprint_tables(
        {name: books.raw(name) for name in sources}, "transaction_id"
    )


def outage_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the failed stage, root cause and files to rerun for empty or incomplete reports.

    `is_ongoing` flags rows of the outage that extends to the latest date across all sources.
    """
    books = Books(spark, source_dir)
    return diagnosis.diagnose_outages(
        books.transaction_log, books.lines, books.runs, books.results
    )
