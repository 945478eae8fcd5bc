"""Jobs that load and upsert raw source data into typed, cleaned tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from settlekit.books import Books
from settlekit.domain import SETTLEMENT_FIELDS
from settlekit.operators.frames import union_all
from settlekit.operators.merchants import build_merchant_dimension
from settlekit.operators.merges import (
    CdcTable,
    get_latest_per_reference,
    classify_merge_actions,
    upsert_delivery,
    upsert,
)
from settlekit.operators.runs import build_run_dimension
from settlekit.operators.settlements import (
    clean_lines,
    faulty_lines,
    is_invalid_line,
    valid_lines,
)
from settlekit.quality.rules import unique_key_check
from settlekit.session import run_concurrently
from settlekit.sources.extracts import added_columns, read_extract
from settlekit.sources.layouts import TRANSACTIONS
from settlekit.sources.processors import (
    PARTNER,
    ProcessorFeed,
    normalize_feed,
    normalize_main_feed,
)
from settlekit.sources.settlement_files import parse_csv_fields, read_settlement_files
from settlekit.storage.scratch import (
    Materializer,
    interim_storage,
    materialize,
    output_folder,
)
from settlekit.storage.tables import Table

log = logging.getLogger(__name__)

TRANSACTION_STATE = ("id", "merchant_id", "amount", "currency", "status")


def write_quarantine(invalid_lines: DataFrame, out: str) -> Table:
    """Quarantine invalid settlement lines with their raw values and rejection reasons."""
    return Table(invalid_lines.sparkSession, f"{out}/quarantine").overwrite(
        invalid_lines.hint("rebalance")
    )


def transactions_between(
    books: Books,
    table: str | None,
    first: date,
    last: date,
    store: Materializer = materialize,
) -> DataFrame:
    """Read current transactions created in a date range, from `table` if given or the extracts."""
    if table:
        return Table(books.spark, table).read_between(first, last)
    return books.transactions_created(first, last, store)


def read_feeds(
    books: Books, feeds: Sequence[ProcessorFeed]
) -> tuple[DataFrame, DataFrame]:
    """Read additional processor feeds and return their settlements and rejected records."""
    normalized = [
        normalize_feed(
            read_extract(books.spark, books.path(feed.source_name), feed.layout), feed
        )
        for feed in feeds
    ]
    accepted, rejected = zip(*normalized)
    return union_all(accepted), union_all(rejected)


def transaction_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine all transaction extract rows into one typed change log, handling schema drift."""
    return Books(spark, source_dir).transaction_log


def load_transactions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current, typed state of each internal transaction, partitioned by creation date.

    New columns in an extract are logged and preserved in the table.
    """
    books = Books(spark, source_dir)
    for source in books.extracts:
        if new_columns := added_columns(books.raw(source), TRANSACTIONS):
            log.warning("%s adds columns: %s", source, ", ".join(new_columns))
    table = Table(
        spark, f"{output_folder(spark, output_dir)}/transactions", "created_date"
    )
    table.overwrite(books.transactions, check=unique_key_check("transaction_id"))
    return table.read().select(
        "transaction_id",
        *TRANSACTION_STATE,
        "description",
        "payment_method",
        "created_at",
        "updated_at",
        "changed_at",
        "created_date",
    )


def load_merchants(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merchant dimension from the current state of the merchant registry."""
    table = Table(spark, f"{output_folder(spark, output_dir)}/dim_merchant")
    return table.overwrite(
        build_merchant_dimension(Books(spark, source_dir).merchants)
    ).read()


def load_runs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the run dimension, flagging the effective run for each file."""
    table = Table(spark, f"{output_folder(spark, output_dir)}/dim_run")
    return table.overwrite(build_run_dimension(Books(spark, source_dir).runs)).read()


def load_settlements(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settlement_dir: str | None = None,
) -> DataFrame:
    """Write typed, cleaned settlements partitioned by reference date; quarantine invalid lines."""
    books = Books(spark, source_dir, settlement_dir)
    out = output_folder(spark, output_dir)
    table = Table(spark, f"{out}/settlements", "reference_date")
    with interim_storage(spark) as store:
        books.parse_lines_once(store)
        settlements = books.settlements
        invalid_lines = books.faulty_lines
        run_concurrently(
            spark,
            lambda: table.overwrite(settlements),
            lambda: write_quarantine(invalid_lines, out),
        )
    return table.read()


def settlement_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unrepairable settlement lines with their raw values and all validation errors."""
    invalid_lines = Books(spark, source_dir).faulty_lines
    return write_quarantine(invalid_lines, output_folder(spark, output_dir)).read()


def latest_settlement_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the settlements for the latest reference date with settlement data."""
    books = Books(spark, source_dir)
    return books.filed(books.latest_date, books.latest_date).settlements


def read_delivered_lines(books: Books, inbox_dir: str | None) -> DataFrame:
    """Read and clean CSV lines from `inbox_dir`, defaulting to the `settlement_inbox` source."""
    if inbox_dir:
        raw_lines = read_settlement_files(books.spark, inbox_dir)
    else:
        raw_lines = parse_csv_fields(books.raw("settlement_inbox"))
    return materialize(
        clean_lines(raw_lines).withColumn("raw", when(is_invalid_line(), col("raw")))
    )


def _filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the inbox lines to quarantine. Unparseable lines have no field-level errors."""
    return faulty_lines(lines).select(
        "file_name",
        "line_no",
        "reference_date",
        coalesce("defect", lit("REJECTED")).alias("outcome"),
        when(col("defect").isNull(), col("faults")).alias("faults"),
        "line_text",
    )


def quarantine_delivery(lines: DataFrame, out: str) -> None:
    """Upsert a delivery's invalid lines into quarantine, preserving rows from other files."""
    table = Table(lines.sparkSession, f"{out}/inbox_quarantine", "reference_date")
    upsert(table, _filter_invalid_lines(lines), "file_name", touched=lines)


def ingest_settlement_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Validate raw CSV files, upserting valid lines and quarantining invalid ones.

    Reads from `inbox_dir`, defaulting to the `settlement_inbox` source. Each file is parsed using
    its own header, and a malformed file does not block the others. A file replaces stored rows with
    the same file name; other rows are preserved. Returns every delivered line with its outcome.
    """
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    lines = read_delivered_lines(books, inbox_dir)
    accepted_table = Table(spark, f"{out}/inbox_accepted", "reference_date")
    run_concurrently(
        spark,
        lambda: upsert(accepted_table, valid_lines(lines), "file_name", touched=lines),
        lambda: quarantine_delivery(lines, out),
    )
    all_lines = union_all(
        [_filter_invalid_lines(lines).drop("line_text"), valid_lines(lines)]
    )
    return all_lines.fillna({"outcome": "ACCEPTED"})


def unify_processor_feeds(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[ProcessorFeed] = (PARTNER,),
) -> DataFrame:
    """Write all processors' settlements to one table partitioned by processor and reference date."""
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    feed_settlements, rejected = read_feeds(books, feeds)
    table = Table(spark, f"{out}/all_settlements", "processor", "reference_date")
    with interim_storage(spark) as store:
        books.parse_lines_once(store)
        settlements = normalize_main_feed(books.settlements).unionByName(
            feed_settlements
        )
        run_concurrently(
            spark,
            lambda: table.overwrite(settlements),
            lambda: write_quarantine(books.faulty_lines, out),
            lambda: Table(spark, f"{out}/feed_quarantine").overwrite(rejected),
        )
    return table.read()


def merge_transaction_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, batch: int = 2
) -> DataFrame:
    """Upsert one CDC extract into the transactions table and return each row's merge action.

    If the table does not exist, it is first initialized from the earlier extracts. The merge itself
    reads only the table and the new extract, and adds any new columns to the table's schema.
    """
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    extract = books.changes_of([batch])
    target = CdcTable(
        Table(spark, f"{out}/merged_transactions", "created_date"), "transaction_id"
    )
    if not target.table.exists():
        target.apply(
            books.changes_of(range(1, batch)) if batch > 1 else extract.limit(0)
        )
    before = target.table.read()
    target.apply(extract)
    actions = classify_merge_actions(
        before, target.table.read(), target.deletes.read(), target.key
    )
    return TRANSACTIONS.with_optional(actions).select(
        "transaction_id",
        "action",
        *TRANSACTION_STATE,
        "payment_method",
        "created_at",
        "changed_at",
    )


def merge_settlement_deliveries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert resent and corrected files into the settlements table, keyed by processor reference.

    If the table does not exist, it is first initialized from the loaded lines. Returns the merged
    table with the merge action for each reference.
    """
    books = Books(spark, source_dir)
    out = output_folder(spark, output_dir)
    delivered = read_delivered_lines(books, inbox_dir)
    table = Table(spark, f"{out}/settlements_by_reference", "reference_date")
    if not table.exists():
        table.overwrite(get_latest_per_reference(books.settlements))
    replaced_rows_table = Table(spark, f"{table.path}_replaced")
    actions, _ = run_concurrently(
        spark,
        lambda: upsert_delivery(table, replaced_rows_table, valid_lines(delivered)),
        lambda: quarantine_delivery(delivered, out),
    )
    merged = table.read().join(actions, "processor_reference", "left")
    return merged.fillna({"action": "KEPT"}).select(
        "processor_reference",
        "action",
        *[name for name in SETTLEMENT_FIELDS if name != "processor_reference"],
        "reference_date",
        "file_name",
    )
