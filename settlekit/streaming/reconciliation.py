"""Streaming reconciliation: daily results and the settlement status of each payment."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from settlekit.domain import (
    MATCHED,
    MISMATCHED,
    REVERSED,
    SETTLEMENT_ORDER,
    DEFAULT_MATCH_RULE,
    MatchRule,
)
from settlekit.functions.labels import first_matching_label, is_true
from settlekit.operators.calendars import collect_distinct_dates
from settlekit.operators.changes import get_current_state
from settlekit.operators.frames import union_all
from settlekit.operators.matching import daily_results
from settlekit.operators.merges import find_dates_with_keys
from settlekit.operators.settlements import (
    SETTLEMENT_COLUMNS,
    clean_lines,
    deduplicate_within_date,
    faulty_lines,
    valid_lines,
    clear_raw_for_valid_lines,
)
from settlekit.operators.skew import repartition_unless_skewed, find_hot_keys, lookup
from settlekit.sources.settlement_files import (
    parse_csv_fields,
    merge_multiline_records,
    number_lines,
    require_headers,
)
from settlekit.storage.scratch import Materializer
from settlekit.storage.tables import HIGH_COMPRESSION_CODEC, Table
from settlekit.streaming.arrivals import process_available


def reconcile_new_files(
    stream_df: DataFrame,
    read_transactions: Callable[[date, date, Materializer], DataFrame],
    output_dir: str,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    csv_dir: str | None = None,
) -> Table:
    """Rerun the daily reconciliation only for dates with new files.

    `stream_df` holds raw settlement lines or, if `csv_dir` is set, CSV text from that folder. Valid
    lines are persisted, so a new file is reconciled together with earlier files for the same date.
    Each batch reads only the transactions created within the match windows of its dates.
    """
    spark = stream_df.sparkSession
    received = Table(
        spark,
        f"{output_dir}/received_lines",
        "reference_date",
        compression=HIGH_COMPRESSION_CODEC,
    )
    quarantine = Table(spark, f"{output_dir}/received_quarantine")
    results = Table(
        spark,
        f"{output_dir}/daily_results",
        "reference_date",
        compression=HIGH_COMPRESSION_CODEC,
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        if csv_dir:
            batch_df = materialize(
                parse_csv_fields(
                    merge_multiline_records(
                        number_lines(batch_df, csv_dir), materialize
                    )
                )
            )
            require_headers(batch_df)
        lines = materialize(clear_raw_for_valid_lines(clean_lines(batch_df)))
        quarantine.append(faulty_lines(lines), batch_id)
        received.append(valid_lines(lines), batch_id)
        affected_dates = (
            collect_distinct_dates(lines, "reference_date") & received.dates()
        )
        min_date, max_date = (
            agg(affected_dates, default=date.today()) for agg in (min, max)
        )
        transactions = read_transactions(
            rule.window_start(min_date), max_date, materialize
        )
        received_lines = received.read(affected_dates)
        hot_ids = find_hot_keys(received_lines, "transaction_id")
        settlements = deduplicate_within_date(
            repartition_unless_skewed(received_lines, hot_ids)
        )
        results_df = daily_results(
            transactions, settlements, affected_dates, rule, hot_ids
        )
        # A transaction has one row per date in its window. The join already balanced these rows.
        results.replace_dates(results_df, affected_dates, arranged=True)

    process_available(stream_df, f"{received.path}_checkpoint", process_batch)
    return results


def settlement_status(
    transactions: DataFrame, settlements: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the status of each transaction ID in either input, based on its first settlement."""
    settlement_summary = settlements.groupBy("transaction_id").agg(
        F.min(struct(*SETTLEMENT_ORDER, "amount")).alias("first"),
        F.max(struct(*SETTLEMENT_ORDER, "status")).alias("last"),
        count("*").alias("count"),
    )
    first_settlement = col("first")
    status = first_matching_label(
        AWAITING=first_settlement.isNull(),
        UNKNOWN_ID=col("created_date").isNull(),
        OUTSIDE_WINDOW=~rule.in_window(
            "created_date", first_settlement["reference_date"]
        ),
        **{MATCHED: rule.agree(col("amount"), first_settlement["amount"])},
        otherwise=MISMATCHED,
    )
    return transactions.join(settlement_summary, "transaction_id", "full").select(
        "transaction_id",
        status.alias("standing"),
        col("amount").alias("internal_amount"),
        first_settlement["amount"].alias("processor_amount"),
        first_settlement["reference_date"].alias("reference_date"),
        zeroifnull("count").alias("settlement_count"),
        is_true(col("last.status") == REVERSED).alias("is_reversed"),
        coalesce("created_date", first_settlement["reference_date"]).alias(
            "payment_date"
        ),
    )


def track_settlement_status(
    changes: DataFrame,
    raw_lines: DataFrame,
    output_dir: str,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> Table:
    """Maintain each payment's settlement status from two streams, regardless of arrival order.

    A stream-stream join must eventually evict state and cannot retract emitted rows. Instead, each
    batch appends its changes and settlement lines to a date-partitioned event table. It then reads
    only the partitions containing the batch's IDs and recomputes the status of only those IDs.
    """
    spark = changes.sparkSession
    key = "transaction_id"
    change_columns = [key, "id", "op", "changed_at", "batch", "amount", "created_date"]
    event_stream = union_all(
        [changes.select(*change_columns), valid_lines(clean_lines(raw_lines))]
    )
    events = Table(
        spark,
        f"{output_dir}/settlement_events",
        "event_date",
        compression=HIGH_COMPRESSION_CODEC,
    )
    statuses = Table(
        spark,
        f"{output_dir}/settlement_status",
        "payment_date",
        compression=HIGH_COMPRESSION_CODEC,
    )
    is_change = col("op").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int, _: Materializer) -> None:
        event_date = coalesce("created_date", "reference_date")
        batch_id_col = lit(batch_id).cast("long")
        events.append(
            batch_df.withColumns({"event_date": event_date, "arrival": batch_id_col}),
            batch_id,
        )
        all_events = events.compact().read()
        is_new = col("arrival").eqNullSafe(batch_id_col)
        new_events = all_events.filter(is_new)
        prior_events = all_events.filter(~is_new)
        ids = new_events.select(key)
        affected_dates = collect_distinct_dates(
            new_events, "event_date"
        ) | find_dates_with_keys(prior_events, "event_date", ids)

        candidates = events.read(affected_dates)
        affected_ids = ids.distinct()
        affected_events = lookup(
            candidates, affected_ids, key, "semi", find_hot_keys(candidates, key)
        )
        transactions = get_current_state(
            affected_events.filter(is_change).select(*change_columns), key
        )
        settlements = deduplicate_within_date(
            affected_events.filter(~is_change).select(*SETTLEMENT_COLUMNS)
        )
        status_df = settlement_status(transactions, settlements, rule)
        # An ID's old or new status is stored under one of its event dates or in the null partition.
        affected_dates.add(None)
        if statuses.exists():
            status_df = status_df.unionByName(
                statuses.read(affected_dates).join(affected_ids, key, "anti")
            )
        statuses.replace_dates(status_df, affected_dates)

    process_available(event_stream, f"{statuses.path}_checkpoint", process_batch)
    return statuses
