"""Tables maintained from change data capture (CDC) streams of inserts, updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from settlekit.domain import CATEGORIES, CATEGORY_SHARE_BOUNDS, MATCHED
from settlekit.functions.measures import category_counts, ratio, sum_columns
from settlekit.functions.times import utc_date
from settlekit.operators.merges import CdcTable
from settlekit.operators.runs import with_run_details
from settlekit.storage.scratch import Materializer
from settlekit.storage.tables import Table, TableSet
from settlekit.streaming.arrivals import process_available


def apply_transaction_changes(changes: DataFrame, output_dir: str) -> Table:
    """Merge CDC events into the current transactions table, handling out-of-order arrivals."""
    table = Table(
        changes.sparkSession, f"{output_dir}/live_transactions", "created_date"
    )
    cdc_table = CdcTable(table, "transaction_id")
    checkpoint_dir = f"{table.path}_checkpoint"
    process_available(
        changes,
        checkpoint_dir,
        lambda batch_df, _, materialize: cdc_table.apply(materialize(batch_df)),
    )
    return table


def track_daily_health(
    result_changes: DataFrame,
    effective_runs: DataFrame,
    output_dir: str,
    min_match_rate: float = CATEGORY_SHARE_BOUNDS[MATCHED][0],
) -> Table:
    """Maintain daily result counts by category and flag dates below `min_match_rate`.

    Counts are stored per date partition and run, and each batch recomputes only the partitions it
    rewrites. This avoids double counting on replay and ensures that results arriving before their
    run completes are included once it does.
    """
    spark = result_changes.sparkSession
    health_table = Table(spark, f"{output_dir}/live_daily_health")

    def process_batch(batch_df: DataFrame, _: int, materialize: Materializer) -> None:
        state = TableSet(spark, f"{output_dir}/live_results")
        results, counts = (
            state.table(name, "created_date") for name in ("current", "counts")
        )
        changes = materialize(
            batch_df.withColumn("created_date", utc_date("created_at"))
        )
        affected_dates = CdcTable(results, "id", state.table("deletes")).apply(changes)
        by_run = results.read(affected_dates).groupBy("created_date", "run_id")
        updated_counts = by_run.agg(
            count("*").alias("result_count"), *category_counts()
        )
        counts.replace_dates(updated_counts, affected_dates)
        state.commit()

        by_date = with_run_details(counts.read(), effective_runs, "inner").groupBy(
            "reference_date"
        )
        daily_counts = by_date.agg(
            *sum_columns("result_count", *map(str.lower, CATEGORIES))
        )
        metrics = {
            "discrepancy_rate": ratio(
                col("result_count") - col("matched"), "result_count"
            ),
            "is_alert": ratio("matched", "result_count") < min_match_rate,
        }
        health_table.overwrite(daily_counts.withColumns(metrics))

    process_available(result_changes, f"{health_table.path}_checkpoint", process_batch)
    return health_table
