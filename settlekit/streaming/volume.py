"""Hourly settled and reversed totals, using Spark's state store to deduplicate resent lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from settlekit.functions.measures import sum_columns
from settlekit.functions.money import total
from settlekit.functions.times import hour_start
from settlekit.operators.frames import union_all
from settlekit.operators.settlements import clean_lines, valid_lines
from settlekit.session import temporary_settings
from settlekit.storage.scratch import Materializer
from settlekit.storage.tables import Table
from settlekit.streaming.arrivals import process_available

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _deduplicate_stream(lines: DataFrame) -> DataFrame:
    """Emit each distinct line once, in the micro-batch where it first appears.

    `dropDuplicates` would send all duplicates of a line to one task, whereas an aggregation merges
    them before the shuffle. In a stream, `current_timestamp` is the batch time, even on replay.
    Fields that the totals don't need are stored in state only as a 128-bit digest.
    """
    identifiers = to_json(
        struct("transaction_id", "merchant_id", "processor_reference")
    )
    digest = unhex(substring(sha2(identifiers, 256), 1, 32))
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        lines.withColumn("batch_time", current_timestamp())
        .groupBy(digest.alias("digest"), "settled_at", "currency", "status", "amount")
        .agg(is_new.alias("is_new"))
        .filter("is_new")
    )


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("hour_start", "currency", "status").agg(
        *sum_columns("line_count"),
        total("amount").alias("amount"),
        F.max("largest_amount").alias("largest_amount"),
    )


def _hourly_totals(lines: DataFrame) -> DataFrame:
    hour = hour_start("settled_at")
    columns = {
        "hour_start": hour,
        "line_count": lit(1),
        "largest_amount": col("amount"),
    }
    return _merge_partial_totals(lines.withColumns(columns))


def track_settled_volume(
    raw_lines: DataFrame, output_dir: str, state_partitions: int | None = None
) -> Table:
    """Maintain totals by settlement hour, currency and status, deduplicating resent lines.

    A line may be resent at any time, so the state holds one key per distinct line. It is therefore
    kept on disk in RocksDB unless the session configures a state store provider. The number of
    state partitions is fixed on the first run and defaults to the session's shuffle partitions.
    The totals table grows only with the time range covered.
    """
    spark = raw_lines.sparkSession
    table = Table(spark, f"{output_dir}/hourly_volume")

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        # Spark commits state while computing the batch, so compute it even if already written.
        new_totals = materialize(_hourly_totals(batch_df))
        existing = [table.read()] if table.exists() else []
        table.overwrite(
            _merge_partial_totals(union_all([*existing, new_totals])), batch_id=batch_id
        )

    settings = {STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, ROCKSDB)}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    new_lines = _deduplicate_stream(valid_lines(clean_lines(raw_lines)))
    with temporary_settings(spark, settings):
        process_available(
            new_lines, f"{table.path}_checkpoint", process_batch, "update"
        )
    return table
