"""Streaming file sources for a landing folder, and a micro-batch runner to process them.

A landing folder has one subfolder per source, named after that source, where Parquet files arrive.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, expr, lit, regexp_extract
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from settlekit.errors import SourceError
from settlekit.functions.labels import all_matching_labels
from settlekit.sources.extracts import conform_transactions
from settlekit.sources.layouts import (
    EXTRACT_PREFIX,
    RESULTS,
    SourceSchema,
    get_source_schema,
)
from settlekit.sources.settlement_files import scan_csv_text
from settlekit.storage import files
from settlekit.storage.scratch import Materializer, interim_storage

MISSING_COLUMNS_MESSAGE = " lacks required columns: "


def _missing_column_sentinel(field: StructField) -> str:
    """Return SQL for a sentinel that never occurs in source data and fits every stored type."""
    return f"CAST('-9007199254740881' AS {field.dataType.simpleString()})"


def _schema_with_sentinel_defaults(source_schema: SourceSchema) -> StructType:
    """Default required columns to a sentinel, so a column missing from a file differs from null."""
    schema = source_schema.schema()
    for field in schema:
        if field.name not in source_schema.optional:
            field.metadata = {"EXISTS_DEFAULT": _missing_column_sentinel(field)}
    return schema


def _assert_required_columns(source_schema: SourceSchema) -> Column:
    required = source_schema.required_schema()
    missing = all_matching_labels(
        {f.name: col(f.name) == expr(_missing_column_sentinel(f)) for f in required}
    )
    error_message = concat("_metadata.file_path", lit(MISSING_COLUMNS_MESSAGE), missing)
    return assert_true(missing.isNull(), error_message).isNull()


@dataclass(frozen=True)
class LandingStreams:
    """Streaming readers for a landing folder, optionally limited to `files_per_batch` files."""

    spark: SparkSession
    landing_dir: str
    files_per_batch: int | None = None

    def _reader(self) -> DataStreamReader:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default Spark ignores files a week older than the newest, which can skip restored ones.
        return self.spark.readStream.options(maxFileAge="36500d", **rate_limit)

    def _files(self, source: str, pattern: str) -> DataFrame:
        folder = f"{self.landing_dir}/{source}"
        if not files.exists(self.spark, folder):
            raise SourceError(f"missing source: {folder}")
        reader = self._reader().schema(
            _schema_with_sentinel_defaults(get_source_schema(source))
        )
        df = reader.parquet(f"{self.landing_dir}/{pattern}", recursiveFileLookup=True)
        return df.filter(_assert_required_columns(get_source_schema(source)))

    def raw(self, source: str) -> DataFrame:
        """Stream a source's raw rows. A file missing a required column fails its batch."""
        return self._files(source, source)

    def transaction_changes(self) -> DataFrame:
        """Read all extracts as one stream, so adding an extract needs no new checkpoint."""
        df = self._files(f"{EXTRACT_PREFIX}1", f"{EXTRACT_PREFIX}[0-9]*")
        extract_number = regexp_extract(
            "_metadata.file_path", rf".*/{EXTRACT_PREFIX}(\d+)", 1
        )
        return conform_transactions(df.withColumn("batch", extract_number.cast("int")))

    def result_changes(self) -> DataFrame:
        return RESULTS.conform(self.raw("reconciliation_results"))

    def raw_lines(self) -> DataFrame:
        return self.raw("settlement_rows")

    def csv_text(self) -> DataFrame:
        """Stream the unnumbered, unparsed lines of all CSV files under the landing folder."""
        return scan_csv_text(self._reader(), self.landing_dir)


def process_available(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int, Materializer], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch available since the checkpoint, then return.

    The callback also receives the batch ID and a materializer whose storage is freed afterwards.
    """

    def process_with_materializer(batch_df: DataFrame, batch_id: int) -> None:
        with interim_storage(batch_df.sparkSession) as materialize:
            process_batch(batch_df, batch_id, materialize)

    query = (
        stream_df.writeStream.foreachBatch(process_with_materializer)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if error_match := re.search(
            rf"\S+/\S+{MISSING_COLUMNS_MESSAGE}[\w,]+", str(error)
        ):
            raise SourceError(error_match[0]) from error
        raise
    finally:
        query.stop()
