"""Helpers for applying Arrow transforms to Spark partitions and groups in size-limited batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlekit.llm.arrays import lengths_to_offsets, find_run_offsets
from settlekit.session import temporary_settings
from settlekit.storage.scratch import ship_library

MAX_BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Sequence]


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches so the `sized_by` column holds at most `MAX_BATCH_BYTES` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        for start, stop in itertools.pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // MAX_BATCH_BYTES)
        ):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks, so release unused Arrow memory.
    pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size, unless already configured.

    Spark's default is sized for short rows, and each task holds several off-heap copies of a batch.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def _arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    prepare_workers(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    sized_by: str | None = "text",
) -> DataFrame:
    """Apply `transform` to each partition's batches, slicing them first if `sized_by` is set."""
    arrow_schema = _arrow_schema(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(
            slice_batches(batches, sized_by) if sized_by else batches
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str | None = "text",
) -> DataFrame:
    """Apply a stateless `transform` to each batch using `map_partitions`."""
    return map_partitions(
        rows, lambda batches: map(transform, batches), schema, sized_by
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each group as a single batch. The caller must limit group sizes."""
    arrow_schema = _arrow_schema(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_pydict(transform(batch), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each action's shuffle files are deleted when it finishes.

    Use for steps that materialize their output, so a job only needs disk for its largest step.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_settings(spark, {conf_key: "true"})
