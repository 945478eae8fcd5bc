"""Skew-aware joins and window calculations.

A window function processes each key in a single task, which adaptive query execution (AQE) cannot
split. Hot keys are therefore detected first. Regular keys use plain windows, while the rows of hot
keys are range-partitioned into slices and processed in parallel. Both paths are exact, so hot key
detection affects only performance, never results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from settlekit.storage.scratch import materialize

# A key is hot if its row count reaches both this threshold and the average shuffle partition size.
HOT_KEY_ROWS_SETTING = "spark.settlekit.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 100

# Spark collects on the order of a hundred rows per slice to the driver to choose range boundaries.
# Slices are therefore sized near the hot key threshold, capped at this many per shuffle partition.
SLICES_PER_PARTITION = 4

Values = Mapping[str, Column]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys for a set of key columns. Falsy if there are none."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        return xxhash64(*self.columns).isin(*self.hashes) if self else lit(False)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into regular-key rows and hot-key rows."""
        return rows.filter(~self.is_hot()), rows.filter(self.is_hot())


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def _compute_slice_count(rows: DataFrame) -> int:
    target_slices = math.ceil(rows.count() / _get_hot_key_threshold(rows))
    return max(
        1, min(target_slices, SLICES_PER_PARTITION * _get_shuffle_partitions(rows))
    )


def find_hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Detect hot keys from a sample, returning at most as many as there are shuffle partitions.

    This scans the key columns once, so pass a source or stored table rather than an expensive plan.
    """
    min_rows = _get_hot_key_threshold(rows)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    num_partitions = _get_shuffle_partitions(rows)
    sample = rows.select(xxhash64(*columns).alias("key")).sample(fraction, seed=0)
    counts = sample.rollup("key").agg(F.count("*").alias("size"))
    top_counts = counts.orderBy(desc("size")).limit(num_partitions + 1).collect()
    counts_by_key = {row.key: row.size for row in top_counts}
    threshold = max(min_rows * fraction, counts_by_key.pop(None, 0) / num_partitions)
    return HotKeys(
        columns,
        tuple(key for key, count in counts_by_key.items() if count >= threshold),
    )


def resolve_hot_keys(hot: HotKeys | None, rows: DataFrame, *columns: str) -> HotKeys:
    """Validate and return `hot` if provided; otherwise detect the hot keys in `rows`."""
    if hot is None:
        return find_hot_keys(rows, *columns)
    if hot.columns != columns:
        raise ValueError(f"hot keys of {hot.columns} were given for {columns}")
    return hot


def repartition_unless_skewed(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Repartition by key so downstream steps share one shuffle, unless there are hot keys.

    With hot keys, each step keeps its own shuffle and reduces its input before shuffling.
    """
    return rows if hot else rows.repartition(*hot.columns)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that has one row per key.

    Spark broadcasts the table if it is small enough. Otherwise AQE splits skewed partitions, but
    only if both sides come directly from a shuffle, which a table just aggregated by its key does
    not. Adding the key's hash to the join keys forces that shuffle. The hash is skipped when
    `hot` shows that `rows` has no hot keys.
    """
    if hot is not None and not hot:
        return rows.join(table, key, how)
    rows, table = (df.withColumn("_key_hash", xxhash64(key)) for df in (rows, table))
    return rows.join(table, ["_key_hash", key], how).drop("_key_hash")


@dataclass(frozen=True)
class GroupWindows:
    """Window calculations partitioned by `keys`, with each group processed in a single task."""

    keys: tuple[str, ...]

    def overall(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def running(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        totals: Values | None = None,
        previous: Values | None = None,
        following: Values | None = None,
    ) -> DataFrame:
        """Add columns computed over an ordered window within each group.

        `totals` are running sums that include the current row, so `lit(1)` gives the row number.
        `previous` takes the last non-null values before the current row.
        `following` takes the next row's values; its expressions must never be null.
        """
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {
                name: F.sum(expr).over(cumulative)
                for name, expr in (totals or {}).items()
            }
            | {
                name: last(expr, True).over(preceding)
                for name, expr in (previous or {}).items()
            }
            | {
                name: lead(expr).over(window)
                for name, expr in (following or {}).items()
            }
        )


class SlicedGroupWindows(GroupWindows):
    """A `GroupWindows` variant for a few very large groups, each distributed across many tasks.

    Broadcast size is bounded by configuration rather than data volume: one row per hot key, or
    one per (slice, hot key) pair, where slices are contiguous key ranges.
    """

    def overall(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        rows = rows.withColumn("_group", struct(*self.keys))
        summary = rows.groupBy("_group").agg(
            *[v.alias(name) for name, v in aggregates.items()]
        )
        return rows.join(broadcast(summary), "_group").drop("_group")

    def running(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        totals: Values | None = None,
        previous: Values | None = None,
        following: Values | None = None,
    ) -> DataFrame:
        totals, previous, following = totals or {}, previous or {}, following or {}
        sliced = rows.repartitionByRange(
            _compute_slice_count(rows), *self.keys, *order_by
        ).withColumns({"_group": struct(*self.keys), "_slice": spark_partition_id()})
        # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
        partial_results = materialize(
            GroupWindows((*self.keys, "_slice")).running(
                sliced, order_by, {"_place": lit(1), **totals}, previous, following
            )
        )
        carryover = _compute_slice_carryover(
            partial_results, totals, previous, following
        )
        joined = partial_results.join(broadcast(carryover), ["_group", "_slice"])
        merged = {
            n: coalesce(n, f"_carried.{n}") for n in (*totals, *previous, *following)
        }
        for name in totals:
            merged[name] = coalesce(col(name) + col(f"_carried.{name}"), merged[name])
        return joined.withColumns(merged).drop("_group", "_slice", "_place", "_carried")


def _compute_slice_carryover(
    rows: DataFrame, totals: Values, previous: Values, following: Values
) -> DataFrame:
    """Compute each slice's running-total offsets and boundary values from the rest of its group."""
    row_number = col("_place")
    slices = rows.groupBy("_group", "_slice").agg(
        *[F.sum(expr).alias(name) for name, expr in totals.items()],
        *[
            max_by(v, when(v.isNotNull(), row_number)).alias(name)
            for name, v in previous.items()
        ],
        *[min_by(expr, row_number).alias(name) for name, expr in following.items()],
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *[F.sum(name).over(preceding).alias(name) for name in totals],
        *[last(name, True).over(preceding).alias(name) for name in previous],
        *[lead(name).over(window).alias(name) for name in following],
    )
    return slices.select("_group", "_slice", carryover.alias("_carried"))


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[GroupWindows, DataFrame], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply `transform` using plain windows for regular keys and sliced windows for hot keys.

    Pass `hot` when `rows` is expensive to compute. This skips hot key detection and evaluates the
    input only once for both paths.
    """
    if hot:
        rows = materialize(rows)
    hot = resolve_hot_keys(hot, rows, *keys)
    if not hot:
        return transform(GroupWindows(hot.columns), rows)
    regular_rows, hot_rows = hot.split(rows)
    return transform(GroupWindows(hot.columns), regular_rows).unionByName(
        transform(SlicedGroupWindows(hot.columns), hot_rows)
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates with skew handling. See `GroupWindows.overall`."""
    return apply_per_group(
        rows, keys, lambda windows, df: windows.overall(df, **aggregates), hot
    )


def with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    hot: HotKeys | None = None,
    **values: Values,
) -> DataFrame:
    """Add ordered window columns with skew handling. See `GroupWindows.running`."""
    return apply_per_group(
        rows, keys, lambda windows, df: windows.running(df, order_by, **values), hot
    )
