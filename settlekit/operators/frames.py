"""General-purpose DataFrame helpers."""

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, desc, inline, lit, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or log entries, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, numbered in `rank_no`.

    Spark also applies the limit before the shuffle, so each map task emits at most `n` rows per
    key, however skewed the keys are.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).where(col("rank_no") <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(rows, keys, order_by, 1).drop("rank_no")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return first_per_key(rows, keys, [desc(column) for column in order_by])


def evaluate_once(expressions: Mapping[str, Column]) -> Column:
    """Wrap named expressions in a generator so that each is evaluated only once.

    Predicate pushdown inlines an ordinary projection's expressions into the filter, which would
    re-parse a field for every predicate on it. Spark doesn't push these filters below a generator.
    """
    return inline(
        array(struct(*[expr.alias(name) for name, expr in expressions.items()]))
    )


def prefix_columns(prefix: str, *names: str) -> list[Column]:
    return [col(name).alias(f"{prefix}_{name}") for name in names]
