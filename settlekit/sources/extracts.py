"""Read Parquet extracts and validate them against their declared schemas."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from settlekit.errors import SourceError
from settlekit.functions.times import utc_date
from settlekit.operators.frames import union_all
from settlekit.sources.layouts import TRANSACTIONS, SourceSchema
from settlekit.storage import files


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder using the merged schema of its files."""
    if not files.exists(spark, path):
        raise SourceError(f"missing source: {path}")
    try:
        return spark.read.parquet(path, mergeSchema=True)
    except AnalysisException as error:
        raise SourceError(f"unreadable source {path}: {error.getMessage()}") from error


def read_extract(
    spark: SparkSession, path: str, source_schema: SourceSchema
) -> DataFrame:
    """Read an extract with its declared storage types, preserving any extra columns.

    Spark would read a missing column as nulls, so the file schema is validated first.
    """
    file_schema = read_with_inferred_schema(spark, path).schema
    names, fields = [], []
    for field in file_schema:
        name = source_schema.synonyms.get(field.name.lower(), field.name.lower())
        codec = source_schema.columns.get(name)
        names.append(name if codec else field.name)
        fields.append(
            StructField(field.name, codec.stored_as if codec else field.dataType)
        )
    if missing := [
        name for name in source_schema.required_schema().names if name not in names
    ]:
        raise SourceError(f"{path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(StructType(fields)).parquet(path).toDF(*names)


def added_columns(raw_df: DataFrame, source_schema: SourceSchema) -> list[str]:
    """Return the extract's columns that are not required by its schema."""
    required = source_schema.required_schema().names
    return [name for name in raw_df.columns if name not in required]


def conform_transactions(raw_df: DataFrame) -> DataFrame:
    return TRANSACTIONS.conform(raw_df).withColumn(
        "created_date", utc_date("created_at")
    )


def transaction_log(extracts: Mapping[int, DataFrame]) -> DataFrame:
    """Union raw extracts, keyed by batch number, into a typed change log. Schemas may differ."""
    batch_dfs = (df.withColumn("batch", lit(batch)) for batch, df in extracts.items())
    return conform_transactions(union_all(batch_dfs))
