"""Export data in the source formats: CSV deliveries and CDC extracts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

from settlekit.domain import SETTLEMENT_FIELDS
from settlekit.functions.times import timestamp_literal
from settlekit.session import run_concurrently
from settlekit.sources.layouts import TRANSACTION_EXTRACTS, TRANSACTIONS
from settlekit.storage import files
from settlekit.storage.tables import partitioned_writer, write_parquet

DAILY_FOLDER = "settlements"
LATEST_COPY = "settlement_latest.csv"

# UTF-8 with a header, minimal quoting, doubled embedded quotes and no whitespace trimming.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delivery(spark: SparkSession, path: str, dated: bool = False) -> DataFrame:
    """Read CSV written by this module as string fields, plus `reference_date` if `dated` is set."""
    columns = [f"{name} string" for name in SETTLEMENT_FIELDS] + [
        "reference_date date"
    ] * dated
    return (
        spark.read.schema(", ".join(columns))
        .options(**CSV_OPTIONS)
        .csv(path, multiLine=True)
    )


def write_settlement_files(lines_df: DataFrame, folder: str) -> None:
    """Write string settlement fields as CSV part files with headers, partitioned by reference date.

    The latest partition is also copied next to the daily folder rather than inside it, so readers
    of that folder do not double-count it.
    """
    spark = lines_df.sparkSession
    daily_folder = f"{folder}/{DAILY_FOLDER}"
    output_df = lines_df.select(*SETTLEMENT_FIELDS, "reference_date")
    partitioned_writer(output_df, "reference_date").options(**CSV_OPTIONS).csv(
        daily_folder
    )
    latest_partition = files.max_name_matching(
        spark, f"{daily_folder}/reference_date=[0-9]*"
    )
    latest_df = read_delivery(spark, f"{daily_folder}/{latest_partition or ''}")
    latest_df.write.options(**CSV_OPTIONS).csv(f"{folder}/{LATEST_COPY}")


def line_text() -> Column:
    """Format the seven string fields as a CSV line in the delivery format."""

    def format_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[,"\r\n]'), quoted).otherwise(coalesce(field, lit("")))

    return concat_ws(",", *[format_field(col(name)) for name in SETTLEMENT_FIELDS])


def split_at_cutoff(changes_df: DataFrame, cutoff: datetime) -> dict[int, DataFrame]:
    """Split typed changes into two raw extracts. Batch 2, from `cutoff` on, adds optional columns."""
    is_second_batch = col("created_at") >= timestamp_literal(cutoff)
    return {
        1: TRANSACTIONS.render(changes_df.filter(~is_second_batch)).drop(
            *TRANSACTIONS.optional
        ),
        2: TRANSACTIONS.render(changes_df.filter(is_second_batch)),
    }


def write_transaction_extracts(
    changes_df: DataFrame, folder: str, cutoff: datetime
) -> None:
    extracts = split_at_cutoff(changes_df, cutoff)
    run_concurrently(
        changes_df.sparkSession,
        lambda: write_parquet(
            extracts[1], f"{folder}/{TRANSACTION_EXTRACTS[1]}.parquet"
        ),
        lambda: write_parquet(
            extracts[2], f"{folder}/{TRANSACTION_EXTRACTS[2]}.parquet"
        ),
    )
