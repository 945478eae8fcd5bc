"""Profiles of the raw sources: formatting defects, schema drift and freshness."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    upper,
)

from settlekit.functions.identifiers import file_reference_date
from settlekit.functions.labels import is_true
from settlekit.functions.measures import ratio, sum_or_zero, sum_columns
from settlekit.functions.times import parse_logged_instant, utc_date
from settlekit.operators.frames import union_all


def formatting_defects() -> dict[str, Column]:
    """Return predicates for known formatting defects in raw processor lines. All are repairable."""
    return {
        "missing_z": is_true(~col("settled_at").endswith("Z")),
        "comma_amount": is_true(col("amount").contains(",")),
        "merchant_case": is_true(col("merchant_id") != upper("merchant_id")),
    }


def find_lines_with_defects(raw_lines: DataFrame) -> DataFrame:
    """Return raw lines that have a formatting defect, with a flag column per defect type."""
    defects = formatting_defects()
    return raw_lines.withColumns(defects).filter(greatest(*defects))


def profile_defects(raw_lines: DataFrame) -> DataFrame:
    """Count formatting defects per reference date. Undated files are grouped under a null date."""
    defects = formatting_defects()
    defects["any_defect"] = greatest(*defects.values())
    per_file = raw_lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *[count_if(condition).alias(name) for name, condition in defects.items()],
    )
    return (
        per_file.groupBy(file_reference_date("file_name").alias("reference_date"))
        .agg(
            *sum_columns("line_count"),
            count("*").alias("file_count"),
            *sum_columns(*defects),
        )
        .withColumn("defect_share", ratio("any_defect", "line_count"))
    )


def detect_schema_drift(extracts: Mapping[int, DataFrame]) -> DataFrame:
    """Report column presence and non-null counts for extracts keyed by batch number.

    A column's `drift` compares all later extracts with the first.
    """
    schemas = [dict(extracts[batch].dtypes) for batch in sorted(extracts)]

    def classify_drift(name: str) -> str:
        types = [schema.get(name) for schema in schemas]
        if None in types:
            return "DROPPED" if types[0] else "ADDED"
        return "SAME" if len(set(types)) == 1 else "RETYPED"

    def profile_extract(batch: int, extract: DataFrame) -> DataFrame:
        non_null_counts = {name: count(f"`{name}`") for name in extract.columns}
        column_stats = [
            struct(
                lit(batch).alias("batch"),
                lit(name).alias("column_name"),
                lit(name in non_null_counts).alias("is_present"),
                count("*").alias("row_count"),
                non_null_counts.get(name, lit(0).cast("bigint")).alias(
                    "non_null_count"
                ),
                lit(classify_drift(name)).alias("drift"),
            )
            for name in dict.fromkeys(name for schema in schemas for name in schema)
        ]
        return extract.agg(array(*column_stats).alias("lines")).select(inline("lines"))

    return union_all(profile_extract(*item) for item in extracts.items())


def _row_date(source: DataFrame) -> Column:
    if "_timestamp" in source.columns:
        return utc_date(parse_logged_instant(col("_timestamp")))
    if "event_time" in source.columns:
        return utc_date("event_time")
    return file_reference_date("file_name")


def _profile_source_coverage(name: str, source: DataFrame) -> DataFrame:
    if "line_no" in source.columns:
        files = source.groupBy("file_name").agg(count("*").alias("rows"))
        counts = files.withColumn("files", lit(1))
        file_count = sum_or_zero("files")
    else:
        counts = source.withColumns({"rows": lit(1), "files": lit(0)})
        file_count = lit(None).cast("bigint")
    daily_counts = counts.groupBy(_row_date(source).alias("day")).agg(
        *sum_columns("rows", "files")
    )
    span_days = datediff(F.max("day"), F.min("day")) + 1
    return daily_counts.agg(
        lit(name).alias("source_name"),
        sum_or_zero("rows").alias("row_count"),
        file_count.alias("file_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        (span_days - count("day")).cast("int").alias("silent_days"),
    )


def profile_freshness(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each raw source's size, date coverage and lag behind the freshest source."""
    latest_date = F.max("last_date").over(Window.partitionBy())
    coverage = union_all(
        _profile_source_coverage(name, source) for name, source in sources.items()
    )
    return coverage.withColumn("days_behind", datediff(latest_date, "last_date"))
