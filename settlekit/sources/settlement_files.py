"""Read a processor's CSV files using per-file headers and preserving line numbers."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from settlekit.domain import SETTLEMENT_FIELDS
from settlekit.errors import SourceError
from settlekit.functions.csv_text import (
    UNCLOSED_QUOTE_PATTERN,
    split_fields,
    unquote,
    strip_byte_order_mark,
    strip_line_ending,
)
from settlekit.functions.identifiers import DAILY_FILE_TEMPLATE
from settlekit.functions.labels import first_matching_label, is_true
from settlekit.operators.frames import evaluate_once
from settlekit.operators.skew import lookup, with_running_values
from settlekit.storage import files
from settlekit.storage.scratch import Materializer, interim_storage, materialize

# Matches a part file written by Spark, such as reference_date=2025-04-09/part-00003.csv.
EXPORTED_PART_PATTERN = r"reference_date=(\d{4}-\d\d-\d\d)/(part-[^/]*)\.csv\z"

# Matches the daily files and date partitions in a settlement folder.
DAILY_ENTRIES_GLOB = "{settlement_*.csv,reference_date=*}"

# Captures the date from the path of a daily file or part file.
PATH_DATE_PATTERN = r"\A.*(\d{4}-\d\d-\d\d)(?:/part-[^/]*)?\.csv\z"

# If a quote is still unclosed after this many lines, its line is quarantined as malformed.
MAX_RECORD_LINES = 1_000


def _file_name(folder: str) -> Column:
    """Return the file path relative to `folder`, mapping part files to daily file names."""
    path = url_decode(replace(col("file_path"), lit("+"), lit("%2B")))
    prefix_pattern = rf"\A[^/]*(?://[^/]*)?{re.escape(folder.rstrip('/'))}/"
    rel_path = regexp_replace(path, prefix_pattern, "")
    return regexp_replace(
        rel_path, EXPORTED_PART_PATTERN, "$2/" + DAILY_FILE_TEMPLATE % "$1"
    )


def scan_csv_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all CSV files under a folder as text lines, with their file path and split offset."""
    text_df = reader.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return text_df.select(
        col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )


def number_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Assign per-file line numbers, returning `file_name`, `line_no` and `line_text`.

    A task reads its split in order, so line numbers are derived from the position in the split
    and the line counts of preceding splits. This avoids processing a whole file in a single task.
    """
    keys = ["file_path", "file_block_start"]
    df = text_df.withColumn("place", monotonically_increasing_id())
    splits_df = df.groupBy(*keys).agg(
        count("*").alias("lines"), F.max("place").alias("last")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = splits_df.select(
        *keys,
        _file_name(files.absolute_path(text_df.sparkSession, folder)).alias(
            "file_name"
        ),
        (running_total - col("last")).alias("offset"),
    )
    return df.join(offsets_df, keys).select(
        "file_name", (col("place") + col("offset")).alias("line_no"), "line_text"
    )


def find_settlement_folder(spark: SparkSession, source_dir: str) -> str | None:
    """Return the subfolder with daily files or date partitions, or `source_dir` if several match."""
    folders = [
        f"{source_dir}/{name}"
        for name in files.names_matching(spark, f"{source_dir}/*")
        if not name.endswith(".parquet")
        and files.max_name_matching(spark, f"{source_dir}/{name}/{DAILY_ENTRIES_GLOB}")
    ]
    return source_dir if len(folders) > 1 else next(iter(folders), None)


def read_text_lines(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read the UTF-8 CSV files under a folder as numbered lines.

    If `start` or `end` is given, files outside that inclusive reference date range are skipped.
    """
    if not files.exists(spark, folder):
        raise SourceError(f"missing source: {folder}")
    text_df = scan_csv_text(spark.read, folder)
    if text_df.isEmpty():
        raise SourceError(f"missing source: no settlement files under {folder}")
    if start or end:
        file_date = regexp_extract("file_path", PATH_DATE_PATTERN, 1)
        text_df = text_df.filter(
            file_date.between(str(start or date.min), str(end or date.max))
        )
    return number_lines(text_df, folder)


def _parse_valid_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column count and field positions of each header with all seven required fields."""
    text = strip_byte_order_mark(strip_line_ending(col("line_text")))
    names = transform(split_fields(text), lambda field: lower(trim(unquote(field))))
    headers_df = lines_df.filter(col("line_no") == 1).select(
        "file_name", names.alias("names")
    )
    positions = array(*[array_position("names", name) for name in SETTLEMENT_FIELDS])
    return headers_df.select(
        "file_name",
        size("names").alias("width"),
        positions.cast("array<int>").alias("positions"),
    ).filter(array_min("positions") > 0)


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Find records with line breaks in a quoted field, spanning `line_no` to `last_no`.

    A candidate spans from one line with an odd quote count to the next. It is kept only if its
    field count matches the header, so two stray quotes do not merge the lines between them.
    """
    line_no = col("line_no")
    last_no = col("last_no")
    unbalanced_df = lines_df.filter(
        (line_no > 1) & (regexp_count("line_text", lit('"')) % 2 == 1)
    )
    spans_df = with_running_values(
        unbalanced_df, ["file_name"], [line_no], following={"last_no": line_no}
    )
    within_limit = last_no - line_no < MAX_RECORD_LINES
    candidates_df = spans_df.filter(
        col("line_text").rlike(UNCLOSED_QUOTE_PATTERN) & within_limit
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    records_df = (
        _explode_line_numbers(candidates_df)
        .join(lines_df, ["file_name", "line_no"])
        .groupBy("file_name", "last_no")
        .agg(
            F.min(line_no).alias("line_no"),
            concat_ws("\n", sorted_lines).alias("line_text"),
        )
    )
    fields = split_fields(strip_line_ending(col("line_text")))
    with_headers_df = lookup(
        records_df, _parse_valid_headers(lines_df), "file_name", "inner"
    )
    return with_headers_df.filter(size(fields) == col("width")).select(
        *records_df.columns
    )


def _explode_line_numbers(records_df: DataFrame) -> DataFrame:
    line_numbers = explode(sequence("line_no", "last_no")).alias("line_no")
    return records_df.select("file_name", "last_no", line_numbers)


def merge_multiline_records(
    lines_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Merge each multiline record into a single row that keeps its first line number."""
    lines_df = materializer(lines_df)
    keys = ["file_name", "line_no"]
    spans_df = materializer(_find_multiline_records(lines_df))
    records_df = spans_df.join(
        spans_df.select("file_name", "last_no").toDF(*keys), keys, "anti"
    )
    single_lines_df = lines_df.join(_explode_line_numbers(records_df), keys, "anti")
    return single_lines_df.unionByName(records_df.drop("last_no"))


def parse_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Parse CSV data lines into raw settlement fields using each file's header.

    Empty lines are skipped. Unparseable lines get null fields and an error code in `defect`:
    BAD_HEADER for all lines of a file without a valid header, MALFORMED for invalid quoting or an
    incorrect field count.
    """
    text = strip_line_ending(col("line_text"))
    data_df = lines_df.filter((col("line_no") > 1) & (text != ""))
    split_df = lookup(data_df, _parse_valid_headers(lines_df), "file_name").select(
        "*", evaluate_once({"fields": split_fields(text)})
    )
    is_valid = is_true(size("fields") == col("width"))
    exprs = {
        name: when(is_valid, element_at("fields", col("positions")[index]))
        for index, name in enumerate(SETTLEMENT_FIELDS)
    }
    exprs["defect"] = first_matching_label(
        BAD_HEADER=col("width").isNull(), MALFORMED=~is_valid
    )
    parsed_df = split_df.select(
        "file_name", "line_no", evaluate_once(exprs), "line_text"
    )
    return parsed_df.withColumns(
        {name: unquote(col(name)) for name in SETTLEMENT_FIELDS}
    )


def require_headers(raw_lines_df: DataFrame) -> None:
    """Raise `SourceError` if any line comes from a CSV file missing a required column."""
    if "defect" in raw_lines_df.columns:
        if invalid_row := raw_lines_df.filter(col("defect") == "BAD_HEADER").first():
            raise SourceError(f"{invalid_row.file_name} lacks required columns")


def read_settlement_files(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read raw settlement lines from the CSV files under a folder, optionally for a date range.

    The result is materialized to scratch storage so the files are parsed only once.
    """
    with interim_storage(spark) as materializer:
        lines_df = read_text_lines(spark, folder, start, end)
        return materialize(
            parse_csv_fields(merge_multiline_records(lines_df, materializer))
        )
