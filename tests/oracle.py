"""Helpers for comparing job output with reference SQL run in DuckDB on the same sources."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from settlekit import Table
from settlekit.sources.layouts import SOURCES

DUCKDB_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect(source_dir: Path | str):
    """Open a DuckDB connection with a view for each source in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for source in (*SOURCES, "documents"):
        path = Path(source_dir, f"{source}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {source} AS FROM read_parquet('{files}')")
    return connection


def run_query(source_dir: Path | str, sql: str) -> list[tuple]:
    return connect(source_dir).sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=floats_last_key)


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def get_column_types(source_dir: Path | str, sql: str) -> list[tuple[str, str]]:
    """Return the query's schema as (column name, Spark type name) pairs."""
    columns = [
        (name, dtype.lower())
        for name, dtype, *_ in run_query(source_dir, f"DESCRIBE {sql}")
    ]
    return [(name, DUCKDB_TYPE_NAMES.get(dtype, dtype)) for name, dtype in columns]


def assert_matches_sql(df: DataFrame, source_dir: Path | str, sql: str) -> int:
    """Assert that the DataFrame's schema and rows match the query, and return the row count."""
    expected_dtypes = get_column_types(source_dir, sql)
    assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
    actual = collect_sorted_rows(df)
    expected = sort_rows(run_query(source_dir, sql))
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))
    return len(actual)


@contextmanager
def dates_rewritten(table: Table) -> Iterator[set[date]]:
    """Yield a set that is populated on exit with the partition dates whose files changed."""
    rewritten = set()
    files_before = set(table.read().inputFiles())
    yield rewritten
    changed_files = files_before ^ set(table.read().inputFiles())
    rewritten.update(
        date.fromisoformat(Path(file).parent.name[-10:]) for file in changed_files
    )
