"""Reference SQL for each job's expected output, which the tests run in DuckDB.

The queries favour being easy to verify over performance, and share no logic with the Spark code.
"""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query. The CTEs read from views named after the sources."""
    ctes = _read_sql("terms").replace("$cleaned_lines", _read_sql("cleaned_lines"))
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def has_reference_sql(job: str) -> bool:
    return (_SQL_DIR / f"{job}.sql").is_file()


def reference_sql(job: str) -> str:
    """Return the reference SQL for a job run with its default parameters."""
    return with_shared_ctes(
        _read_sql(job).replace("$ledger_of", _read_sql("ledger_of"))
    )
