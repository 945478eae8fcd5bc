"""Row builders with sensible defaults for each source, and helpers to write source directories."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from settlekit.domain import SETTLEMENT_FIELDS
from settlekit.sources.layouts import SOURCES

HEADER = ",".join(SETTLEMENT_FIELDS)


def make_uuid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-{number:012x}"


def make_change(
    number: int, amount: float = 10.0, created: str = "2025-03-14T12:00:00", **overrides
) -> dict:
    created_at = f"{created}+00:00"
    changed_at = f"{overrides.pop('at', created)}+00:00"
    return {
        "id": number,
        "transaction_id": make_uuid(number),
        "merchant_id": "MERCH_1",
        "amount": amount,
        "currency": "BRL",
        "status": "COMPLETED",
        "created_at": created_at,
        "updated_at": created_at,
        "op": "I",
        "_timestamp": changed_at,
    } | overrides


def make_line(
    number: int, amount: str = "10.00", day: str = "2025-03-15", **overrides
) -> dict:
    return {
        "file_name": f"feed/settlement_{day}.csv",
        "transaction_id": make_uuid(number),
        "merchant_id": "MERCH_1",
        "amount": amount,
        "currency": "BRL",
        "settled_at": f"{day}T13:00:00Z",
        "processor_reference": f"REF-{number}",
        "status": "SETTLED",
    } | overrides


def make_csv_line(number: int, amount: str = "10.00", **overrides) -> str:
    fields = make_line(number, amount, **overrides)
    return ",".join(fields[name] for name in SETTLEMENT_FIELDS)


def run(
    run_id: int, day: str = "2025-03-15", status: str = "COMPLETED", **overrides
) -> dict:
    started_at = f"{day}T02:00:00+00:00"
    completed_at = f"{day}T02:30:00+00:00"
    return {
        "id": run_id,
        "reference_date": day,
        "file_name": f"feed/settlement_{day}.csv",
        "status": status,
        "total_transactions": 1,
        "started_at": started_at,
        "completed_at": completed_at,
        "created_at": started_at,
        "op": "U",
        "_timestamp": completed_at,
    } | overrides


def result(number: int, run_id: int, category: str = "MATCHED", **overrides) -> dict:
    return {
        "id": number,
        "run_id": run_id,
        "transaction_id": make_uuid(number),
        "merchant_id": "MERCH_1",
        "category": category,
        "internal_amount": 10.0,
        "processor_amount": 10.0,
        "difference": 0.0,
        "created_at": "2025-03-14T12:00:00+00:00",
        "op": "I",
        "_timestamp": "2025-03-16T02:10:00+00:00",
    } | overrides


def make_merchant(number: int, **overrides) -> dict:
    registered_at = "2024-01-01T00:00:00+00:00"
    # The tax document is synthetic test data.
    return {
        "id": number,
        "merchant_id": f"MERCH_{number}",
        "legal_name": f"Company {number}",
        "trade_name": f"Shop {number}",
        "tax_document": f"{number:08}000100",
        "primary_cnae": "0111301",
        "created_at": registered_at,
        "updated_at": registered_at,
        "op": "I",
        "_timestamp": registered_at,
    } | overrides


def write_rows(path: Path, source: str, rows: list[dict]) -> None:
    """Write source rows to one Parquet file, filling in missing line numbers sequentially."""
    layout = SOURCES[source]
    schema = (
        layout.required_schema()
        if source == "transactions_batch_1"
        else layout.schema()
    )
    numbered_rows = [
        {"line_no": line_no} | row for line_no, row in enumerate(rows, start=2)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, to_arrow_schema(schema)), path)


def write_sources(source_dir: Path, **sources: list[dict] | None) -> str:
    """Write a source directory. Omitted sources are written empty; those set to None are skipped."""
    for source in SOURCES:
        if (rows := sources.get(source, [])) is not None:
            write_rows(source_dir / f"{source}.parquet", source, rows)
    return str(source_dir)


def write_text(path: Path, *lines: str, ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
