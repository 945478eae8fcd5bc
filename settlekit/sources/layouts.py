"""Source schemas and conversions between storage types and logical types."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from settlekit.domain import SETTLEMENT_FIELDS
from settlekit.functions.money import MONEY_TYPE
from settlekit.functions.times import (
    LOG_UTC_SUFFIX,
    format_timestamp,
    parse_logged_instant,
)


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class FieldCodec:
    """A field's storage type and the conversions applied on read and write."""

    stored_as: DataType
    read: Callable[[Column], Column] = _identity
    write: Callable[[Column], Column] = _identity


TEXT = FieldCodec(StringType())
INT = FieldCodec(IntegerType())
BIGINT = FieldCodec(LongType())
TIMESTAMP = FieldCodec(TimestampType())
DOUBLE_MONEY = FieldCodec(DoubleType(), lambda amount: amount.cast(MONEY_TYPE))
DATE_TEXT = FieldCodec(StringType(), lambda text: text.try_cast("date"))
TIME_TEXT = FieldCodec(
    StringType(), parse_logged_instant, lambda ts: format_timestamp(ts, LOG_UTC_SUFFIX)
)

# Maps source column names to their conformed names.
COLUMN_RENAMES = {"_timestamp": "changed_at"}


@dataclass(frozen=True)
class SourceSchema:
    """A source's schema. `optional` columns may be missing; `synonyms` maps aliases to columns."""

    columns: Mapping[str, FieldCodec]
    optional: tuple[str, ...] = ()
    synonyms: Mapping[str, str] = field(default_factory=dict)

    def schema(self) -> StructType:
        return StructType(
            [StructField(c, codec.stored_as) for c, codec in self.columns.items()]
        )

    def required_schema(self) -> StructType:
        return StructType([f for f in self.schema() if f.name not in self.optional])

    def conform(self, df: DataFrame) -> DataFrame:
        """Convert raw columns to their logical types and names. Undeclared columns pass through."""
        typed = {
            c: codec.read(col(c))
            for c, codec in self.columns.items()
            if c in df.columns
        }
        return df.withColumns(typed).withColumnsRenamed(COLUMN_RENAMES)

    def with_optional(self, rows: DataFrame) -> DataFrame:
        """Add any missing optional columns as nulls."""
        missing = [name for name in self.optional if name not in rows.columns]
        return rows.withColumns(
            {c: lit(None).cast(self.columns[c].stored_as) for c in missing}
        )

    def render(self, typed_df: DataFrame) -> DataFrame:
        """Convert the declared columns back to the source format. Inverse of `conform`."""
        return typed_df.select(
            *[
                codec.write(col(COLUMN_RENAMES.get(name, name)))
                .cast(codec.stored_as)
                .alias(name)
                for name, codec in self.columns.items()
            ]
        )


CHANGE_COLUMNS = {"op": TEXT, "_timestamp": TIME_TEXT}

TRANSACTIONS = SourceSchema(
    {
        "id": BIGINT,
        "transaction_id": TEXT,
        "merchant_id": TEXT,
        "amount": DOUBLE_MONEY,
        "currency": TEXT,
        "status": TEXT,
        "description": TEXT,
        "created_at": TIME_TEXT,
        "updated_at": TIME_TEXT,
        **CHANGE_COLUMNS,
        "payment_method": TEXT,
    },
    optional=("payment_method",),
)

RUNS = SourceSchema(
    {
        "id": BIGINT,
        "reference_date": DATE_TEXT,
        "file_name": TEXT,
        "status": TEXT,
        "total_transactions": BIGINT,
        "started_at": TIME_TEXT,
        "completed_at": TIME_TEXT,
        "created_at": TIME_TEXT,
        **CHANGE_COLUMNS,
    }
)

RESULTS = SourceSchema(
    {
        "id": BIGINT,
        "run_id": BIGINT,
        "transaction_id": TEXT,
        "merchant_id": TEXT,
        "category": TEXT,
        "internal_amount": DOUBLE_MONEY,
        "processor_amount": DOUBLE_MONEY,
        "difference": DOUBLE_MONEY,
        "created_at": TIME_TEXT,
        **CHANGE_COLUMNS,
    }
)

MERCHANTS = SourceSchema(
    {
        "id": BIGINT,
        "merchant_id": TEXT,
        "legal_name": TEXT,
        "trade_name": TEXT,
        "tax_document": TEXT,
        "primary_cnae": TEXT,
        "created_at": TIME_TEXT,
        "updated_at": TIME_TEXT,
        **CHANGE_COLUMNS,
    },
    synonyms={"document": "tax_document"},
)

SETTLEMENT_LINES = SourceSchema(
    {"file_name": TEXT, "line_no": BIGINT, **dict.fromkeys(SETTLEMENT_FIELDS, TEXT)}
)

TEXT_LINES = SourceSchema({"file_name": TEXT, "line_no": BIGINT, "line_text": TEXT})

PARTNER_ENTRIES = SourceSchema(
    {
        "entry_id": BIGINT,
        "payment_uuid": TEXT,
        "seller_code": TEXT,
        "amount_minor": BIGINT,
        "currency_number": INT,
        "event_time": TIMESTAMP,
        "event_kind": TEXT,
    }
)

# Each source is stored in the source folder as NAME.parquet.
EXTRACT_PREFIX = "transactions_batch_"
TRANSACTION_EXTRACTS = {batch: f"{EXTRACT_PREFIX}{batch}" for batch in (1, 2)}
SOURCES = {
    **dict.fromkeys(TRANSACTION_EXTRACTS.values(), TRANSACTIONS),
    "settlement_rows": SETTLEMENT_LINES,
    "settlement_inbox": TEXT_LINES,
    "partner_settlements": PARTNER_ENTRIES,
    "reconciliation_runs": RUNS,
    "reconciliation_results": RESULTS,
    "enterprise_company": MERCHANTS,
}

# Sources required for a complete dataset.
CORE_SOURCES = (
    *TRANSACTION_EXTRACTS.values(),
    "settlement_rows",
    "reconciliation_runs",
    "reconciliation_results",
    "enterprise_company",
)


def get_source_schema(source_name: str) -> SourceSchema:
    """Return the schema of a registered source or of any transaction extract batch."""
    return (
        TRANSACTIONS if source_name.startswith(EXTRACT_PREFIX) else SOURCES[source_name]
    )
