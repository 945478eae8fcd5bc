"""Map additional processor feeds to the unified settlement schema.

To add a processor, define a `ProcessorFeed` for it. Validation, quarantine, storage and
reconciliation are shared.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from settlekit.domain import REVERSED, SETTLED, SETTLEMENT_FIELDS
from settlekit.functions.identifiers import hyphenate_uuid, upper_code
from settlekit.functions.labels import all_matching_labels
from settlekit.functions.money import from_cents
from settlekit.functions.times import utc_date
from settlekit.operators.frames import evaluate_once, first_per_key
from settlekit.operators.settlements import field_error_conditions
from settlekit.sources.layouts import PARTNER_ENTRIES, SourceSchema

MAIN_PROCESSOR = "MAIN"
LINEAGE_COLUMNS = ("processor", "source_name", "source_position")
UNIFIED_COLUMNS = (*LINEAGE_COLUMNS, "reference_date", *SETTLEMENT_FIELDS)

# Partner code mappings: ISO 4217 numeric currency codes and settlement event types.
CURRENCY_BY_NUMERIC_CODE = {986: "BRL", 840: "USD", 978: "EUR"}
EVENT_STATUSES = {"PAID": SETTLED, "REFUND": REVERSED, "CHARGEBACK": REVERSED}
FEE_EVENT = "FEE"


@dataclass(frozen=True)
class ProcessorFeed:
    """A processor feed stored as `source_name`.parquet and keyed by the numeric `entry_key`.

    `mapping` returns expressions that derive the seven settlement fields from the feed's columns,
    evaluating to null for values that cannot be mapped.
    """

    processor: str
    source_name: str
    layout: SourceSchema
    entry_key: str
    mapping: Callable[[], Mapping[str, Column]]


def decode(column: str, mapping: Mapping) -> Column:
    """Map a column's codes to their values, returning null for unknown codes."""
    return coalesce(
        *[when(col(column) == code, value) for code, value in mapping.items()]
    )


def _partner_mapping() -> dict[str, Column]:
    return {
        "transaction_id": hyphenate_uuid(col("payment_uuid")),
        "merchant_id": upper_code("seller_code"),
        "amount": F.abs(from_cents(col("amount_minor"))),
        "currency": decode("currency_number", CURRENCY_BY_NUMERIC_CODE),
        "settled_at": col("event_time"),
        "processor_reference": col("entry_id").cast("string"),
        "status": decode("event_kind", EVENT_STATUSES),
    }


PARTNER = ProcessorFeed(
    "PARTNER", "partner_settlements", PARTNER_ENTRIES, "entry_id", _partner_mapping
)


def normalize_feed(
    entries_df: DataFrame, feed: ProcessorFeed
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate, map and validate a feed. Return valid settlements and rejected entries."""
    deduped_df = first_per_key(
        feed.layout.conform(entries_df), [feed.entry_key], [feed.entry_key]
    )
    mapped_df = deduped_df.withColumn("raw", struct("*")).select(
        lit(feed.processor).alias("processor"),
        lit(feed.source_name).alias("source_name"),
        col(feed.entry_key).cast("bigint").alias("source_position"),
        evaluate_once(feed.mapping()),
        "raw",
    )
    checked_df = mapped_df.withColumns(
        {
            "reference_date": utc_date("settled_at"),
            "faults": all_matching_labels(field_error_conditions()),
        }
    )
    is_valid = col("faults").isNull()
    raw_json = to_json("raw", {"timeZone": "UTC", "ignoreNullFields": "false"})
    return (
        checked_df.filter(is_valid).select(*UNIFIED_COLUMNS),
        checked_df.filter(~is_valid).select(
            *LINEAGE_COLUMNS, "faults", raw_json.alias("raw_entry")
        ),
    )


def extract_partner_fees(entries_df: DataFrame) -> DataFrame:
    """Return deduplicated partner fees with an amount, currency and time. Payment ID is optional."""
    raw_fees_df = entries_df.filter(col("event_kind") == FEE_EVENT)
    fees_df = first_per_key(raw_fees_df, ["entry_id"], ["entry_id"]).withColumns(
        _partner_mapping()
    )
    return fees_df.dropna(subset=["amount", "currency", "settled_at"]).select(
        "merchant_id",
        "amount",
        "currency",
        utc_date("settled_at").alias("reference_date"),
    )


def normalize_main_feed(settlements_df: DataFrame) -> DataFrame:
    """Map the main processor's settlements to the unified schema."""
    renames = {"file_name": "source_name", "line_no": "source_position"}
    df = settlements_df.withColumnsRenamed(renames).withColumn(
        "processor", lit(MAIN_PROCESSOR)
    )
    return df.select(*UNIFIED_COLUMNS)
