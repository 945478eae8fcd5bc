"""The central fact table of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from settlekit.operators.frames import prefix_columns
from settlekit.operators.merchants import with_merchant_details
from settlekit.operators.settlements import get_last_settlements
from settlekit.operators.skew import HotKeys, lookup


def reconciliation_fact(
    results: DataFrame,
    transactions: DataFrame,
    settlements: DataFrame,
    merchants: DataFrame,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Enrich stored, dated results with currency, statuses and merchant details.

    Every lookup table is unique on its join key, so the left joins preserve the row count.
    """
    internal = transactions.select(
        "transaction_id",
        *prefix_columns("internal", "currency", "status"),
        "payment_method",
    )
    processor = get_last_settlements(settlements).select(
        "transaction_id",
        *prefix_columns("processor", "currency", "status"),
        "settled_at",
    )
    for lookup_table in (internal, processor):
        results = lookup(results, lookup_table, "transaction_id", hot=hot_ids)
    merchant_cols = ("trade_name", "tax_document", "primary_cnae")
    return with_merchant_details(results, merchants, *merchant_cols).select(
        "result_id",
        "run_id",
        "reference_date",
        "file_name",
        "transaction_id",
        "merchant_id",
        "category",
        "internal_amount",
        "processor_amount",
        "difference",
        coalesce("internal_currency", "processor_currency").alias("currency"),
        "internal_status",
        "payment_method",
        "processor_status",
        "settled_at",
        *merchant_cols,
    )
