"""The merchant dimension, with current and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, struct, when

from settlekit.domain import DELETE
from settlekit.functions.identifiers import extract_digits
from settlekit.functions.labels import first_matching_label
from settlekit.operators.changes import change_order
from settlekit.operators.frames import last_per_key, union_all
from settlekit.operators.skew import GroupWindows, HotKeys, lookup, apply_per_group

MERCHANT_DETAIL_COLUMNS = ("legal_name", "trade_name", "tax_document", "primary_cnae")


def build_merchant_dimension(merchants: DataFrame) -> DataFrame:
    return merchants.select(
        "merchant_id",
        "id",
        "legal_name",
        "trade_name",
        "tax_document",
        extract_digits("tax_document").alias("tax_digits"),
        "primary_cnae",
        "created_at",
        "changed_at",
    )


def with_merchant_details(
    rows: DataFrame, merchants: DataFrame, *detail_columns: str
) -> DataFrame:
    """Left join current merchant details. Rows with unknown merchants are kept, with nulls."""
    return lookup(rows, merchants.select("merchant_id", *detail_columns), "merchant_id")


def with_registered_flag(rows: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add `is_registered`: whether the row's merchant is currently registered."""
    flagged = merchants.withColumn("is_registered", lit(True))
    return with_merchant_details(rows, flagged, "is_registered").fillna(
        {"is_registered": False}
    )


def join_merchant_as_of_creation(
    transactions: DataFrame, change_log: DataFrame, hot_merchants: HotKeys | None = None
) -> DataFrame:
    """Join each transaction to its merchant's registered legal identity at creation time.

    This is an as-of join. Payments and merchant changes are sorted into one timeline per
    merchant, so the work is linear even for a merchant with very many of both.
    """
    detail_columns = ("legal_name", "tax_document", "primary_cnae")
    effective_changes = last_per_key(
        change_log, ["merchant_id", "changed_at"], change_order(change_log)
    )
    versions = effective_changes.select(
        "merchant_id",
        col("changed_at").alias("created_at"),
        struct(
            "op", *detail_columns, col("changed_at").alias("registered_as_of")
        ).alias("entry"),
    )
    payments = transactions.select("transaction_id", "merchant_id", "created_at")

    def forward_fill(windows: GroupWindows, timeline: DataFrame) -> DataFrame:
        order_by = ["created_at", asc_nulls_first("transaction_id")]
        timeline = windows.running(timeline, order_by, previous={"found": col("entry")})
        return windows.overall(timeline, is_known=F.max(col("entry").isNotNull()))

    timeline = apply_per_group(
        union_all([versions, payments]), ["merchant_id"], forward_fill, hot_merchants
    )
    is_registered = col("found.op") != DELETE
    return timeline.filter(col("entry").isNull()).select(
        *payments.columns,
        first_matching_label(
            NO_MERCHANT=col("merchant_id").isNull(),
            UNKNOWN=~col("is_known"),
            NOT_YET_REGISTERED=col("found").isNull(),
            DEREGISTERED=~is_registered,
            otherwise="REGISTERED",
        ).alias("standing"),
        *[
            when(is_registered, col(f"found.{name}")).alias(name)
            for name in (*detail_columns, "registered_as_of")
        ],
    )
