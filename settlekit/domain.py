"""Domain definitions for settlement reconciliation: categories, statuses and the matching rule."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

# Result categories from reconciling internal records against a processor's files.
MATCHED = "MATCHED"
MISMATCHED = "MISMATCHED"
UNRECONCILED_PROCESSOR = "UNRECONCILED_PROCESSOR"
UNRECONCILED_INTERNAL = "UNRECONCILED_INTERNAL"
CATEGORIES = (MATCHED, MISMATCHED, UNRECONCILED_PROCESSOR, UNRECONCILED_INTERNAL)

# Inclusive bounds on each category's share of all results in a healthy dataset.
CATEGORY_SHARE_BOUNDS = {
    MATCHED: (0.78, 0.92),
    MISMATCHED: (0.01, 0.10),
    UNRECONCILED_PROCESSOR: (0.01, 0.10),
    UNRECONCILED_INTERNAL: (0.01, 0.10),
}

# Transaction, run and settlement statuses.
COMPLETED = "COMPLETED"
PENDING = "PENDING"
FAILED = "FAILED"
IN_PROGRESS = "IN_PROGRESS"
SETTLED = "SETTLED"
REVERSED = "REVERSED"
TRANSACTION_STATUSES = (COMPLETED, PENDING, FAILED)

# Change data capture (CDC) operation codes.
INSERT = "I"
UPDATE = "U"
DELETE = "D"

# Settlement file columns, in canonical order.
SETTLEMENT_FIELDS = (
    "transaction_id",
    "merchant_id",
    "amount",
    "currency",
    "settled_at",
    "processor_reference",
    "status",
)

# Sort keys that order settlements from earliest to latest.
SETTLEMENT_ORDER = ("settled_at", "reference_date", "file_name", "line_no")

# Business rules: the accepted amount range (inclusive) and the expected time to settle.
MIN_AMOUNT = Decimal("0.50")
MAX_AMOUNT = Decimal("500000.00")
EXPECTED_SETTLEMENT_HOURS = 48


@dataclass(frozen=True)
class MatchRule:
    """Date window and amount tolerance for matching a settlement to a transaction by id.

    They match if the transaction was created 0 to `window_days` days before the settlement's
    reference date, so a window of 7 covers eight dates. `None` disables the date check.
    `tolerance` is the maximum allowed amount difference, in the row's currency.
    """

    window_days: int | None = 7
    tolerance: Decimal = Decimal("0.01")

    def __post_init__(self) -> None:
        if not isinstance(self.tolerance, Decimal):
            raise TypeError(
                "tolerance must be a Decimal: doubles misjudge gaps of one cent"
            )
        if self.tolerance < 0 or (self.window_days or 0) < 0:
            raise ValueError("window_days and tolerance must not be negative")

    def in_window(
        self, created_date: Column | str, reference_date: Column | str
    ) -> Column:
        if self.window_days is None:
            return lit(True)
        return datediff(reference_date, created_date).between(0, self.window_days)

    def window_start(self, reference_date: date) -> date:
        """Return the earliest creation date that can match a settlement on `reference_date`."""
        if self.window_days is None:
            raise ValueError("a run by date needs a rule with a window")
        return reference_date - timedelta(self.window_days)

    def agree(self, left: Column, right: Column) -> Column:
        return F.abs(left - right) <= lit(self.tolerance)


DEFAULT_MATCH_RULE = MatchRule()
