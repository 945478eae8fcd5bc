"""Payment settlement reconciliation and analytics tables built on Apache Spark."""

from settlekit.books import Books
from settlekit.domain import MatchRule
from settlekit.session import build_session
from settlekit.storage.tables import Release, Table, TableSet
from settlekit.warehouse import Warehouse

__all__ = [
    "Books",
    "MatchRule",
    "Release",
    "Table",
    "TableSet",
    "Warehouse",
    "build_session",
]
