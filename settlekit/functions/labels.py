"""Helpers for combining boolean conditions and mapping them to labels."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, nullif, when


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the label of the first true condition, falling back to `otherwise`."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or null if there are none."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return nullif(concat_ws(",", *labels), lit(""))


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))
