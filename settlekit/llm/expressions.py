"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split `text` into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse the result throughout `body`.

    Otherwise, Spark re-evaluates it for every element processed by an array function in `body`.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def document_key() -> Column:
    """Build a non-null join key that identifies a (`doc_id`, `text`) pair."""
    return concat_ws(":", xxhash64("text"), "doc_id")
