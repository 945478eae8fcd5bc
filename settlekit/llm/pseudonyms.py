"""Replace personal data by keyed pseudonyms of the same format and length.

A pseudonym depends only on the key and the value, so equal values stay linked across documents
and runs, different values stay different, and no table of them exists. Only built-in expressions
are used and nothing is shuffled. Whoever can read the query plan can undo the pseudonyms, so
guard event logs like the key itself.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from settlekit.llm.expressions import let
from settlekit.llm.feistel import permute
from settlekit.llm.pii_formats import FORMATS, PiiFormat, interleave

# A value is not part of a longer word or number, though a time of day may follow it.
VALUE_START_PATTERN = r"(?<!\w)(?<!\d[.-])"
VALUE_END_PATTERN = r"(?:(?=T\d\d:)|(?!\w|[.-]\d))"

# Every value holds one of these, so most texts need no closer look.
PREFILTER_PATTERN = r"""[0-9@="']"""


def _pseudonymize_value(
    value: Column, key: bytes, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """The replacement of a value that was found, or null if it fails validation."""
    fitting = [
        when(
            value.rlike(rf"\A(?:{form.pattern})\z"), when(form.is_valid(value), number)
        )
        for number, form in enumerate(formats)
    ]

    def replaced(kind: Column) -> Column:
        def by_format(choice: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *[when(kind == n, choice(form)) for n, form in enumerate(formats)]
            )

        digits = by_format(lambda form: form.read(value))
        permuted = permute(digits, key, by_format(lambda form: lit(form.name)), inverse)
        return let(permuted, lambda new: by_format(lambda form: form.write(value, new)))

    return let(coalesce(*fitting), replaced)


def _replace_pii(
    documents: DataFrame, key: bytes, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    text = col("text")
    pattern = (
        VALUE_START_PATTERN
        + "(?:"
        + "|".join(form.pattern for form in formats)
        + ")"
        + VALUE_END_PATTERN
    )

    def outcome(new_text: Column, count: Column) -> Column:
        return struct(new_text.alias("text"), count.cast("long").alias("n_pseudonyms"))

    def rewritten(values: Column) -> Column:
        def spliced(pseudonyms: Column) -> Column:
            chosen = zip_with(pseudonyms, values, lambda new, old: coalesce(new, old))
            new_text = interleave(split(text, pattern), chosen)
            return outcome(new_text, size(array_compact(pseudonyms)))

        return let(
            transform(values, lambda v: _pseudonymize_value(v, key, formats, inverse)),
            spliced,
        )

    found = regexp_extract_all(text, lit(pattern), 0)
    result = when(text.rlike(PREFILTER_PATTERN), let(found, rewritten)).otherwise(
        outcome(text, lit(0))
    )
    rewritten_rows = documents.withColumn("text", explode(array(result)))
    return rewritten_rows.withColumns(
        {"n_pseudonyms": text["n_pseudonyms"], "text": text["text"]}
    )


def pseudonymize(
    documents: DataFrame, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """The documents with pseudonyms in `text`, and their number in `n_pseudonyms`.

    A value that fails its check, such as the 30th of February, is left alone. Texts keep their
    length, however long; null and empty ones stay so. Each row is treated by itself, so repeated
    rows stay equal and no rows give no rows. Other columns pass through, nulls included, but an
    existing `n_pseudonyms` is replaced.
    """
    return _replace_pii(documents, key, formats, inverse=False)


def depseudonymize(
    documents: DataFrame, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Undo `pseudonymize`, given the same key and formats."""
    return _replace_pii(documents, key, formats, inverse=True)
