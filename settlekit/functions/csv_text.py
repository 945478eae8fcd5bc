"""Strict CSV line parsing.

Spark's CSV reader maps columns by position and tolerates malformed quoting. Neither suits
settlement files: each has its own column order, and malformed lines must be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking, so matching stays linear in the line length.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z'
BYTE_ORDER_MARK = "\ufeff"


def strip_line_ending(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    return regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(LINE_PATTERN), fields
    )


def unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
