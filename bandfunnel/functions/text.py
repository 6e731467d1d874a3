"""Expressions for splitting export lines into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from bandfunnel.functions.columns import ColumnOrName, as_column

# Matches a CSV field: quoted (inner quotes escaped by doubling), unquoted or empty. Possessive quantifiers
# keep matching to linear time and constant stack space for fields of any length.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_CSV_LINE = rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"

# Fast path: nearly all lines have no commas or quotes inside values, so a plain split is enough.
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_SIMPLE_LINE = rf"^{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z"


def strip_quotes(line: ColumnOrName) -> Column:
    """Remove all double quotes from the line."""
    return replace(as_column(line), lit('"'), lit(""))


def first_token(line: ColumnOrName) -> Column:
    """Return the text before the first space."""
    return substring_index(line, " ", 1)


def split_fields(line: ColumnOrName, max_splits: int | None = None) -> Column:
    """Split the line on commas, preserving empty fields.

    If ``max_splits`` is set, splitting stops after that many fields and the remainder becomes one final element.
    """
    return split(line, ",", -1 if max_splits is None else max_splits + 1)


def count_fields(line: ColumnOrName) -> Column:
    """Count the fields in a line as the number of commas plus one."""
    line = as_column(line)
    return octet_length(line) - octet_length(replace(line, lit(","), lit(""))) + 1


def field_at(fields: ColumnOrName, index: int) -> Column:
    """Return the field at a zero-based index, or null if the index is out of bounds."""
    return get(fields, index)


def split_quoted_fields(line: ColumnOrName) -> Column:
    """Split a line using CSV quoting rules. Apply :func:`unquote` to each field to get its value.

    Returns null if a quoted field is unclosed or has text after its closing quote. Spark's CSV reader
    silently repairs such malformed lines, which would let truncated values through.
    """
    line = as_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return when(line.rlike(_SIMPLE_LINE), split_fields(strip_quotes(line))).when(
        line.rlike(_CSV_LINE), fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_quoted_fields`."""
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
