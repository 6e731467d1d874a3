"""Strict parsers that convert text fields to typed values and return null for invalid input.

Spark's casts alone are too lenient for export data: they accept ``12.5d`` as a number and a bare year as
a timestamp. Each parser therefore validates the format with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from bandfunnel.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = (
    r"(?i)^ *+(?:[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)|nan) *+\z"
)
_CODE_PATTERN = r"^ *+[+-]?\d++ *+\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number (with optional exponent), infinity or NaN as a double."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def parse_code(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer code. ``05`` parses as 5; ``5.0`` returns null."""
    return _cast_if_matches(text, _CODE_PATTERN, "int")


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse ``year-month-day hour:minute:second`` as ``TIMESTAMP_NTZ``. Invalid dates are null, not rolled over."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def cast_value(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a text field as ``data_type``. Dates require a full timestamp, which is truncated to the day."""
    match data_type:
        case StringType():
            return as_column(text)
        case DoubleType():
            return parse_number(text)
        case FloatType():
            return parse_number(text).cast("float")
        case IntegerType():
            return parse_code(text)
        case LongType():
            return _cast_if_matches(text, _CODE_PATTERN, "bigint")
        case TimestampNTZType():
            return parse_event_time(text)
        case DateType():
            return parse_event_time(text).cast("date")
    raise ValueError(f"exports hold no fields of type {data_type.simpleString()}")
