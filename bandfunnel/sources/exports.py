"""Layouts and readers for parsing headerless comma-separated exports into typed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    nullif,
    raise_error,
    rtrim,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from bandfunnel.functions.parsing import cast_value, parse_number
from bandfunnel.functions.text import (
    field_at,
    first_token,
    split_fields,
    split_quoted_fields,
    strip_quotes,
    unquote,
)


class Dialect(StrEnum):
    """Rules for splitting a line into fields."""

    PLAIN = "plain"
    """Strip all double quotes, then split on every comma."""
    CSV = "csv"
    """A quoted field may contain commas and escaped (doubled) quotes."""


class OnError(StrEnum):
    """Error handling mode for malformed lines."""

    FAIL = "fail"
    DROP = "drop"


class Field(NamedTuple):
    """A column read from a zero-based field position in the line."""

    name: str
    position: int
    data_type: DataType


@dataclass(frozen=True)
class Layout:
    """The fields to read from an export. Other fields are ignored and not validated.

    Attributes:
        fields: The columns, in output order. Several may share a position.
        min_fields: The minimum number of fields per line, even if fewer are read.
        has_remarks: Whether the record ends at the first space and is followed by a free-text remark.
    """

    fields: tuple[Field, ...]
    min_fields: int = 0
    has_remarks: bool = False

    def __post_init__(self) -> None:
        if not self.fields or any(field.position < 0 for field in self.fields):
            raise ValueError(
                "a layout needs at least one field, and positions count from 0"
            )

    @classmethod
    def of(cls, schema: StructType) -> Layout:
        """Build a layout that maps the leading fields to the columns of ``schema``."""
        return cls(
            tuple(
                Field(column.name, position, column.dataType)
                for position, column in enumerate(schema)
            )
        )

    @property
    def names(self) -> list[str]:
        """The output column names."""
        return [field.name for field in self.fields]

    @property
    def width(self) -> int:
        """The required field count. Lines with fewer fields are flagged as ``short``."""
        return max(self.min_fields, *(field.position + 1 for field in self.fields))

    def only(self, *names: str) -> Layout:
        """Return a copy that reads and validates only the named fields but requires the same field count."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name in names),
            min_fields=self.width,
        )

    def as_text(self) -> Layout:
        """Return a copy that reads every field as a string."""
        return replace(
            self,
            fields=tuple(
                field._replace(data_type=StringType()) for field in self.fields
            ),
        )

    def record(self) -> Column:
        """Return the part of ``line_text`` that contains the fields, excluding any remark."""
        return first_token("line_text") if self.has_remarks else col("line_text")


def build_kpi_layout(
    positions: Sequence[int] = (1, 2), has_remarks: bool = False
) -> Layout:
    """Build a layout for the consumer id and the KPIs at ``positions``, named ``kpi1``, ``kpi2``, ... in list order."""
    kpi_fields = [
        Field(f"kpi{index}", position, DoubleType())
        for index, position in enumerate(positions, start=1)
    ]
    return Layout(
        (Field("consumer_id", 0, StringType()), *kpi_fields), has_remarks=has_remarks
    )


KPI_EXPORT = build_kpi_layout()
WIDE_KPI_EXPORT = build_kpi_layout(has_remarks=True)
EVENT_EXPORT = Layout(
    (
        Field("consumer_id", 0, StringType()),
        Field("campaign_name", 1, StringType()),
        Field("event_ts", 2, TimestampNTZType()),
        Field("event_type_id", 3, IntegerType()),
    )
)

# Maps each line table to the layout of its source export.
LAYOUTS = {
    "kpi_lines": KPI_EXPORT,
    "wide_kpi_lines": WIDE_KPI_EXPORT,
    "event_lines": EVENT_EXPORT,
}

_ERROR_REASON_BY_TYPE = {
    DoubleType(): "bad_number",
    FloatType(): "bad_number",
    IntegerType(): "bad_code",
    LongType(): "bad_code",
    TimestampNTZType(): "bad_time",
    DateType(): "bad_time",
}


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob into a ``line_text`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def validate_lines(
    lines_df: DataFrame, layout: Layout, dialect: Dialect = Dialect.PLAIN
) -> DataFrame:
    """Add the layout's typed columns and ``reason``: the line's first validation error, or null if it is valid.

    Checks run in order: ``bad_quoting``, ``short``, then ``bad_number``, ``bad_time`` or ``bad_code`` per field.
    """
    is_csv = Dialect(dialect) is Dialect.CSV
    record = layout.record()
    fields = (
        split_quoted_fields(record)
        if is_csv
        else split_fields(strip_quotes(record), layout.width)
    )

    typed_columns = {}
    reason = when(col("_fields").isNull(), "bad_quoting").when(
        size("_fields") < layout.width, "short"
    )
    for name, position, data_type in layout.fields:
        raw_value = field_at("_fields", position)
        typed_columns[name] = cast_value(
            unquote(raw_value) if is_csv else raw_value, data_type
        )
        if data_type in _ERROR_REASON_BY_TYPE:
            reason = reason.when(col(name).isNull(), _ERROR_REASON_BY_TYPE[data_type])
    return (
        lines_df.withColumn("_fields", fields)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def _filter_valid_rows(
    validated_df: DataFrame, column_names: Sequence[str], on_error: OnError
) -> DataFrame:
    """Select the given columns from rows with a null ``reason``. Other rows raise or are dropped, per ``on_error``.

    Filtering uses a generator (``inline``) because Catalyst would push a plain filter, and every later one, below
    the parsing and re-split the line for each predicate. It could also prune an unused column's validation.
    """
    row_array = when(col("reason").isNull(), array(struct(*column_names)))
    if OnError(on_error) is OnError.FAIL:
        row_array = row_array.otherwise(
            raise_error(format_string("malformed line (%s): %s", "reason", "line_text"))
        )
    return validated_df.select(inline(row_array))


def parse_lines(
    lines_df: DataFrame,
    layout: Layout,
    dialect: Dialect = Dialect.PLAIN,
    on_error: OnError = OnError.FAIL,
) -> DataFrame:
    """Parse each line into a typed row. The result has no nulls, and empty strings are preserved."""
    return _filter_valid_rows(
        validate_lines(lines_df, layout, dialect), layout.names, on_error
    )


def apply_schema(
    lines_df: DataFrame,
    schema: StructType,
    dialect: Dialect = Dialect.PLAIN,
    on_error: OnError = OnError.FAIL,
) -> DataFrame:
    """Parse the leading fields of each line using the column names and types of ``schema``."""
    return parse_lines(lines_df, Layout.of(schema), dialect, on_error)


def read_consumers(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect.CSV,
    on_error: OnError = OnError.FAIL,
) -> DataFrame:
    """Read the KPI export as ``consumer_id``, ``kpi1`` and ``kpi2``."""
    return parse_lines(scan_text(spark, path), KPI_EXPORT, dialect, on_error)


def read_campaign_events(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect.CSV,
    on_error: OnError = OnError.FAIL,
) -> DataFrame:
    """Read the event export as ``consumer_id``, ``campaign_name``, ``event_ts`` and ``event_type_id``."""
    return parse_lines(scan_text(spark, path), EVENT_EXPORT, dialect, on_error)


def read_selected_kpis(
    spark: SparkSession,
    path: str,
    positions: Sequence[int],
    on_error: OnError = OnError.FAIL,
    has_remarks: bool = True,
) -> DataFrame:
    """Read the id and the given positions of the wide KPI export, named ``kpi1``, ``kpi2``, ... in list order."""
    return parse_lines(
        scan_text(spark, path),
        build_kpi_layout(positions, has_remarks),
        on_error=on_error,
    )


def select_positions(
    lines_df: DataFrame, positions: Sequence[int], on_error: OnError = OnError.FAIL
) -> DataFrame:
    """Parse the given positions of the wide KPI export into numeric ``field_<position>`` columns, in source order.

    Missing fields and trailing empty fields become null. A line is malformed only if a selected field is
    present but not numeric.
    """
    if not positions or min(positions) < 0:
        raise ValueError("list at least one position, counting from 0")
    record = rtrim(strip_quotes(WIDE_KPI_EXPORT.record()), lit(","))
    raw_columns = {
        f"field_{position}": field_at("_fields", position)
        for position in sorted(set(positions))
    }
    error_reasons = [
        when(raw_value.isNotNull() & col(name).isNull(), "bad_number")
        for name, raw_value in raw_columns.items()
    ]
    validated_df = (
        lines_df.select(
            "line_text", split_fields(nullif(record, lit(""))).alias("_fields")
        )
        .withColumns(
            {name: parse_number(raw_value) for name, raw_value in raw_columns.items()}
        )
        .withColumn("reason", coalesce(*error_reasons))
    )
    return _filter_valid_rows(validated_df, list(raw_columns), on_error)
