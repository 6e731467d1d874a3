"""Run user-supplied SQL over text exports and staged tables, and write the result as a report."""

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bandfunnel.sources.exports import OnError, apply_schema, scan_text
from bandfunnel.sources.files import Location
from bandfunnel.sources.scratch import checkpoint_to_shared_storage
from bandfunnel.sources.sinks import write_report_parts
from bandfunnel.sources.tables import scan_parquet
from bandfunnel.sources.views import register_views, run_sql


class InputTable(NamedTuple):
    """An input table for a SQL statement.

    Attributes:
        schema: DDL schema for the leading fields of a text export, e.g. ``id string, kpi double``. If omitted,
            the path is read as a Parquet table with its stored schema.
    """

    path: str
    schema: str | None = None

    def read(self, spark: SparkSession, on_error: OnError) -> DataFrame:
        """Read the table as a typed DataFrame."""
        if self.schema is None:
            return scan_parquet(spark, self.path)
        return apply_schema(
            scan_text(spark, self.path),
            StructType.fromDDL(self.schema),
            on_error=on_error,
        )


def query_inputs(
    spark: SparkSession,
    statement: str,
    inputs: Mapping[str, InputTable],
    parameters: Mapping[str, Any] | None = None,
    on_error: OnError = OnError.FAIL,
) -> DataFrame:
    """Register each input as a named view and run the statement, binding ``parameters`` to its ``:name`` markers."""
    register_views(
        **{name: source.read(spark, on_error) for name, source in inputs.items()}
    )
    return run_sql(spark, statement, **(parameters or {}))


def write_sql_report(
    spark: SparkSession,
    statement: str,
    inputs: Mapping[str, InputTable],
    output_path: str,
    parameters: Mapping[str, Any] | None = None,
    on_error: OnError = OnError.FAIL,
    single_file: bool = True,
) -> StructType:
    """Write the result of :func:`query_inputs` as text to a new directory, and return its schema."""
    Location(spark, output_path).require_absent()
    result = query_inputs(spark, statement, inputs, parameters, on_error)
    if single_file:
        # Shuffling to one partition would undo an ORDER BY. Coalescing a checkpoint reads its partitions in order.
        result = checkpoint_to_shared_storage(result).coalesce(1)
    write_report_parts(result, output_path)
    return result.schema
