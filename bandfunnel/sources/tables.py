"""Schemas and readers for the reports' Parquet source tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from bandfunnel.domain import KPI_NAMES

_KPI_SCHEMA = ", ".join(f"{kpi} double" for kpi in KPI_NAMES)
_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "consumers": f"consumer_id string, {_KPI_SCHEMA}",
    "campaign_events": (
        "consumer_id string, campaign_name string, event_ts timestamp_ntz, event_type_id int, "
        "received_ts timestamp_ntz"
    ),
    "kpi_updates": f"update_id bigint, consumer_id string, effective_ts timestamp_ntz, is_closed boolean, {_KPI_SCHEMA}",
    "kpi_slabs": "segment_id bigint, kpi_name string, band_min double, band_max double",
    "report_requests": (
        "request_id bigint, funnel_kind string, band_min double, band_max double, "
        "start_ts timestamp_ntz, end_ts timestamp_ntz"
    ),
    "kpi_lines": _LINES_SCHEMA,
    "wide_kpi_lines": _LINES_SCHEMA,
    "event_lines": _LINES_SCHEMA,
}


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class TableCatalog:
    """Catalog of the tables in :data:`SCHEMAS`, each stored as a file or folder at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table with an explicit schema, so planning does not read file footers."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def consumers(self) -> DataFrame:
        """Consumer KPIs. May contain duplicate consumer IDs."""
        return self.read("consumers")

    @property
    def events(self) -> DataFrame:
        """Campaign events. May contain late-arriving and duplicate events."""
        return self.read("campaign_events")

    @property
    def updates(self) -> DataFrame:
        """Consumer KPI updates and account closures."""
        return self.read("kpi_updates")

    @property
    def slabs(self) -> DataFrame:
        """The KPI bands to report on."""
        return self.read("kpi_slabs")

    @property
    def requests(self) -> DataFrame:
        """Funnel report requests."""
        return self.read("report_requests")
