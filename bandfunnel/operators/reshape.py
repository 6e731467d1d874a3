"""Reshaping operators that rename, cast, split and unpivot columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from pyspark.sql.types import DataType

from bandfunnel.domain import KPI_NAMES
from bandfunnel.functions.bands import is_finite
from bandfunnel.functions.text import field_at, split_fields, strip_quotes


def rename_retype(
    df: DataFrame, mapping: Mapping[str, tuple[str, DataType | str]]
) -> DataFrame:
    """Select the columns in ``mapping``, renaming and casting each to its target name and type."""
    return df.select(
        *[
            col(old).cast(data_type).alias(new)
            for old, (new, data_type) in mapping.items()
        ]
    )


def key_by_consumer(lines: DataFrame) -> DataFrame:
    """Split each line of any export into ``consumer_id`` and a ``payload`` array of the remaining fields."""
    fields = lines.select(split_fields(strip_quotes("line_text")).alias("fields"))
    return fields.select(
        field_at("fields", 0).alias("consumer_id"),
        F.slice("fields", 2, size("fields")).alias("payload"),
    )


def kpi_values(
    consumers: DataFrame, kpis: Sequence[str] = KPI_NAMES, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the KPI columns into ``kpi_name`` and ``kpi_value``, retaining the columns in ``keep``."""
    return consumers.unpivot(list(keep), list(kpis), "kpi_name", "kpi_value")


def finite_kpi_values(
    consumers: DataFrame, kpis: Sequence[str] = KPI_NAMES
) -> DataFrame:
    """Unpivot with :func:`kpi_values` and keep only finite values."""
    return kpi_values(consumers, kpis).where(is_finite("kpi_value"))
