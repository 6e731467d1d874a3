"""Feature engineering for KPIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expm1, lit, log1p, signum, struct

from bandfunnel.domain import KPI_NAMES
from bandfunnel.functions.columns import ColumnOrName
from bandfunnel.functions.measures import population_stddev
from bandfunnel.operators.consumers import get_max_kpis
from bandfunnel.operators.filters import filter_not_null
from bandfunnel.sources.scratch import checkpoint_to_shared_storage


def signed_log(value: ColumnOrName) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses the KPIs' long tails and is defined for negative values."""
    return signum(value) * log1p(F.abs(value))


def signed_exp(value: ColumnOrName) -> Column:
    """Invert :func:`signed_log`."""
    return signum(value) * expm1(F.abs(value))


def get_complete_profiles(consumers: DataFrame) -> DataFrame:
    """Return the maximum finite value of each KPI per consumer, dropping consumers who are missing any."""
    return filter_not_null(get_max_kpis(consumers), *KPI_NAMES)


def scale_kpis(profiles: DataFrame, kpis: Sequence[str] = KPI_NAMES) -> DataFrame:
    """Replace each KPI with its signed logarithm, standardized to mean 0 and population standard deviation 1.

    Constant KPIs and missing values become 0. The rows are checkpointed, as every model reads them repeatedly.
    """
    log_profiles = checkpoint_to_shared_storage(
        profiles.withColumns({kpi: signed_log(kpi) for kpi in kpis})
    )
    moments = log_profiles.agg(
        *[struct(avg(kpi), population_stddev(kpi)) for kpi in kpis]
    ).first()
    return log_profiles.withColumns(
        {
            kpi: coalesce((col(kpi) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
            for kpi, (mean, stddev) in zip(kpis, moments, strict=True)
        }
    )


def build_kpi_features(kpis: Sequence[str] = KPI_NAMES) -> list[Column]:
    """Build piecewise linear features that give each scaled KPI separate slopes below and above its mean."""
    return [feature for kpi in kpis for feature in (col(kpi), F.abs(kpi))]
