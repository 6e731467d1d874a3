"""Regression imputation of one KPI from the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from bandfunnel.domain import KPI_NAMES
from bandfunnel.models.features import (
    build_kpi_features,
    scale_kpis,
    signed_exp,
    signed_log,
)
from bandfunnel.models.linear import fit_least_squares
from bandfunnel.operators.consumers import get_max_kpis
from bandfunnel.operators.filters import filter_not_null


def fill_missing_kpi(consumers: DataFrame, kpi: str = "kpi1") -> DataFrame:
    """Return each consumer's observed value of a KPI, or null, and an estimate based only on their other KPIs.

    The regression uses signed logarithms to limit the influence of outliers, and includes missing-value
    indicators. Estimates are clipped to the observed range, and are null if no consumer has the KPI.
    """
    predictors = [name for name in KPI_NAMES if name != kpi]
    missing_indicators = {
        f"lacks_{name}": col(name).isNull().cast("double") for name in predictors
    }
    profiles = scale_kpis(
        get_max_kpis(consumers).withColumns(missing_indicators), predictors
    )
    observed = filter_not_null(profiles, kpi)
    min_value, max_value = observed.agg(F.min(kpi), F.max(kpi)).first()
    if min_value == max_value:
        estimate = lit(min_value).cast("double")
    else:
        features = [*build_kpi_features(predictors), *map(col, missing_indicators)]
        raw_estimate = signed_exp(
            fit_least_squares(observed, features, signed_log(kpi)).term(features)
        )
        estimate = least(greatest(raw_estimate, lit(min_value)), lit(max_value))
    return profiles.select("consumer_id", kpi, estimate.alias(f"{kpi}_estimate"))
