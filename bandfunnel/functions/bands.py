"""Expressions for bucketing KPI values into bands. Null and NaN never match a band."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, when

from bandfunnel.domain import Band
from bandfunnel.functions.columns import ColumnOrName, as_column


def is_finite(kpi: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(kpi) <= sys.float_info.max


def finite_or_null(kpi: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(kpi), as_column(kpi))


def in_band(kpi: ColumnOrName, band: Band) -> Column:
    """Return whether the value is in the band, as a simple range filter that supports predicate pushdown."""
    if band.is_empty:
        return lit(False)
    return as_column(kpi).between(float(band.low), float(band.high))


def segment_flag(kpi: ColumnOrName, band: Band) -> Column:
    """Return 1 if the value is in the band, otherwise 0."""
    return when(in_band(kpi, band), 1).otherwise(0)


def band_label(band: Band) -> Column:
    """Return the band's label as a literal column."""
    return lit(band.label)


def slab_label(kpi: ColumnOrName, band: Band) -> Column:
    """Return the band's label if the value is in the band, otherwise null."""
    return when(in_band(kpi, band), band_label(band))


def band_position(kpi: ColumnOrName, band: Band) -> Column:
    """Classify the value as ``below``, ``inside`` or ``above`` the band, or ``unknown`` if null or non-finite."""
    value = finite_or_null(kpi)
    return (
        when(value < band.low, "below")
        .when(value <= band.high, "inside")
        .when(value.isNotNull(), "above")
        .otherwise("unknown")
    )


def slab_number(kpi: ColumnOrName, width: float) -> Column:
    """Return the index of the value's slab (equal-width bucket). Slab 0 starts at zero."""
    kpi = as_column(kpi)
    estimate = floor(kpi / width)
    # Floating-point division can round a value just below a boundary up into the next slab.
    return when(estimate * width > kpi, estimate - 1).otherwise(estimate).cast("int")
