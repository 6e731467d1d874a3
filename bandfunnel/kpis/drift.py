"""Measure KPI distribution drift since the snapshot used to choose the bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, try_divide, when

from bandfunnel.domain import KPI_NAMES
from bandfunnel.functions.bands import is_finite
from bandfunnel.functions.columns import explode_rows
from bandfunnel.operators.consumers import get_max_kpis, get_latest_updates
from bandfunnel.operators.running import (
    RunningAggregate,
    add_range_slices,
    add_running_aggregates,
)


def kpi_drift(
    consumers: DataFrame, updates: DataFrame, kpis: Sequence[str] = KPI_NAMES
) -> DataFrame:
    """Compare each KPI's finite values (one per consumer) before and after applying the latest updates.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance: the maximum absolute difference between the two
    empirical CDFs. It is null unless both sides have values. KPIs with no values on either side are omitted.
    """
    latest_updates = get_latest_updates(updates, ["is_closed", *kpis])
    joined = (
        get_max_kpis(consumers, kpis)
        .alias("old")
        .join(latest_updates.alias("new"), "consumer_id", "full")
    )
    is_closed, row_specs = col("is_closed"), []
    for kpi in kpis:
        old = col(f"old.{kpi}")
        new = col(f"new.{kpi}")
        current = when(is_closed.isNull(), old).when(~is_closed, new)
        row_specs.append({"kpi_name": kpi, "kpi_value": old, "is_after": False})
        row_specs.append({"kpi_name": kpi, "kpi_value": current, "is_after": True})

    counts = add_range_slices(
        joined.select(explode_rows(row_specs))
        .where(is_finite("kpi_value"))
        .groupBy("kpi_name", "kpi_value")
        .agg(
            count_if(~col("is_after")).alias("before"),
            count_if("is_after").alias("after"),
        ),
        ["kpi_name", "kpi_value"],
    )
    # One row per KPI, so it is always small enough to broadcast.
    totals = counts.groupBy("kpi_name").agg(
        F.sum("before").alias("count_before"), F.sum("after").alias("count_after")
    )
    running_sums = {side: RunningAggregate(F.sum, side) for side in ("before", "after")}
    cdf_diff = F.abs(
        try_divide("before", "count_before") - try_divide("after", "count_after")
    )
    return (
        add_running_aggregates(
            counts, ["kpi_name"], ["kpi_value"], "slice_no", running_sums
        )
        .join(broadcast(totals), "kpi_name")
        .groupBy(*totals.columns)
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
