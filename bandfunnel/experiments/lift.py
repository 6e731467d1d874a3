"""Campaign lift: the difference in conversion rate between the targeted and control groups."""

import sys
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from bandfunnel.domain import STAGES, Band, TimeWindow
from bandfunnel.functions.columns import explode_rows
from bandfunnel.functions.measures import snap_to_zero
from bandfunnel.operators.consumers import get_max_kpis
from bandfunnel.operators.filters import (
    filter_kpi_band,
    filter_not_null,
    filter_time_window,
)
from bandfunnel.operators.funnel import sum_by_key
from bandfunnel.operators.groups import get_campaign_participation
from bandfunnel.operators.running import (
    RunningAggregate,
    top_n_per_group,
    add_range_slices,
    add_running_aggregates,
)
from bandfunnel.sources.scratch import checkpoint_to_shared_storage


def lift() -> Column:
    """Return the targeted conversion rate minus the control rate, or null if either group is empty."""
    return try_divide("converted", "targeted") - try_divide("cg_converted", "cg")


def campaign_lift(events: DataFrame, window: TimeWindow) -> DataFrame:
    """Compute each campaign's conversion rates, lift, incremental conversions and two-proportion z-score."""
    targeted, converted, cg, cg_converted = map(col, STAGES)
    pooled_rate = (converted + cg_converted) / (targeted + cg)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), targeted) + try_divide(lit(1), cg))
    )
    return sum_by_key(
        get_campaign_participation(filter_time_window(events, window)),
        ["campaign_name"],
    ).withColumns(
        {
            "conversion_rate": try_divide(converted, targeted),
            "cg_rate": try_divide(cg_converted, cg),
            "lift": lift(),
            "extra_conversions": lift() * targeted,
            "z_score": try_divide(lift(), sqrt(variance)),
        }
    )


def matched_control_lift(
    events: DataFrame, consumers: DataFrame, kpi: str = "kpi1"
) -> DataFrame:
    """Compute each campaign's lift by matching targeted consumers to their nearest-neighbor controls on a KPI.

    This corrects for KPI imbalance between the groups. Consumers who were also targeted are excluded from
    the controls. Matching is done with replacement, and ties between equidistant values go to the lower
    value.
    """
    is_control = col("cg") * (1 - col("targeted"))
    members = (
        get_campaign_participation(events)
        .join(filter_not_null(get_max_kpis(consumers, [kpi]), kpi), "consumer_id")
        .withColumns(
            {
                "cg": is_control,
                "cg_converted": is_control * col("cg_converted"),
                "value": col(kpi),
            }
        )
    )
    counts_by_value = add_range_slices(
        sum_by_key(members, ["campaign_name", "value"]), ["campaign_name", "value"]
    )
    campaign_totals = (
        _with_baselines(counts_by_value)
        .groupBy("campaign_name")
        .agg(
            F.sum("targeted").alias("targeted"),
            F.sum("converted").alias("converted"),
            F.sum(col("baseline") * col("targeted")).alias("expected_conversions"),
        )
    )
    matched_lift = (col("converted") - col("expected_conversions")) / col("targeted")
    return filter_not_null(campaign_totals, "expected_conversions").withColumn(
        "matched_lift", snap_to_zero(matched_lift)
    )


def _with_baselines(counts_by_value: DataFrame) -> DataFrame:
    """Return targeted counts per campaign and KPI value, with the nearest controls' conversion rate as ``baseline``.

    The match is normally the adjacent control value below or above, but floating-point rounding can make several
    lower values equidistant. The lowest of these is looked up only when the two closest lower values tie.
    """
    key_cols = ["campaign_name"]
    value = col("value")
    is_targeted = col("targeted") > 0
    prev_control_agg = {
        "lower": RunningAggregate(F.max, when(col("cg") > 0, value), exclusive=True)
    }
    with_prev_control = checkpoint_to_shared_storage(
        add_running_aggregates(
            counts_by_value, key_cols, ["value"], "slice_no", prev_control_agg
        )
    )

    control = when(
        col("cg") > 0,
        struct(value, try_divide("cg_converted", "cg").alias("rate"), "lower"),
    )
    at_or_above_agg = {"above": RunningAggregate(F.min, control, backward=True)}
    neighbor_aggs = {"below": RunningAggregate(F.max, control), **at_or_above_agg}
    matched = checkpoint_to_shared_storage(
        add_running_aggregates(
            with_prev_control,
            key_cols,
            ["value"],
            "slice_no",
            neighbor_aggs,
            keep=is_targeted,
        )
    )

    below = col("below")
    above = col("above")
    output_cols = [*key_cols, "targeted", "converted"]
    is_above_closer = coalesce(
        below.isNull() | (above.value - value < value - below.value), lit(False)
    )
    is_tied = coalesce(
        ~is_above_closer & (value - below.lower == value - below.value), lit(False)
    )
    unambiguous = matched.where(~is_tied).select(
        *output_cols,
        when(is_above_closer, above).otherwise(below).rate.alias("baseline")
    )
    tied = matched.where(is_tied)
    if tied.isEmpty():
        return unambiguous

    probes = tied.select(
        *output_cols, _bisect_tie_lower_bound(value, below.value).alias("value")
    )
    controls = with_prev_control.where(col("cg") > 0).drop("targeted", "slice_no")
    combined = add_range_slices(
        probes.unionByName(controls, allowMissingColumns=True), [*key_cols, "value"]
    )
    resolved = add_running_aggregates(
        combined, key_cols, ["value"], "slice_no", at_or_above_agg, keep=is_targeted
    )
    return unambiguous.unionByName(
        resolved.select(*output_cols, above.rate.alias("baseline"))
    )


def _bisect_tie_lower_bound(value: Column, lower: Column) -> Column:
    """Use bisection to find the smallest float ``x`` where ``value - x == value - lower`` after rounding.

    The boundary is within one ULP of the difference, and resolving it takes at most 53 more bits of precision.
    """
    distance = value - lower

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = bounds[0] / 2 + bounds[1] / 2
        return when(value - midpoint == distance, array(bounds[0], midpoint)).otherwise(
            array(midpoint, bounds[1])
        )

    search_min = greatest(
        lower - greatest(distance, F.abs(lower)) * 2.0**-50, lit(-sys.float_info.max)
    )
    boundary = aggregate(
        array_repeat(lit(0), 64), array(search_min, lower), bisect_step
    )[1]
    return when(value - search_min == distance, search_min).otherwise(boundary)


def best_band_per_campaign(
    events: DataFrame,
    consumers: DataFrame,
    bounds: Sequence[float] = range(0, 101, 10),
    min_group_size: int = 10,
    kpi: str = "kpi1",
) -> DataFrame:
    """Return each campaign's band with the most incremental conversions, among all pairs of ``bounds``.

    A band needs at least ``min_group_size`` consumers in each group. Ties go to the narrower band, then the lower.
    Consumers are pre-aggregated into buckets by their nearest bounds, and the buckets are rolled up into bands.
    """
    bounds = sorted(map(float, bounds))
    value = col(kpi)
    bucketed = filter_kpi_band(
        get_max_kpis(consumers, [kpi]), Band(bounds[0], bounds[-1]), kpi
    ).select(
        "consumer_id",
        greatest(*[when(value >= bound, bound) for bound in bounds]).alias(
            "bound_below"
        ),
        least(*[when(value <= bound, bound) for bound in bounds]).alias("bound_above"),
    )
    members = get_campaign_participation(events).join(bucketed, "consumer_id")
    band_buckets = (
        sum_by_key(members, ["campaign_name", "bound_below", "bound_above"])
        .select(
            "*",
            explode_rows(
                {"band_min": low, "band_max": high}
                for low, high in combinations(bounds, 2)
            ),
        )
        .where(
            (col("band_min") <= col("bound_below"))
            & (col("bound_above") <= col("band_max"))
        )
    )

    # Cast to decimal so the products stay exact where a bigint would overflow.
    targeted, converted, cg, cg_converted = (
        col(stage).cast("decimal(18,0)") for stage in STAGES
    )
    candidate_bands = (
        sum_by_key(band_buckets, ["campaign_name", "band_min", "band_max"])
        .where(least("targeted", "cg") >= max(min_group_size, 1))
        .withColumn(
            "extra_conversions",
            (converted * cg - targeted * cg_converted).cast("double") / col("cg"),
        )
    )
    order_by = [
        desc("extra_conversions"),
        col("band_max") - col("band_min"),
        "band_min",
    ]
    return top_n_per_group(candidate_bands, ["campaign_name"], order_by, 1).drop(
        "place"
    )
