"""Control group assignment, covariate balance checks and contamination checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bandfunnel.domain import CG, KPI_NAMES, TARGETED, Band, TimeWindow
from bandfunnel.functions.bands import slab_number
from bandfunnel.functions.columns import explode_rows
from bandfunnel.functions.measures import (
    has_code,
    population_stddev,
    snap_to_zero,
    event_time_if_code,
)
from bandfunnel.operators.consumers import get_audience_members, get_max_kpis
from bandfunnel.operators.filters import filter_time_window, filter_complete_events
from bandfunnel.operators.groups import get_campaign_participation
from bandfunnel.operators.running import (
    RunningAggregate,
    add_weighted_ranks,
    add_running_aggregates,
)
from bandfunnel.operators.skew import slice_hot_keys_by_time
from bandfunnel.settings import SHUFFLE_PARTITIONS


def assign_control_group(
    consumers: DataFrame,
    band: Band,
    seed: int,
    holdout_one_in: int = 10,
    slab_width: float = 10.0,
) -> DataFrame:
    """Assign each consumer in the band the targeted or control event code, stratified by slab.

    Exactly ``1 / holdout_one_in`` of each slab, rounded down, is held out: the consumers with the lowest hash
    of seed and ID. The split is deterministic for a seed, regardless of row order, duplicates or partitioning.
    """
    members = get_audience_members(consumers, band).select(
        "consumer_id",
        slab_number("kpi1", slab_width).alias("slab_no"),
        xxhash64(lit(seed), "consumer_id").alias("draw"),
    )
    # Use the hash's high bits to split each slab into slices of equal expected size, a few per shuffle partition.
    slice_id = shiftright(
        "draw", 63 - SHUFFLE_PARTITIONS.of(consumers.sparkSession).bit_length()
    )
    ranked = add_weighted_ranks(
        members, ["slab_no"], ["draw", "consumer_id"], slice_id, weight=lit(1)
    )
    is_held_out = (col("weight_before") + 1) * holdout_one_in <= col("group_weight")
    return ranked.select(
        "consumer_id",
        "slab_no",
        when(is_held_out, CG).otherwise(TARGETED).alias("event_type_id"),
    )


def control_group_balance(
    events: DataFrame, consumers: DataFrame, kpis: Sequence[str] = KPI_NAMES
) -> DataFrame:
    """Compare each campaign's targeted and control groups on every KPI.

    ``std_difference`` is the standardized mean difference, using the pooled standard deviation. A magnitude
    above about 0.1 indicates enough imbalance to bias the lift.
    """

    def group_stats(kpi: str, group_col: str) -> Column:
        value = when(col(group_col) == 1, col(kpi))
        return struct(
            count(value).alias("n"),
            avg(value).alias("mean"),
            population_stddev(value).alias("spread"),
        )

    members = get_campaign_participation(events.where(has_code(TARGETED, CG))).join(
        get_max_kpis(consumers, kpis), "consumer_id"
    )
    kpi_rows = [
        {
            "kpi_name": kpi,
            "test": group_stats(kpi, "targeted"),
            "control": group_stats(kpi, "cg"),
        }
        for kpi in kpis
    ]
    test, control = col("test"), col("control")
    pooled_stddev = sqrt((test.spread**2 + control.spread**2) / 2)
    return (
        members.groupBy("campaign_name")
        .agg(explode_rows(kpi_rows))
        .where((test.n > 0) & (control.n > 0))
        .select(
            "campaign_name",
            "kpi_name",
            test.n.alias("targeted_count"),
            control.n.alias("cg_count"),
            test.mean.alias("targeted_avg"),
            control.mean.alias("cg_avg"),
            snap_to_zero(try_divide(test.mean - control.mean, pooled_stddev)).alias(
                "std_difference"
            ),
        )
    )


def control_group_contamination(events: DataFrame, window: TimeWindow) -> DataFrame:
    """Return control members targeted at or after their holdout time, by the same campaign or another."""
    key_cols = ["consumer_id"]
    events = filter_complete_events(filter_time_window(events, window), TARGETED, CG)
    # Per consumer and campaign, deduplicate contacts and keep the earliest holdout event (null contact_ts).
    timeline = events.groupBy(
        *key_cols, "campaign_name", event_time_if_code(TARGETED).alias("contact_ts")
    ).agg(F.min("event_ts").alias("event_ts"))
    is_contact = col("contact_ts").isNotNull()
    remaining_contacts = RunningAggregate(F.sum, is_contact.cast("int"), backward=True)
    aggs = {
        "contacts": remaining_contacts,
        "own_contacts": remaining_contacts._replace(within=("campaign_name",)),
    }
    held_out = add_running_aggregates(
        timeline,
        key_cols,
        ["event_ts"],
        slice_hot_keys_by_time(events, key_cols, "event_ts"),
        aggs,
        keep=~is_contact,
    )
    return held_out.where(col("contacts") > 0).select(
        "campaign_name",
        "consumer_id",
        col("event_ts").alias("held_out_ts"),
        "own_contacts",
        (col("contacts") - col("own_contacts")).alias("other_contacts"),
    )
