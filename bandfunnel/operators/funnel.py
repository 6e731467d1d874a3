"""Campaign funnel counts for an audience: targeted, converted, control group and control group converted."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from bandfunnel.domain import STAGES, Funnel
from bandfunnel.functions.bands import in_band
from bandfunnel.functions.measures import has_code, stage_counts
from bandfunnel.functions.times import in_window
from bandfunnel.operators.consumers import count_band_rows_per_consumer
from bandfunnel.operators.filters import filter_time_window
from bandfunnel.operators.skew import salted_join

STAGE_COLUMNS = ", ".join(f"{stage} bigint" for stage in STAGES)
FUNNEL_SCHEMA = f"campaign_name string, {STAGE_COLUMNS}"


def event_indicators(events: DataFrame, codes: Mapping[str, int] = STAGES) -> DataFrame:
    """Add one column per stage: 1 if the event has that stage's code, otherwise 0."""
    return events.withColumns(
        {stage: when(has_code(code), 1).otherwise(0) for stage, code in codes.items()}
    )


def pivot_event_counts(
    events: DataFrame, keys: Sequence[str], codes: Mapping[str, int] = STAGES
) -> DataFrame:
    """Count events by stage for each key. Keys with no matching event codes get zero counts."""
    return events.groupBy(*keys).agg(*stage_counts(codes))


def sum_by_key(
    df: DataFrame, keys: Sequence[str], count_cols: Iterable[str] = STAGES
) -> DataFrame:
    """Sum the count columns for each key."""
    return df.groupBy(*keys).agg(
        *[F.sum(count_col).alias(count_col) for count_col in count_cols]
    )


def add_up_stages(counts: DataFrame) -> DataFrame:
    """Sum the four stage counts, grouping by all other columns."""
    return sum_by_key(counts, [name for name in counts.columns if name not in STAGES])


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per consumer, campaign and event code."""
    return events.select("consumer_id", "campaign_name", "event_type_id").distinct()


def join_audience(events: DataFrame, audience: DataFrame) -> DataFrame:
    """Join each event to every audience row with the same ``consumer_id``."""
    return salted_join(events, audience, ["consumer_id"])


def _pair_count(event_count_col: str, audience_count_col: str, unique: bool) -> Column:
    """Build an aggregate that computes the joined row count from per-consumer event and audience row counts."""
    return F.sum(
        (least(event_count_col, lit(1)) if unique else col(event_count_col))
        * col(audience_count_col)
    )


def compute_audience_funnel(
    events: DataFrame,
    audience_counts: DataFrame,
    by: Sequence[str] = ("campaign_name",),
    unique: bool = False,
) -> DataFrame:
    """Count the (event, audience row) pairs that share a consumer, by stage.

    The pairs are never materialized. Both sides are pre-aggregated per consumer and the counts are multiplied,
    so a hot key such as a house account contributes one row per campaign to the join, regardless of event volume.

    Args:
        audience_counts: Output of :func:`count_rows_per_consumer`. Any extra columns become grouping keys.
        by: The columns of ``events`` to group by.
        unique: Count a consumer's events once per stage and group. Duplicate audience rows still multiply the count.
    """
    return (
        audience_counts.join(
            pivot_event_counts(events, ["consumer_id", *by]), "consumer_id"
        )
        .groupBy(
            *[
                name
                for name in audience_counts.columns
                if name not in ("consumer_id", "listings")
            ],
            *by,
        )
        .agg(*[_pair_count(stage, "listings", unique).alias(stage) for stage in STAGES])
    )


def compute_campaign_funnel(
    events: DataFrame, consumers: DataFrame, funnel: Funnel
) -> DataFrame:
    """Compute the four stage counts per campaign for the funnel's audience and window."""
    audience_counts = count_band_rows_per_consumer(
        consumers, funnel.band, funnel.kind.kpi
    )
    return compute_audience_funnel(
        filter_time_window(events, funnel.exact_window),
        audience_counts,
        unique=funnel.kind.unique,
    )


def compute_multiple_funnels(
    events: DataFrame, consumers: DataFrame, funnels: Mapping[str, Funnel]
) -> DataFrame:
    """Compute several funnels in one pass per table, with a row per campaign and event code and a column per funnel.

    Each distinct window or audience adds one count column to the join inputs, so additional funnels
    widen the rows rather than duplicating them.
    """
    event_count_cols = {
        funnel.exact_window: f"events_{name}" for name, funnel in funnels.items()
    }
    audience_count_cols = {
        (funnel.kind.kpi, funnel.band): f"listings_{name}"
        for name, funnel in funnels.items()
    }

    def count_matches_by_key(
        df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        filtered = df.where(reduce(or_, conditions.values()))
        return filtered.groupBy(*keys).agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )

    def count_pairs(funnel: Funnel) -> Column:
        return _pair_count(
            event_count_cols[funnel.exact_window],
            audience_count_cols[funnel.kind.kpi, funnel.band],
            funnel.kind.unique,
        )

    group_cols = ["campaign_name", "event_type_id"]
    window_conditions = {
        name: in_window("event_ts", window) for window, name in event_count_cols.items()
    }
    audience_conditions = {
        name: in_band(kpi, band) for (kpi, band), name in audience_count_cols.items()
    }
    return (
        count_matches_by_key(events, ["consumer_id", *group_cols], window_conditions)
        .join(
            count_matches_by_key(consumers, ["consumer_id"], audience_conditions),
            "consumer_id",
        )
        .groupBy(*group_cols)
        .agg(*[count_pairs(funnel).alias(name) for name, funnel in funnels.items()])
    )
