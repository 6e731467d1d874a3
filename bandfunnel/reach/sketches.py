"""Reach estimates from sketches: bounded-size summaries that are built per task and merged by Spark.

IDs are hashed before distinct counting because the sketches ignore empty strings, which are valid IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    month,
    posexplode,
    sequence,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
    year,
)

from bandfunnel.domain import STAGES, TARGETED, Band, TimeWindow
from bandfunnel.functions.measures import has_code
from bandfunnel.functions.times import event_day
from bandfunnel.operators.filters import (
    filter_kpi_band,
    filter_not_null,
    filter_time_window,
)
from bandfunnel.operators.skew import broadcast_if_small
from bandfunnel.sources.files import Location

# Sketches have 2^14 buckets, which gives a standard error of about 0.8%.
SKETCH_BITS = 14

_DAILY_SKETCH_SCHEMA = (
    "campaign_name string, event_day date, sketch binary, month_no int"
)


def _id_hash() -> Column:
    return xxhash64("consumer_id")


def _month_no(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col) - 1


def approx_unique_funnel(
    events: DataFrame, consumers: DataFrame, band: Band, window: TimeWindow
) -> DataFrame:
    """Estimate each campaign's distinct consumers per stage among those who have a row in the band.

    Consumers are keyed by ID hash, and events are pre-aggregated before the shuffle to one row per consumer and
    campaign, with a bitmask of stages. Hot keys such as house accounts therefore need no salting, and rows are
    much smaller than in the exact funnel. Hash collisions are the only source of error.
    """
    id_hash = _id_hash().alias("id_hash")
    stage_bit = coalesce(
        *[when(has_code(code), 1 << bit) for bit, code in enumerate(STAGES.values())],
        lit(0)
    )
    return (
        filter_time_window(events, window)
        .groupBy(id_hash, "campaign_name")
        .agg(bit_or(stage_bit).alias("bits"))
        .join(filter_kpi_band(consumers, band).select(id_hash).distinct(), "id_hash")
        .groupBy("campaign_name")
        .agg(
            *[
                F.sum(bit_get("bits", lit(bit))).alias(stage)
                for bit, stage in enumerate(STAGES)
            ]
        )
    )


def write_daily_sketches(events: DataFrame, output_path: str) -> None:
    """Write one HyperLogLog sketch of targeted consumers per campaign and day, as Parquet partitioned by month."""
    Location(events.sparkSession, output_path).require_absent()
    (
        filter_not_null(events, "event_ts")
        .where(has_code(TARGETED))
        .groupBy("campaign_name", event_day("event_ts").alias("event_day"))
        .agg(hll_sketch_agg(_id_hash(), SKETCH_BITS).alias("sketch"))
        .withColumn("month_no", _month_no("event_day"))
        .write.parquet(output_path, partitionBy="month_no")
    )


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the sketches written by :func:`write_daily_sketches`."""
    return spark.read.schema(_DAILY_SKETCH_SCHEMA).parquet(path)


def estimate_reach_by_window(
    daily_sketches: DataFrame, requests: DataFrame
) -> DataFrame:
    """Estimate each campaign's distinct targeted consumers over each request's date range, using only daily sketches."""
    request_months = (
        requests.select(
            "request_id",
            event_day("start_ts").alias("first_day"),
            event_day("end_ts").alias("last_day"),
        )
        .where(col("first_day") <= col("last_day"))
        .withColumn(
            "month_no", explode(sequence(_month_no("first_day"), _month_no("last_day")))
        )
    )
    return (
        daily_sketches.join(broadcast_if_small(request_months), "month_no")
        .where(col("event_day").between(col("first_day"), col("last_day")))
        .groupBy("request_id", "campaign_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"))
    )


def approx_campaign_overlap(events: DataFrame, top_n: int = 30) -> DataFrame:
    """Estimate pairwise audience union and intersection sizes for the ``top_n`` campaigns by contact count.

    Only the campaigns' Theta sketches are paired, never individual consumer rows.
    """
    contacts = filter_not_null(events, "campaign_name").where(has_code(TARGETED))
    top_campaigns = (
        contacts.groupBy("campaign_name")
        .count()
        .orderBy(desc("count"), "campaign_name")
        .limit(top_n)
    )
    a, b = col("a"), col("b")
    union_count = theta_sketch_estimate(theta_union(a.sketch, b.sketch, SKETCH_BITS))
    intersection_count = theta_sketch_estimate(theta_intersection(a.sketch, b.sketch))
    return (
        contacts.join(broadcast(top_campaigns), "campaign_name", "left_semi")
        .groupBy("campaign_name")
        .agg(theta_sketch_agg(_id_hash(), SKETCH_BITS).alias("sketch"))
        .agg(
            sort_array(collect_list(struct("campaign_name", "sketch"))).alias("by_name")
        )
        .select("by_name", posexplode("by_name").alias("position", "b"))
        .select(explode(F.slice("by_name", 1, col("position"))).alias("a"), "b")
        .select(
            a.campaign_name.alias("campaign_a"),
            b.campaign_name.alias("campaign_b"),
            union_count.alias("union_count"),
            least(intersection_count, union_count).alias("shared_count"),
        )
    )


def approx_heavy_consumers(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find consumers with at least ``1 / one_in`` of all events, in one pass and without shuffling events.

    A frequent-items sketch never underestimates, so there are no false negatives. At this sketch size,
    it overestimates by less than a third of the threshold.
    """
    frequent_items = call_function(
        "approx_top_k", col("consumer_id"), lit(2 * one_in), lit(12 * one_in)
    )
    return (
        events.agg(frequent_items.alias("frequent"), count("*").alias("total_events"))
        .select(inline("frequent").alias("consumer_id", "event_count"), "total_events")
        .where(col("event_count") * one_in >= col("total_events"))
    )
