"""Exact overlap between campaign audiences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from bandfunnel.operators.components import connected_components
from bandfunnel.operators.groups import get_campaign_audiences
from bandfunnel.operators.skew import salted_join
from bandfunnel.sources.scratch import checkpoint_to_shared_storage

# Consumers in more campaigns than this, such as house and test accounts, are high-degree ("wide" in column
# names). The value only affects how the work is partitioned; every consumer is still counted in full.
BLOCK_SIZE = 64

_PAIR = ["campaign_a", "campaign_b"]


def campaign_overlap(events: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return audience sizes, shared count and Jaccard index for campaign pairs that targeted a common consumer."""
    members = _get_campaign_members(events)
    audience_sizes = members.groupBy("campaign_name").agg(count("*").alias("size"))
    union_count = col("size_a") + col("size_b") - col("shared_count")
    return _join_both_campaigns(
        _count_shared_members(members, block_size), audience_sizes
    ).select(
        *_PAIR,
        "size_a",
        "size_b",
        "shared_count",
        (col("shared_count") / union_count).alias("jaccard"),
    )


def campaign_overlap_groups(
    events: DataFrame, one_in: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group campaigns into the connected components of the audience overlap graph.

    Two campaigns share an edge when the Jaccard index of their targeted audiences is at least ``1 / one_in``.
    Each group is labelled with the campaign name that sorts first.
    """
    members = _get_campaign_members(events).withColumn(
        "is_wide", col("campaigns") > block_size
    )
    audience_sizes = members.groupBy("campaign_name").agg(
        count("*").alias("size"), count_if("is_wide").alias("wide")
    )
    components = connected_components(
        _find_overlap_edges(members, audience_sizes, one_in, block_size), *_PAIR
    )

    campaign_groups = audience_sizes.join(
        components, col("campaign_name") == col("node"), "left"
    ).select("campaign_name", coalesce("root", "campaign_name").alias("group_name"))
    group_sizes = campaign_groups.groupBy("group_name").agg(
        count("*").alias("group_size")
    )
    return campaign_groups.join(group_sizes, "group_name").select(
        "campaign_name", "group_name", "group_size"
    )


def _get_campaign_members(events: DataFrame) -> DataFrame:
    """Return each campaign's targeted consumers, with each consumer's campaign count in ``campaigns``.

    A consumer's window partition has one row per campaign, regardless of how many events they have.
    """
    campaign_count = count("*").over(Window.partitionBy("consumer_id"))
    return checkpoint_to_shared_storage(
        get_campaign_audiences(events).withColumn("campaigns", campaign_count)
    )


def _join_both_campaigns(pairs: DataFrame, campaigns: DataFrame) -> DataFrame:
    for side in "ab":
        column_mapping = {
            name: f"{name.removesuffix('_name')}_{side}" for name in campaigns.columns
        }
        pairs = pairs.join(
            campaigns.withColumnsRenamed(column_mapping), f"campaign_{side}"
        )
    return pairs


def _count_shared_members(members: DataFrame, block_size: int) -> DataFrame:
    """Compute ``shared_count`` for each pair of overlapping campaigns using a blocked sparse matrix product.

    A consumer's campaigns are hashed into blocks of about ``block_size``, and each pair of blocks forms a tile.
    Identical tiles are counted and exploded once, so consumers with the same few campaigns share one expansion,
    while a high-degree consumer's tiles are distributed across the cluster. Every generated pair appears in
    the result.
    """
    blocks = (
        members.withColumn("blocks", ceil(col("campaigns") / block_size).cast("int"))
        .groupBy(
            "consumer_id",
            "blocks",
            pmod(F.hash("campaign_name"), "blocks").alias("block"),
        )
        .agg(sort_array(collect_list("campaign_name")).alias("names"))
    )
    diagonal_tiles = (
        blocks.where(size("names") > 1)
        .select("names", "names")
        .toDF("names_a", "names_b")
    )
    replicated_blocks = (
        blocks.where(col("blocks") > 1)
        .select(
            "consumer_id",
            "block",
            explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
            "names",
        )
        .where(col("block") != col("other"))
    )
    off_diagonal_tiles = (
        replicated_blocks.toDF("consumer_id", "block_a", "block_b", "names_a")
        .join(
            replicated_blocks.toDF("consumer_id", "block_b", "block_a", "names_b"),
            ["consumer_id", "block_a", "block_b"],
        )
        .select("names_a", "names_b")
    )
    return (
        diagonal_tiles.unionByName(off_diagonal_tiles)
        .groupBy("names_a", "names_b")
        .agg(count("*").alias("consumers"))
        .withColumn("campaign_a", explode("names_a"))
        .withColumn("campaign_b", explode("names_b"))
        .where(col("campaign_a") < col("campaign_b"))
        .groupBy(*_PAIR)
        .agg(F.sum("consumers").alias("shared_count"))
    )


def _find_overlap_edges(
    members: DataFrame, audience_sizes: DataFrame, one_in: int, block_size: int
) -> DataFrame:
    """Find edges of the overlap graph without generating every campaign pair of a high-degree consumer.

    Candidate pairs come from low-degree members, and :func:`_find_high_degree_member_pairs` adds the few others
    required. High-degree members are then joined only for pairs that could reach the threshold by counting them.
    The result is a subset of the edges that has the same connected components as the full graph.
    """

    def meets_threshold(shared_count: Column) -> Column:
        return shared_count * one_in >= col("size_a") + col("size_b") - shared_count

    high_degree_members = members.where("is_wide")
    shared_count = col("shared_count")
    high_degree_pairs = _find_high_degree_member_pairs(
        high_degree_members, audience_sizes, one_in
    ).withColumn("shared_count", lit(0))
    pairs = _count_shared_members(
        members.where(~col("is_wide")), block_size
    ).unionByName(high_degree_pairs)
    pairs = _join_both_campaigns(
        pairs.groupBy(*_PAIR).agg(F.max(shared_count).alias("shared_count")),
        audience_sizes,
    )
    candidates = checkpoint_to_shared_storage(
        pairs.where(meets_threshold(shared_count + least("wide_a", "wide_b")))
    )

    high_degree_members = high_degree_members.select("consumer_id", "campaign_name")
    additional_edges = (
        candidates.where(~meets_threshold(shared_count))
        .join(high_degree_members.toDF("consumer_id", "campaign_a"), "campaign_a")
        .join(
            high_degree_members.toDF("consumer_id", "campaign_b"),
            ["consumer_id", "campaign_b"],
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("missed"))
        .where(meets_threshold(shared_count + col("missed")))
    )
    return (
        candidates.where(meets_threshold(shared_count))
        .select(*_PAIR)
        .unionByName(additional_edges.select(*_PAIR))
    )


def _find_high_degree_member_pairs(
    high_degree_members: DataFrame, audience_sizes: DataFrame, one_in: int
) -> DataFrame:
    """Find enough candidate pairs to connect all campaigns linked by high-degree members alone.

    With each campaign's high-degree members sorted by ascending degree, the intersection of two campaigns lies
    in the suffixes (``rest``) that start at their first common member. Among campaigns with the same suffix, the
    smallest has every such edge that any of them has, so it serves as their representative. The campaigns of a
    house account share one suffix, the account itself, and so produce only one pair each.
    """
    degree_window = Window.partitionBy("campaign_name").orderBy(
        desc("campaigns"), "consumer_id"
    )
    suffix_columns = {
        "rest": bit_xor(xxhash64("consumer_id")).over(degree_window),
        "rest_size": row_number().over(degree_window),
    }
    suffixes = high_degree_members.join(
        audience_sizes.where(col("wide") * one_in >= col("size")), "campaign_name"
    ).withColumns(suffix_columns)
    suffixes = checkpoint_to_shared_storage(
        suffixes.where(col("rest_size") * one_in >= col("size"))
    )

    smallest_campaign = F.min(struct("size", "campaign_name", "rest_size")).alias(
        "stand_in"
    )
    representatives = (
        suffixes.groupBy("consumer_id", "rest").agg(smallest_campaign).drop("rest")
    )
    endpoints = ["campaign_name", "stand_in.campaign_name"]
    max_shared_count = least("rest_size", "stand_in.rest_size")
    return (
        salted_join(suffixes, representatives, ["consumer_id"])
        .where(col("size") + col("stand_in.size") <= (one_in + 1) * max_shared_count)
        .select(
            least(*endpoints).alias("campaign_a"),
            greatest(*endpoints).alias("campaign_b"),
        )
        .where(col("campaign_a") != col("campaign_b"))
    )
