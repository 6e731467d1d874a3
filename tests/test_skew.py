"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    floor,
    lit,
    spark_partition_id,
    when,
)

from bandfunnel.domain import STANDARD_WINDOW
from bandfunnel.funnels.sql import ROLLING_UNIQUE_FUNNEL
from bandfunnel.funnels.trends import rolling_unique_funnel
from bandfunnel.operators import running
from bandfunnel.operators.components import connected_components
from bandfunnel.operators.running import RunningAggregate
from bandfunnel.operators.skew import (
    broadcast_if_small,
    build_hot_key_predicate,
    salted_join,
    slice_hot_keys_by_time,
)
from bandfunnel.reach import overlap
from bandfunnel.reach.sql import CAMPAIGN_OVERLAP, CAMPAIGN_OVERLAP_GROUPS
from bandfunnel.settings import HOT_KEY_ROWS, MAX_BROADCAST_ROWS
from bandfunnel.sources.tables import TableCatalog, create_literal_df
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    count_shuffled_and_written_rows,
    create_session,
)

START = datetime(2014, 12, 1)
_rng = random.Random(0)

# Rows of (key, timestamp, kind, value). A third of the rows share one hot key, and many timestamps are tied.
ROWS = [
    (
        "hot" if i % 3 == 0 else f"k{_rng.randrange(60)}",
        START + timedelta(minutes=_rng.randrange(600)),
        _rng.choice("ab"),
        _rng.choice([None, *range(-5, 50)]),
    )
    for i in range(1500)
]


@pytest.fixture(scope="module")
def session(spark):
    config = {
        HOT_KEY_ROWS.name: "200",
        MAX_BROADCAST_ROWS.name: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_session(spark, config)


@pytest.fixture(scope="module")
def rows(session):
    return create_literal_df(
        session, ROWS, "key string, moment timestamp_ntz, kind string, value int"
    )


@pytest.fixture(scope="module")
def slices(rows):
    return slice_hot_keys_by_time(rows, ["key"], "moment")


def _get_max_hot_key_share(df):
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == "hot")
    )
    hot_key_counts = [count for _, count in partition_counts_df.collect()]
    return max(hot_key_counts) / sum(hot_key_counts)


def test_hot_key_predicate_matches_only_skewed_key(rows):
    assert_same_rows(
        rows.where(build_hot_key_predicate(rows, ["key"])).select("key").distinct(),
        [("hot",)],
    )
    assert build_hot_key_predicate(rows.where("key != 'hot'"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, rows, how):
    right_df = create_literal_df(
        session,
        [("hot", 1), ("hot", 1), ("k1", 2), (None, 3), ("new", 4)],
        "key string, tag int",
    )
    assert_same_rows(
        salted_join(rows, right_df, ["key"], how), rows.join(right_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(session):
    duplicates_df = session.range(0, 6400, 1, 64).select(
        when(col("id") >= 0, "hot").alias("key")
    )
    right_df = create_literal_df(session, [("hot",)], "key string")
    assert _get_max_hot_key_share(salted_join(duplicates_df, right_df, ["key"])) <= 0.5


def test_broadcasts_only_tables_within_row_limit(session):
    large_df = session.range(100)
    assert "Broadcast" in get_physical_plan(
        large_df.join(broadcast_if_small(session.range(10)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(session.range(11)), "id")
    )


def test_sliced_running_aggregates_match_window_functions(rows, slices):
    aggregates = {
        "total": RunningAggregate(F.sum, "value"),
        "lowest_ahead": RunningAggregate(F.min, "value", backward=True),
        "highest_of_kind": RunningAggregate(F.max, "value", within=("kind",)),
    }
    window_columns = {
        name: agg.aggregate("value").over(agg.window(["key"], ["moment"]))
        for name, agg in aggregates.items()
    }
    sliced_df = running.add_running_aggregates(
        rows, ["key"], ["moment"], slices, aggregates
    )
    assert_same_rows(sliced_df, rows.withColumns(window_columns))
    assert _get_max_hot_key_share(sliced_df) < 0.25


def test_as_of_join_matches_latest_row_at_or_before_timestamp(session, rows, slices):
    states = {(key, ts): value for key, ts, _, value in ROWS[::25]}
    right_df = create_literal_df(
        session,
        [(*key_and_ts, x) for key_and_ts, x in states.items()],
        "key string, at timestamp_ntz, x int",
    )

    def get_state_as_of(key, ts):
        latest_ts = max(
            (
                state_ts
                for state_key, state_ts in states
                if state_key == key and state_ts <= ts
            ),
            default=None,
        )
        return latest_ts, states.get((key, latest_ts))

    joined_df = running.as_of_join(rows, right_df, ["key"], "moment", "at", slices)
    assert_same_rows(joined_df, [(*row, *get_state_as_of(*row[:2])) for row in ROWS])


def test_interval_totals_include_both_endpoints(rows, slices):
    duration = timedelta(minutes=30)
    intervals_df = rows.withColumns(
        {"from_ts": col("moment"), "to_ts": col("moment") + duration, "spans": lit(1)}
    )

    def count_containing_intervals(key, ts):
        return sum(
            row_key == key and kind == "a" and start_ts <= ts <= start_ts + duration
            for row_key, start_ts, kind, _ in ROWS
        )

    totals_df = running.add_interval_totals(
        rows, intervals_df.where("kind = 'a'"), ["key"], "moment", "spans", slices
    )
    assert_same_rows(
        totals_df, [(*row, count_containing_intervals(*row[:2])) for row in ROWS]
    )


def test_exact_median_matches_statistics_median(session):
    groups = {
        "one": [7],
        "even": [1, 2, 30, 40],
        "odd": [1, 20, 300],
        "tied": [5, 5, 5, 90],
        "split": [1, 1, 50, 50],
    }
    counts = [
        (name, *value_and_count)
        for name, values in groups.items()
        for value_and_count in Counter(values).items()
    ]
    counts_df = create_literal_df(
        session, counts, "name string, value int, copies bigint"
    )
    medians_df = running.exact_median(
        counts_df, ["name"], "value", floor(col("value") / 10)
    )
    assert_same_rows(
        medians_df,
        [(name, len(values), float(median(values))) for name, values in groups.items()],
    )


def test_connected_components_resolves_long_chains(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges_df = create_literal_df(
        spark, [*pairwise(chain), (201, 200), (200, 201), (300, 300)], "a int, b int"
    )
    assert_same_rows(
        connected_components(edges_df, "a", "b"),
        [*((node, 0) for node in range(1, 100)), (201, 200)],
    )


@pytest.fixture(scope="module")
def wide_consumer_dir(tmp_path_factory):
    """Write sparsely overlapping campaigns of varying sizes, with three consumers who belong to many of them."""
    rng, ts = random.Random(2), STANDARD_WINDOW.start
    memberships = [
        (consumer_id, f"campaign {campaign_index}")
        for campaign_index in range(60)
        for consumer_id in [
            *(
                f"c{campaign_index * 22 + rng.randrange(40)}"
                for _ in range(rng.choice([2, 15, 20, 30]))
            ),
            *(
                f"wide {consumer_index}"
                for consumer_index in range(3)
                if rng.random() < 0.4
            ),
        ]
    ]
    events = [(*membership, ts, 5, ts) for membership in memberships]
    return odd_tables.write(
        tmp_path_factory.mktemp("wide"), {"campaign_events": events}
    )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (overlap.campaign_overlap, CAMPAIGN_OVERLAP),
        (overlap.campaign_overlap_groups, CAMPAIGN_OVERLAP_GROUPS),
    ],
    ids=["pairs", "groups"],
)
def test_overlap_fully_counts_high_fanout_consumers_across_campaign_blocks(
    spark, wide_consumer_dir, report, sql
):
    assert_matches_sql(
        report(TableCatalog(spark, wide_consumer_dir).events, block_size=4),
        wide_consumer_dir,
        sql,
    )


@pytest.mark.parametrize(
    ("own_members", "groups"), [(7, 2000), (2, 1)], ids=["unlinked", "linked"]
)
def test_overlap_groups_avoid_pair_explosion_when_small_campaigns_share_a_consumer(
    spark, own_members, groups
):
    campaign_size = own_members + 1
    events_df = spark.range(2000 * campaign_size).selectExpr(
        f"if(id % {campaign_size} = 0, 'house', string(id)) AS consumer_id",
        f"string(id DIV {campaign_size}) AS campaign_name",
        "5 AS event_type_id",
    )
    results = []
    shuffled_rows, _ = count_shuffled_and_written_rows(
        spark,
        lambda: results.extend(overlap.campaign_overlap_groups(events_df).collect()),
    )
    assert len(results) == 2000 and len({row.group_name for row in results}) == groups
    assert shuffled_rows < 60 * 2000


@pytest.mark.parametrize("days", [1, 150])
def test_rolling_funnel_supports_windows_shorter_or_longer_than_bitmask_word(odd, days):
    sql = ROLLING_UNIQUE_FUNNEL.replace("range(14)", f"range({days})")
    assert_matches_sql(rolling_unique_funnel(odd.events, days), odd.folder, sql)


def test_salted_join_detects_hot_keys_from_narrower_table(spark):
    config = {
        HOT_KEY_ROWS.name: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    keys_df = (
        create_session(spark, config)
        .range(600, numPartitions=12)
        .selectExpr("if(id % 3 = 0, 0, id) AS key")
    )
    wide_df = keys_df.withColumn("tags", create_map("key", "key"))
    counts_df = keys_df.groupBy("key").count()
    joined_rows = (
        salted_join(wide_df, counts_df, ["key"], keys_from=keys_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in joined_rows], wide_df.join(counts_df, "key").collect()
    )
    assert max(Counter(row.task for row in joined_rows if row.key == 0).values()) < 100
