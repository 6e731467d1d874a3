"""Statistical correctness and determinism of control group assignment and the bootstrap."""

from collections import Counter

import numpy as np
import pytest

from bandfunnel.domain import CG, STANDARD_BAND, TARGETED
from bandfunnel.experiments import queries
from bandfunnel.experiments.bootstrap import pooled_lift_bootstrap
from bandfunnel.experiments.control_groups import assign_control_group
from bandfunnel.operators.sql import GROUP_COUNTS, build_memberships_sql
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

MEMBERS_SQL = "SELECT consumer_id, max(kpi1) FROM consumers WHERE kpi1 BETWEEN 10 AND 50 GROUP BY ALL"


def test_control_group_is_ten_percent_of_each_slab(spark, data_dir):
    slabs = {
        consumer: int(kpi // 10)
        for consumer, kpi in fetch_sql_rows(data_dir, MEMBERS_SQL)
    }
    assignments = collect_rows(queries.assign_control_group(spark, data_dir))
    assert sorted(row[:2] for row in assignments) == sorted(slabs.items())
    group_sizes = Counter(row[1:] for row in assignments)
    for slab, size in Counter(slabs.values()).items():
        assert (group_sizes[slab, CG], group_sizes[slab, TARGETED]) == (
            size // 10,
            size - size // 10,
        )


def test_assignment_is_uncorrelated_with_ids_and_kpis(spark, sample_dir):
    is_control = [
        code == CG
        for *_, code in sorted(
            collect_rows(queries.assign_control_group(spark, sample_dir))
        )
    ]
    kpis = [kpi for _, kpi in sorted(fetch_sql_rows(sample_dir, MEMBERS_SQL))]
    for covariate in (range(len(kpis)), kpis, np.mod(kpis, 10)):
        assert abs(np.corrcoef(covariate, is_control)[0, 1]) < 3 / len(kpis) ** 0.5


def test_assignment_depends_on_seed_but_not_on_duplicates_or_partitioning(odd):
    assignments = collect_rows(
        assign_control_group(odd.consumers, STANDARD_BAND, seed=42)
    )
    duplicated_and_shuffled = odd.consumers.union(odd.consumers).repartition(7)
    assert_same_rows(
        assign_control_group(duplicated_and_shuffled, STANDARD_BAND, seed=42),
        assignments,
    )
    assert set(
        collect_rows(assign_control_group(odd.consumers, STANDARD_BAND, seed=43))
    ) != set(assignments)


def test_standard_error_matches_consumer_level_resampling(spark, data_dir):
    per_consumer_sql = f"SELECT {GROUP_COUNTS} FROM {build_memberships_sql()} GROUP BY consumer_id ORDER BY ALL"
    counts = np.array(fetch_sql_rows(data_dir, per_consumer_sql))
    resampled = (
        np.random.default_rng(0).multinomial(
            len(counts), [1 / len(counts)] * len(counts), 3000
        )
        @ counts
    )

    def compute_lift(targeted, converted, cg, cg_converted):
        return converted / targeted - cg_converted / cg

    (result,) = queries.pooled_lift_bootstrap(spark, data_dir).collect()
    assert result[:4] == tuple(counts.sum(axis=0))
    assert result.lift == pytest.approx(compute_lift(*counts.sum(axis=0)))
    assert result.std_error == pytest.approx(compute_lift(*resampled.T).std(), rel=0.1)


def test_bootstrap_does_not_depend_on_partitioning(odd):
    assert_same_rows(
        pooled_lift_bootstrap(odd.events.repartition(5)),
        pooled_lift_bootstrap(odd.events),
    )


def test_lift_is_null_without_control_group(spark, odd, empty_dir):
    assert pooled_lift_bootstrap(odd.events.where("event_type_id < 30")).first()[
        2:
    ] == (0, 0, None, None)
    assert_same_rows(
        queries.pooled_lift_bootstrap(spark, empty_dir), [(0, 0, 0, 0, None, None)]
    )
