"""Nearest-neighbour control matching when floating-point rounding causes distance ties."""

import random

from bandfunnel.experiments import queries
from bandfunnel.experiments.sql import MATCHED_CONTROL_LIFT
from tests import odd_tables
from tests.support import assert_matches_sql


def test_distance_ties_resolve_to_control_with_lowest_kpi(spark, tmp_path):
    rng = random.Random(0)
    values = [
        0.0,
        5e-324,
        1e-20,
        -1e-20,
        0.3,
        0.1 + 0.2,
        0.3 - 4e-15,
        1.0,
        40.0,
        -40.0,
        1e16,
        1e17,
        1e308,
        -1e308,
    ]
    members = [
        ("plain", 40.0, [5]),
        ("plain", 0.3, [30, 32]),
        ("plain", 0.1 + 0.2, [30]),
    ]
    members += [
        (str(i % 80), rng.choice(values), rng.choice([[5], [5, 15], [30], [30, 32]]))
        for i in range(700)
    ]
    tables = {
        "consumers": [
            (str(i), value, *[None] * 5) for i, (_, value, _) in enumerate(members)
        ],
        "campaign_events": [
            (str(i), campaign, None, code, None)
            for i, (campaign, _, codes) in enumerate(members)
            for code in codes
        ],
    }
    result = queries.matched_control_lift(spark, odd_tables.write(tmp_path, tables))
    assert result.where("campaign_name = 'plain'").first().expected_conversions == 1.0
    assert_matches_sql(result, str(tmp_path), MATCHED_CONTROL_LIFT)
