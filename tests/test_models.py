"""Scoring coverage and holdout performance of the ML models."""

from collections import defaultdict
from math import isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from bandfunnel.domain import KPI_NAMES
from bandfunnel.functions.sql import finite_or_null_sql
from bandfunnel.funnels.sql import entries_with_conversion_sql
from bandfunnel.models import offers, queries
from bandfunnel.models.clusters import consumer_kpi_clusters
from bandfunnel.models.conversion import conversion_propensity
from bandfunnel.models.imputation import fill_missing_kpi
from bandfunnel.models.neighbours import find_nearest_neighbours
from bandfunnel.models.sql import SCALED_POINTS
from bandfunnel.operators.groups import get_campaign_participation
from bandfunnel.sources.tables import SCHEMAS, TableCatalog, create_literal_df
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)

PROFILES_SQL = f"""(
SELECT consumer_id, {", ".join(f"max({finite_or_null_sql(kpi)}) AS {kpi}" for kpi in KPI_NAMES)} FROM consumers GROUP BY ALL
)"""
HOLDOUT_CASES_SQL = f"""
WITH targeted AS {entries_with_conversion_sql(5, 15, 168)}, held_out AS {entries_with_conversion_sql(30, 32, 168)}
SELECT consumer_id, campaign_name, group_name, (converted_ts IS NOT NULL)::INTEGER AS converted
FROM (SELECT *, 'targeted' AS group_name FROM targeted
      UNION ALL SELECT *, 'cg' FROM held_out ANTI JOIN targeted USING (consumer_id, campaign_name))
JOIN {PROFILES_SQL} USING (consumer_id)
WHERE entered_ts >= DATE '2014-12-08' AND COLUMNS('^kpi') IS NOT NULL
"""


def _load_profiles(folder):
    return pd.DataFrame(
        fetch_sql_rows(folder, PROFILES_SQL), columns=["consumer_id", *KPI_NAMES]
    )


def _compute_auc(scores, outcomes):
    positives = outcomes.sum()
    return (scores.rank()[outcomes == 1].mean() - (positives + 1) / 2) / (
        len(outcomes) - positives
    )


def _compute_log_loss(scores, outcomes):
    return -np.log(np.where(outcomes == 1, scores, 1 - scores)).mean()


def test_propensity_beats_single_kpi_baselines_on_holdout(spark, large_sample_dir):
    cases = (
        queries.conversion_propensity(spark, large_sample_dir)
        .toPandas()
        .merge(_load_profiles(large_sample_dir))
    )
    best_kpi_auc = max(
        abs(_compute_auc(cases[kpi], cases.converted) - 0.5) + 0.5 for kpi in KPI_NAMES
    )
    assert _compute_auc(cases.score, cases.converted) >= best_kpi_auc
    assert _compute_log_loss(cases.score, cases.converted) < _compute_log_loss(
        cases.converted.mean(), cases.converted
    )


def test_propensity_scores_holdout_without_label_leakage(odd):
    scored = conversion_propensity(odd.events, odd.consumers, queries.STANDARD_PERIODS)
    targeted_cases_sql = f"SELECT * EXCLUDE (group_name) FROM ({HOLDOUT_CASES_SQL}) WHERE group_name = 'targeted'"
    assert_matches_sql(
        scored.where("score > 0 AND score < 1").drop("score"),
        odd.folder,
        targeted_cases_sql,
    )

    masked_events = odd.events.where(
        "event_type_id = 5 OR event_ts < TIMESTAMP_NTZ '2014-12-08 00:00:00'"
    )
    rescored = conversion_propensity(
        masked_events, odd.consumers, queries.STANDARD_PERIODS
    )
    assert_same_rows(rescored.drop("converted"), scored.drop("converted"))


def test_observed_lift_increases_with_predicted_uplift(spark, large_sample_dir):
    cases = queries.conversion_uplift(spark, large_sample_dir).toPandas()
    rates = (
        cases.groupby([cases.uplift > cases.uplift.median(), "group_name"])
        .converted.mean()
        .unstack()
    )
    observed_lift = rates.targeted - rates.cg
    assert observed_lift[True] > observed_lift[False]


def test_uplift_scores_holdout_cases_in_targeted_and_control_groups(spark, odd_dir):
    scored = queries.conversion_uplift(spark, odd_dir)
    assert_matches_sql(
        scored.where("uplift BETWEEN -1 AND 1").drop("uplift"),
        odd_dir,
        HOLDOUT_CASES_SQL,
    )


def test_imputation_beats_median_baseline_on_masked_kpis(spark, sample_dir):
    masked_kpi = when(pmod(F.hash("consumer_id"), lit(4)) > 0, col("kpi1"))
    imputed = fill_missing_kpi(
        TableCatalog(spark, sample_dir).consumers.withColumn("kpi1", masked_kpi)
    ).toPandas()
    holdout = (
        imputed[imputed.kpi1.isna()]
        .drop(columns="kpi1")
        .merge(_load_profiles(sample_dir))
        .dropna(subset="kpi1")
    )
    median_abs_error = (holdout.kpi1_estimate - holdout.kpi1).abs().median()
    assert (
        median_abs_error <= 0.85 * (holdout.kpi1 - holdout.kpi1.median()).abs().median()
    )


def test_imputed_values_are_finite_unless_kpi_is_entirely_missing(spark, odd):
    imputed = queries.fill_missing_kpi(spark, odd.folder)
    assert_matches_sql(
        imputed.drop("kpi1_estimate"),
        odd.folder,
        f"SELECT consumer_id, kpi1 FROM {PROFILES_SQL}",
    )
    assert all(isfinite(row.kpi1_estimate) for row in imputed.collect())
    assert {
        row.kpi1_estimate
        for row in fill_missing_kpi(odd.consumers.where("isnan(kpi1)")).collect()
    } == {None}


def _assign_clusters(points, centroids):
    return np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)


def _compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def _compute_kmeans_cost(points, seed):
    """Return the within-cluster sum of squares from one k-means run with k-means++ seeding."""
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 5:
        squared_distances = (
            (points - centroids[_assign_clusters(points, centroids)]) ** 2
        ).sum(axis=1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(25):
        centroids = _compute_centroids(points, _assign_clusters(points, centroids))
    return ((points - centroids[_assign_clusters(points, centroids)]) ** 2).sum()


@pytest.fixture
def rare_groups_dir(tmp_path):
    """Write 60,000 consumers with four sparse KPIs, each non-zero for a different group of six consumers."""
    kpis = np.zeros((60_000, 6))
    kpis[:, :2] = np.random.default_rng(0).lognormal(3, 1, (60_000, 2))
    kpis[np.arange(24), 2 + np.arange(24) // 6] = 500
    return odd_tables.write(
        tmp_path,
        {"consumers": [(f"c{i}", *values) for i, values in enumerate(kpis.tolist())]},
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir", "rare_groups_dir"])
def test_clustering_converges_with_cost_near_best_of_ten_reference_runs(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ids, points = zip(*sorted(fetch_sql_rows(data_dir, SCALED_POINTS)), strict=True)
    labelled_ids, labels = zip(
        *sorted(collect_rows(queries.consumer_kpi_clusters(spark, data_dir))),
        strict=True,
    )
    assert labelled_ids == ids and set(labels) == set(range(5))

    points, labels = np.array(points), np.array(labels)
    centroids = _compute_centroids(points, labels)
    assert (_assign_clusters(points, centroids) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 1.25 * min(
        _compute_kmeans_cost(points, seed) for seed in range(10)
    )


def test_clustering_raises_when_not_converged(odd):
    with pytest.raises(ArithmeticError, match="not settled"):
        consumer_kpi_clusters(odd.consumers, segments=2, max_passes=1)


@pytest.mark.parametrize("rare_points", [1, 4])
def test_rare_points_among_many_duplicates_form_singleton_clusters(spark, rare_points):
    values = [*range(1, rare_points + 1), *[0] * 20_000]
    rows = [(f"c{i}", float(value), *[1.0] * 5) for i, value in enumerate(values)]
    sizes = (
        consumer_kpi_clusters(create_literal_df(spark, rows, SCHEMAS["consumers"]))
        .groupBy("segment_id")
        .count()
    )
    assert sorted(size for _, size in sizes.collect()) == [*[1] * rare_points, 20_000]


@pytest.mark.parametrize(
    ("probe_count", "candidate_count", "cell_size"),
    [(300, 1500, 50), (300, 1500, 5000), (300, 2, 50), (0, 1500, 50)],
)
def test_neighbours_are_exact_across_cell_boundaries_and_with_duplicates(
    spark, probe_count, candidate_count, cell_size
):
    rng = np.random.default_rng(0)
    probes, candidates = (
        rng.normal(size=(count, 4)).round(1) for count in (probe_count, candidate_count)
    )
    probes[:100] = candidates[: candidate_count // 3] = 0.5

    def create_points_df(points):
        rows = [(f"{i:04d}", point) for i, point in enumerate(points.tolist())]
        return create_literal_df(spark, rows, "id string, point array<double>")

    distances = np.linalg.norm(probes[:, None] - candidates, axis=2)
    expected = [
        (f"{probe:04d}", rank, f"{neighbour:04d}", row[neighbour])
        for probe, row in enumerate(distances)
        for rank, neighbour in enumerate(np.argsort(row, kind="stable")[:3], start=1)
    ]
    assert_same_rows(
        find_nearest_neighbours(
            create_points_df(probes), create_points_df(candidates), 3, cell_size
        ),
        expected,
    )


def test_offers_are_top_scoring_unseen_campaigns_per_consumer(odd, monkeypatch):
    monkeypatch.setattr(offers, "_BROADCAST_RANKS", 4)
    all_offers = offers.next_campaign_offers(odd.events, odd.consumers, count=100)
    unseen_campaigns_sql = """
    SELECT known.consumer_id, campaign_name
    FROM (SELECT consumer_id FROM consumers UNION SELECT consumer_id FROM campaign_events) AS known, campaign_events
    WHERE event_type_id = 5 AND campaign_name IS NOT NULL
    EXCEPT SELECT consumer_id, campaign_name FROM campaign_events
    """
    assert_matches_sql(
        all_offers.select("consumer_id", "campaign_name"),
        odd.folder,
        unseen_campaigns_sql,
    )

    scores = defaultdict(list)
    for offer in all_offers.collect():
        scores[offer.consumer_id].append(offer.score)
    expected = [
        (consumer, rank, score)
        for consumer in scores
        for rank, score in enumerate(
            sorted(scores[consumer], reverse=True)[:3], start=1
        )
    ]
    assert_same_rows(
        queries.next_campaign_offers(odd.spark, odd.folder).drop("campaign_name"),
        expected,
    )


def test_offers_recover_synthetic_preferences_only_with_campaign_effects(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    preferences = {f"c{i}": f"campaign {i % 4}" for i in range(1200)}
    consumers = [
        (f"c{i}", 10.0 + 90 * (i % 2), 10.0 + 90 * (i % 4 // 2), *[1.0] * 4)
        for i in range(1200)
    ]
    events = [
        (consumer, campaign, None, code, None)
        for consumer, preferred_campaign in preferences.items()
        for campaign in rng.choice(
            [f"campaign {i}" for i in range(8)], 3, replace=False
        ).tolist()
        for code in (
            [5, 15]
            if rng.random() < (0.6 if campaign == preferred_campaign else 0.1)
            else [5]
        )
    ]
    expected_offers = preferences.items() - {event[:2] for event in events}
    events = create_literal_df(spark, events, SCHEMAS["campaign_events"])
    consumers = create_literal_df(spark, consumers, SCHEMAS["consumers"])

    def compute_recall_at_1():
        top_offers = offers.next_campaign_offers(events, consumers, count=1).select(
            "consumer_id", "campaign_name"
        )
        return len(expected_offers & set(collect_rows(top_offers))) / len(
            expected_offers
        )

    # A global ranking puts one preferred campaign first, and recovers the others only for consumers who have seen it.
    assert compute_recall_at_1() > 0.95
    monkeypatch.setattr(offers, "_CELL_SPREAD", 1e-12)
    assert compute_recall_at_1() < 0.5


def test_offer_scores_predict_holdout_responses(spark, sample_dir):
    tables = TableCatalog(spark, sample_dir)
    is_holdout = pmod(F.hash("consumer_id", "campaign_name"), lit(5)) == 0
    scored = offers.next_campaign_offers(
        tables.events.where(~is_holdout), tables.consumers, count=100
    )
    responses = get_campaign_participation(tables.events.where(is_holdout)).where(
        "targeted = 1"
    )
    cases = scored.join(responses, ["consumer_id", "campaign_name"]).toPandas()
    assert _compute_auc(cases.score, cases.converted) > 0.65
    assert _compute_log_loss(cases.score, cases.converted) < _compute_log_loss(
        cases.converted.mean(), cases.converted
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.consumer_kpi_clusters,
        queries.conversion_propensity,
        queries.conversion_uplift,
        queries.fill_missing_kpi,
        queries.next_campaign_offers,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
