"""Next-best-offer recommendations: the unseen campaigns on which each consumer is most likely to convert.

A consumer's *cell* is a bitmask of their above-average KPIs. The log-odds of a conversion are the sum of
four effects, each fitted to the residuals of the previous ones on past targeting: the consumer's KPIs,
the campaign, the campaign-cell interaction, and the consumer's own response history. The last three
are shrunk towards zero, so a few chance conversions do not put a campaign at the top.

All consumers in a cell share one campaign ranking, so the cost scales with the size of the history
rather than with consumers times campaigns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from bandfunnel.domain import CONVERTED, KPI_NAMES, TARGETED
from bandfunnel.functions.measures import has_code
from bandfunnel.models.features import build_kpi_features, scale_kpis
from bandfunnel.models.linear import fit_logistic_regression, sigmoid
from bandfunnel.operators.consumers import get_max_kpis
from bandfunnel.operators.filters import filter_not_null
from bandfunnel.operators.funnel import sum_by_key
from bandfunnel.operators.running import (
    RunningAggregate,
    top_n_per_group,
    add_range_slices,
    add_running_aggregates,
)
from bandfunnel.operators.skew import salted_join
from bandfunnel.sources.scratch import checkpoint_to_shared_storage

_CELLS = 2 ** len(KPI_NAMES)

# The prior standard deviation of each effect, in log-odds.
_CAMPAIGN_SPREAD = 0.4
_CELL_SPREAD = 0.3
_CONSUMER_SPREAD = 0.4

# The top ranks of each cell cover nearly every consumer. They are broadcast and fit in a 64-bit mask.
_BROADCAST_RANKS = 64

_PAIR = ["consumer_id", "campaign_name"]


def next_campaign_offers(
    events: DataFrame, consumers: DataFrame, count: int = 3
) -> DataFrame:
    """Return each consumer's top ``count`` campaigns among those for which they have no events.

    Consumers who appear only in events are imputed average KPIs and included in both training and scoring.

    Returns:
        ``consumer_id``, ``place`` (one-based rank), ``campaign_name`` and ``score`` (conversion probability).
    """
    profiles = scale_kpis(
        get_max_kpis(
            consumers.unionByName(
                events.select("consumer_id"), allowMissingColumns=True
            )
        )
    )
    history = checkpoint_to_shared_storage(
        _build_response_history(events).join(profiles, "consumer_id")
    )

    features = build_kpi_features()
    scoring_columns = {
        "log_odds": fit_logistic_regression(
            history.where("was_targeted"), features, "converted"
        ).term(features),
        "cell": sum(
            (col(kpi) > 0).cast("int") * 2**bit for bit, kpi in enumerate(KPI_NAMES)
        ),
    }
    profiles, history = (
        df.withColumns(scoring_columns).drop(*KPI_NAMES) for df in (profiles, history)
    )

    ranking = checkpoint_to_shared_storage(
        _rank_within_cells(_estimate_campaign_effects(history.where("was_targeted")))
    )
    consumer_stats = _summarize_consumer_history(
        salted_join(history, ranking, ["campaign_name", "cell"])
    )
    profiles = checkpoint_to_shared_storage(
        profiles.join(consumer_stats, "consumer_id", "left").fillna(0)
    )

    score = sigmoid(col("log_odds") + col("appeal") + col("inclination"))
    offers = _select_top_unseen_campaigns(profiles, history, ranking, count)
    return offers.select("consumer_id", "place", "campaign_name", score.alias("score"))


def _build_response_history(events: DataFrame) -> DataFrame:
    """Aggregate events into targeting and conversion flags per consumer and non-null campaign."""
    by_pair = filter_not_null(events, "campaign_name").groupBy(*_PAIR)
    return by_pair.agg(
        bool_or(has_code(TARGETED)).alias("was_targeted"),
        bool_or(has_code(CONVERTED)).cast("int").alias("converted"),
    )


def _aggregate_residuals(
    history: DataFrame, keys: Sequence[str], log_odds: Column, *extra_aggs: Column
) -> DataFrame:
    """Sum the residuals (actual minus predicted conversions) and their variance per key, over targeted rows."""
    expected = col("expected")
    residual = F.sum(col("converted") - expected)
    variance = F.sum(expected * (1 - expected))
    predicted = history.withColumn(
        "expected", when(col("was_targeted"), sigmoid(log_odds))
    )
    return predicted.groupBy(*keys).agg(
        residual.alias("surplus"), variance.alias("variance"), *extra_aggs
    )


def _estimate_log_odds_shift(residual: Column, prior_stddev: float) -> Column:
    """Estimate the log-odds shift from a residual by one Newton step under a normal prior; 0 without observations."""
    return coalesce(residual / (col("variance") + prior_stddev**-2), lit(0.0))


def _estimate_campaign_effects(examples: DataFrame) -> DataFrame:
    """Estimate the per-cell log-odds effect of each campaign that has targeted at least one consumer."""
    cell_residuals = _aggregate_residuals(
        examples, ["campaign_name", "cell"], col("log_odds")
    )
    main_effects = sum_by_key(
        cell_residuals, ["campaign_name"], ["surplus", "variance"]
    ).select(
        "campaign_name",
        _estimate_log_odds_shift(col("surplus"), _CAMPAIGN_SPREAD).alias("overall"),
        explode(sequence(lit(0), lit(_CELLS - 1))).alias("cell"),
    )
    cell_effect = _estimate_log_odds_shift(
        col("surplus") - col("overall") * col("variance"), _CELL_SPREAD
    )
    return main_effects.join(cell_residuals, ["campaign_name", "cell"], "left").select(
        "campaign_name", "cell", (col("overall") + cell_effect).alias("appeal")
    )


def _rank_within_cells(campaign_effects: DataFrame) -> DataFrame:
    """Add a one-based ``rank`` of the campaigns within each cell, by descending ``appeal``."""
    order_by = ["demerit", "campaign_name"]
    sliced = add_range_slices(
        campaign_effects.withColumn("demerit", -col("appeal")), ["cell", *order_by]
    )
    ranked = add_running_aggregates(
        sliced,
        ["cell"],
        order_by,
        "slice_no",
        {"rank": RunningAggregate(F.sum, lit(1))},
    )
    return ranked.drop("demerit", "slice_no")


def _summarize_consumer_history(history: DataFrame) -> DataFrame:
    """Return each consumer's effect (``inclination``), campaign count (``had``) and bitmask of top ranks seen."""
    rank_bit = when(col("rank") <= _BROADCAST_RANKS, expr("shiftleft(1L, rank - 1)"))
    seen_aggs = [F.count("*").alias("had"), bit_or(rank_bit).alias("had_ranks")]
    stats = _aggregate_residuals(
        history, ["consumer_id"], col("log_odds") + col("appeal"), *seen_aggs
    )
    return stats.withColumn(
        "inclination", _estimate_log_odds_shift(col("surplus"), _CONSUMER_SPREAD)
    ).drop("surplus", "variance")


def _select_top_unseen_campaigns(
    profiles: DataFrame, history: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Select the top ``count`` campaigns in each consumer's cell ranking that are not in their history.

    These lie within the first ``had + count`` ranks. For the few consumers who have seen most of the broadcast
    ranks, fall back to exploding that whole range and anti-joining it with the history.
    """
    max_rank = col("had") + count
    top_ranks = sequence(lit(1), least(max_rank, lit(_BROADCAST_RANKS)))
    profiles = profiles.withColumn(
        "new_ranks",
        F.filter(top_ranks, lambda rank: bit_get("had_ranks", rank - 1) == 0),
    )
    has_enough_unseen = size("new_ranks") >= count

    broadcast_offers = (
        profiles.where(has_enough_unseen)
        .select("*", posexplode(F.slice("new_ranks", 1, count)).alias("place", "rank"))
        .withColumn("place", col("place") + 1)
        .join(
            broadcast(ranking.where(col("rank") <= _BROADCAST_RANKS)), ["cell", "rank"]
        )
    )
    fallback_candidates = (
        profiles.where(~has_enough_unseen)
        .withColumn("rank", explode(sequence(lit(1), max_rank)))
        .join(ranking, ["cell", "rank"])
        .join(history, _PAIR, "left_anti")
    )
    return broadcast_offers.unionByName(
        top_n_per_group(fallback_candidates, ["consumer_id"], ["rank"], count)
    )
