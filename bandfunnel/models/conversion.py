"""Conversion propensity and uplift models."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from bandfunnel.domain import CONVERTED, KPI_NAMES, TARGETED
from bandfunnel.functions.measures import has_code
from bandfunnel.functions.times import timestamp_ntz_literal
from bandfunnel.models.features import (
    get_complete_profiles,
    build_kpi_features,
    scale_kpis,
)
from bandfunnel.models.linear import fit_logistic_regression, sigmoid
from bandfunnel.operators.groups import get_group_entries
from bandfunnel.operators.running import top_n_per_group
from bandfunnel.sources.scratch import checkpoint_to_shared_storage


@dataclass(frozen=True)
class TrainScoreSplit:
    """A time-based split of examples into a training set and a scoring set.

    Attributes:
        learn_before: Examples that start before this cutoff are used for training.
        horizon: How long after its start an example can convert. Scoring begins one horizon after the
            cutoff, when all training labels are known.
    """

    learn_before: datetime
    horizon: timedelta = timedelta(days=7)

    def earlier(self, examples: DataFrame) -> DataFrame:
        """Return the training examples."""
        return examples.where(
            col("entered_ts") < timestamp_ntz_literal(self.learn_before)
        )

    def later(self, examples: DataFrame) -> DataFrame:
        """Return the examples to score."""
        return examples.where(
            col("entered_ts") >= timestamp_ntz_literal(self.learn_before + self.horizon)
        )


def build_campaign_examples(
    events: DataFrame, consumers: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return ``entered_ts``, ``converted`` and the scaled KPIs per campaign, group and member with all KPIs."""
    entries = get_group_entries(events, horizon).withColumn(
        "converted", col("converted_ts").isNotNull().cast("int")
    )
    return entries.drop("converted_ts").join(
        scale_kpis(get_complete_profiles(consumers)), "consumer_id"
    )


def conversion_propensity(
    events: DataFrame, consumers: DataFrame, split: TrainScoreSplit
) -> DataFrame:
    """Train on the KPIs of earlier targeted examples and predict the conversion probability of later ones."""
    examples = checkpoint_to_shared_storage(
        build_campaign_examples(
            events.where(has_code(TARGETED, CONVERTED)), consumers, split.horizon
        )
    )
    features = build_kpi_features()
    score = sigmoid(
        fit_logistic_regression(split.earlier(examples), features, "converted").term(
            features
        )
    )
    return split.later(examples).select(
        "consumer_id", "campaign_name", "converted", score.alias("score")
    )


def conversion_uplift(
    events: DataFrame, consumers: DataFrame, split: TrainScoreSplit
) -> DataFrame:
    """Estimate how much targeting raises the conversion probability of each campaign member in the scoring set.

    A single model is trained on the earlier members of both groups, with interaction terms between the control
    indicator and each KPI. The small control groups then only need to show how they differ from the targeted ones.
    A consumer who was both targeted and held out counts as targeted.
    """
    members = build_campaign_examples(events, consumers, split.horizon)
    is_control = col("group_name") == "cg"
    examples = checkpoint_to_shared_storage(
        top_n_per_group(members, ["consumer_id", "campaign_name"], [is_control], 1)
    )
    base_features = build_kpi_features()
    moderators = [lit(1.0), *map(col, KPI_NAMES)]

    def build_features(is_held_out: Column) -> list[Column]:
        return [
            *base_features,
            *[is_held_out.cast("double") * moderator for moderator in moderators],
        ]

    model = fit_logistic_regression(
        split.earlier(examples), build_features(is_control), "converted"
    )
    p_targeted, p_control = (
        sigmoid(model.term(build_features(lit(held_out)))) for held_out in (False, True)
    )
    return split.later(examples).select(
        "consumer_id",
        "campaign_name",
        "group_name",
        "converted",
        (p_targeted - p_control).alias("uplift"),
    )
