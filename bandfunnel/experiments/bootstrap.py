"""Bootstrap standard error of the lift pooled across all campaigns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, stddev_samp, when

from bandfunnel.domain import STAGES
from bandfunnel.experiments.lift import lift
from bandfunnel.functions.measures import total
from bandfunnel.operators.funnel import STAGE_COLUMNS, sum_by_key
from bandfunnel.operators.groups import get_campaign_participation


def pooled_lift_bootstrap(
    events: DataFrame, num_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Return one row of group sizes, converter counts, lift and its standard error, pooled across campaigns.

    Consumers take part in many campaigns, so this uses a consumer-level Poisson bootstrap with weights of
    mean 1. Consumers with the same four stage counts are interchangeable and their summed weights are also
    Poisson, so each group needs one draw per resample and the resampling cost barely grows with data size.
    """
    profiles = (
        sum_by_key(get_campaign_participation(events), ["consumer_id"])
        .groupBy(*STAGES)
        .agg(count("*").alias("consumers"))
    )
    totals = sum_by_key(
        _resample_partition_totals(profiles, num_resamples, seed), ["resample_no"]
    )
    is_observed = col("resample_no") == 0
    return totals.agg(
        *[total(when(is_observed, col(stage))).alias(stage) for stage in STAGES],
        F.max(when(is_observed, lift())).alias("lift"),
        stddev_samp(when(~is_observed, lift())).alias("std_error"),
    )


def _resample_partition_totals(
    profiles: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute per-partition totals of the four stage counts for each resample; resample 0 is the observed data."""
    column_names = ["resample_no", *STAGES]

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(column_names) - 1, num_resamples + 1), dtype=np.int64)
        for batch in batches:
            for *stage_counts, consumer_count in np.column_stack(batch.columns):
                # Seed by profile so the draws are deterministic regardless of partitioning and retries.
                weights = np.random.default_rng([seed, *stage_counts]).poisson(
                    consumer_count, num_resamples
                )
                totals += np.outer(stage_counts, np.append(consumer_count, weights))
        yield pa.record_batch(
            [np.arange(num_resamples + 1), *totals], names=column_names
        )

    return profiles.mapInArrow(
        resample_partition, f"resample_no bigint, {STAGE_COLUMNS}"
    )
