"""KPI histograms, deciles, percentiles and correlations. Non-finite values are excluded."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
)

from bandfunnel.domain import KPI_NAMES
from bandfunnel.functions.bands import finite_or_null, is_finite, slab_number
from bandfunnel.functions.columns import explode_rows
from bandfunnel.functions.measures import kpi_stats, population_stddev
from bandfunnel.functions.parsing import parse_number
from bandfunnel.functions.text import split_fields, strip_quotes
from bandfunnel.operators.reshape import finite_kpi_values
from bandfunnel.operators.running import add_range_slices, add_weighted_ranks
from bandfunnel.sources.exports import WIDE_KPI_EXPORT
from bandfunnel.sources.tables import create_literal_df


def kpi_profile(lines: DataFrame) -> DataFrame:
    """Compute the value count, invalid count and summary statistics per field position of the wide KPI export."""
    fields = split_fields(strip_quotes(WIDE_KPI_EXPORT.record()))
    return (
        lines.select(posexplode(fields).alias("field_position", "text"))
        .where(col("field_position") >= 1)
        .select("field_position", parse_number("text").alias("number"))
        .select("field_position", finite_or_null("number").alias("value"))
        .groupBy("field_position")
        .agg(
            count("*").alias("field_count"),
            count_if(col("value").isNull()).alias("unusable_count"),
            *kpi_stats("value"),
        )
    )


def kpi_histogram(
    consumers: DataFrame, kpis: Sequence[str], width: float = 10.0, num_slabs: int = 20
) -> DataFrame:
    """Count each KPI's values in equal-width slabs (bins) starting at zero, with running totals.

    Empty slabs are included. Slab -1 holds negative values, and slab ``num_slabs`` is the overflow bin.
    """
    clamped_value = least(
        greatest("kpi_value", lit(-width)), lit(width * (num_slabs + 0.5))
    )
    slab_no = slab_number(clamped_value, width).alias("slab_no")
    counts = finite_kpi_values(consumers, kpis).groupBy("kpi_name", slab_no).count()
    all_slabs = create_literal_df(
        consumers.sparkSession,
        product(kpis, range(-1, num_slabs + 1)),
        "kpi_name string, slab_no int",
    )
    kpi_window = Window.partitionBy("kpi_name")
    return (
        all_slabs.join(counts, ["kpi_name", "slab_no"], "left")
        .select("kpi_name", "slab_no", coalesce("count", lit(0)).alias("kpi_count"))
        .withColumn(
            "running_count", F.sum("kpi_count").over(kpi_window.orderBy("slab_no"))
        )
        .withColumn(
            "running_share",
            try_divide("running_count", F.sum("kpi_count").over(kpi_window)),
        )
    )


def kpi_decile_slabs(
    consumers: DataFrame, kpis: Sequence[str] = KPI_NAMES
) -> DataFrame:
    """Split each KPI into deciles by exact rank; tied values fall in the same decile."""
    counts = (
        finite_kpi_values(consumers, kpis)
        .groupBy("kpi_name", "kpi_value")
        .agg(count("*").alias("copies"))
    )
    sliced = add_range_slices(counts, ["kpi_name", "kpi_value"])
    ranked = add_weighted_ranks(
        sliced, ["kpi_name"], ["kpi_value"], "slice_no", "copies"
    )
    decile = expr("10 * weight_before div group_weight + 1").cast("int")
    return (
        ranked.groupBy("kpi_name", decile.alias("decile"))
        .agg(
            F.sum("copies").alias("kpi_count"),
            F.sum(col("kpi_value") * col("copies")).alias("kpi_sum"),
            F.min("kpi_value").alias("kpi_min"),
            F.max("kpi_value").alias("kpi_max"),
        )
        .withColumn("kpi_avg", col("kpi_sum") / col("kpi_count"))
    )


def approx_kpi_quantiles(
    consumers: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    kpis: Sequence[str] = KPI_NAMES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each KPI's percentiles in a single pass.

    Results are observed values with a relative rank error of at most about 1/``accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        finite_kpi_values(consumers, kpis)
        .groupBy("kpi_name")
        .agg(
            count("*").alias("kpi_count"),
            percentile_approx("kpi_value", probabilities, accuracy).alias("kpi_values"),
        )
    )
    requested_percentiles = create_literal_df(
        consumers.sparkSession,
        [
            (kpi, percentile, index)
            for kpi in kpis
            for index, percentile in enumerate(percentiles)
        ],
        "kpi_name string, percentile int, position int",
    )
    return requested_percentiles.join(estimates, "kpi_name", "left").select(
        "kpi_name",
        "percentile",
        coalesce("kpi_count", lit(0)).alias("kpi_count"),
        get("kpi_values", "position").alias("kpi_value"),
    )


def kpi_correlations(
    consumers: DataFrame, kpis: Sequence[str] = KPI_NAMES
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both KPIs are finite; null if either is constant."""
    pairs = [(index, *pair) for index, pair in enumerate(combinations(kpis, 2))]
    correlation = try_divide(
        covar_pop("x", "y"), population_stddev("x") * population_stddev("y")
    )
    pair_stats = (
        consumers.select(
            explode_rows(
                {"pair_no": index, "x": col(a), "y": col(b)} for index, a, b in pairs
            )
        )
        .where(is_finite("x") & is_finite("y"))
        .groupBy("pair_no")
        .agg(count("*").alias("row_count"), correlation.alias("correlation"))
    )
    pair_names = create_literal_df(
        consumers.sparkSession, pairs, "pair_no int, kpi_a string, kpi_b string"
    )
    return (
        pair_names.join(pair_stats, "pair_no", "left")
        .drop("pair_no")
        .fillna(0, ["row_count"])
    )
