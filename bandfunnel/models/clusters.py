"""Consumer segmentation by k-means clustering on all KPIs.

k-means needs several runs to avoid a poor local optimum, and MLlib supports neither restarts nor custom initial
centroids. Here all runs iterate together: each pass scans every consumer once and returns a few rows per run.
Initialization is greedy k-means++ over all consumers, so a small outlying cluster is found at any table size.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, lit, xxhash64

from bandfunnel.domain import KPI_NAMES
from bandfunnel.models.features import get_complete_profiles, scale_kpis

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each new centroid is the best of this many sampled candidates.
_NUM_CENTROID_CANDIDATES = 4

# Maps each run ID to its centroids.
_CentroidsByRun = Mapping[int, np.ndarray]


def consumer_kpi_clusters(
    consumers: DataFrame,
    segments: int = 5,
    num_runs: int = 10,
    tolerance: float = 0.01,
    max_passes: int = 300,
) -> DataFrame:
    """Assign a zero-based ``segment_id`` to each consumer who has all KPIs, by k-means on the scaled KPIs.

    The run with the lowest sum of squared distances is selected. A run has converged once at most the fraction
    ``tolerance`` of consumers is closer to another segment's mean than to their own, and no empty segment
    can be filled. Raises ``ArithmeticError`` if any run has not converged after ``max_passes``.
    """
    points = scale_kpis(get_complete_profiles(consumers))
    initial_centroids = _initialize_centroids(
        points, dict.fromkeys(range(num_runs), np.empty((0, len(KPI_NAMES)))), segments
    )
    if not len(initial_centroids[0]):
        return points.select("consumer_id", lit(0).alias("segment_id"))
    _, centroids = min(
        _run_lloyd(points, initial_centroids, tolerance, max_passes),
        key=lambda result: result[0],
    )

    def squared_distance(centroid: list[float]) -> Column:
        offsets = [
            col(kpi) - value for kpi, value in zip(KPI_NAMES, centroid, strict=True)
        ]
        return sum(offset * offset for offset in offsets)

    with_distances = points.withColumn(
        "gaps", array(*map(squared_distance, centroids.tolist()))
    )
    nearest = array_position("gaps", array_min("gaps")).cast("int") - 1
    return with_distances.select("consumer_id", nearest.alias("segment_id"))


def _initialize_centroids(
    points: DataFrame, centroids: _CentroidsByRun, segments: int
) -> _CentroidsByRun:
    """Add centroids to each run until it has ``segments`` of them or every point is a centroid."""
    initialized = dict(centroids)
    while centroids := {
        run: initialized[run] for run in centroids if len(initialized[run]) < segments
    }:
        centroids = _add_next_centroid(points, centroids)
        initialized |= centroids
    return initialized


def _add_next_centroid(
    points: DataFrame, centroids: _CentroidsByRun
) -> _CentroidsByRun:
    """Sample candidates weighted by squared distance to the nearest centroid, and add the lowest-cost one."""

    def min_squared_distances(run: int, values: np.ndarray) -> np.ndarray:
        return _squared_distances(values, centroids[run]).min(axis=0, initial=np.inf)

    def sample_candidates(
        run: int, values: np.ndarray, hashes: np.ndarray
    ) -> Iterator[list[float]]:
        # Weighted sampling: draw an exponential key per point, with its weight as the rate, and take the smallest.
        weights = (
            min_squared_distances(run, values)
            if len(centroids[run])
            else np.ones(len(hashes))
        )
        for trial in range(_NUM_CENTROID_CANDIDATES if len(centroids[run]) else 1):
            exponentials = -np.log(
                _hash_to_uniform(hashes, (run, len(centroids[run]), trial))
            )
            keys = np.divide(
                exponentials,
                weights,
                out=np.full(len(hashes), np.inf),
                where=weights > 0,
            )
            yield [keys.min(), *values[:, keys.argmin()]]

    samples = _aggregate_points(points, centroids, sample_candidates, F.min("figures"))
    candidates = {
        run: sample[:, 1:]
        for run, sample in samples.items()
        if np.isfinite(sample[0, 0])
    }
    if not candidates:
        return {}

    def compute_costs(run: int, values: np.ndarray, _: np.ndarray) -> np.ndarray:
        return np.minimum(
            min_squared_distances(run, values),
            _squared_distances(values, candidates[run]),
        ).sum(axis=1, keepdims=True)

    costs = _aggregate_points(points, candidates, compute_costs, _sums(1))
    return {
        run: np.vstack([centroids[run], candidates[run][costs[run].argmin()]])
        for run in candidates
    }


def _run_lloyd(
    points: DataFrame, centroids: _CentroidsByRun, tolerance: float, max_passes: int
) -> list[tuple[float, np.ndarray]]:
    """Run Lloyd's algorithm and return each run's cost and centroids at convergence."""
    results, previous, centroids = [], {}, dict(centroids)

    def compute_cluster_stats(
        run: int, values: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        distances = _squared_distances(values, centroids[run])
        labels = distances.argmin(axis=0)
        previous_labels = (
            _squared_distances(values, previous[run]).argmin(axis=0)
            if run in previous
            else labels
        )
        point_stats = [
            None,
            labels != previous_labels,
            distances[previous_labels, np.arange(len(labels))],
            *values,
        ]
        return np.column_stack(
            [np.bincount(labels, weights, len(distances)) for weights in point_stats]
        )

    for _ in range(max_passes):
        for run, totals in _aggregate_points(
            points, centroids, compute_cluster_stats, _sums(3 + len(KPI_NAMES))
        ).items():
            sizes, reassigned, costs = totals[:, :3].T
            # The centroids are the means of the previous segments, so few reassignments mean those had converged.
            if run in previous and reassigned.sum() <= tolerance * sizes.sum():
                results.append((costs.sum(), previous[run]))
                del centroids[run]
            elif sizes.all():
                previous[run], centroids[run] = (
                    centroids[run],
                    totals[:, 3:] / sizes[:, None],
                )
            else:
                previous.pop(run, None)
                centroids |= _initialize_centroids(
                    points, {run: centroids[run][sizes > 0]}, len(sizes)
                )
        if not centroids:
            return results
    raise ArithmeticError(
        f"{len(centroids)} of the k-means starts had not settled after {max_passes} passes"
    )


def _aggregate_points(
    points: DataFrame,
    runs: Iterable[int],
    compute_stats: Callable[[int, np.ndarray, np.ndarray], Iterable[Iterable[float]]],
    agg_expr: Column,
) -> dict[int, np.ndarray]:
    """For each run, apply ``compute_stats`` to every batch of points and merge the rows with ``agg_expr``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values, hashes = np.array(batch.columns[1:]), batch.column(
                0
            ).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_pylist(
                [
                    {"start": run, "row": row, "figures": stats}
                    for run in runs
                    for row, stats in enumerate(compute_stats(run, values, hashes))
                ]
            )

    hashed = points.select(xxhash64("consumer_id").alias("id_hash"), *KPI_NAMES)
    batch_stats = hashed.mapInArrow(
        process_batches, "start bigint, row bigint, figures array<double>"
    )
    stats_by_run = defaultdict(list)
    for run, _, stats in sorted(
        batch_stats.groupBy("start", "row").agg(agg_expr).collect()
    ):
        stats_by_run[run].append(stats)
    return {run: np.array(stats) for run, stats in stats_by_run.items()}


def _sums(length: int) -> Column:
    return array(*[F.sum(col("figures")[index]) for index in range(length)])


def _squared_distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances of shape (centroids, points), given ``values`` of shape (KPIs, points)."""
    return sum(
        (coords - centroid_coords[:, None]) ** 2
        for coords, centroid_coords in zip(values, centroids.T, strict=True)
    )


def _hash_to_uniform(hashes: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Map each hash to a uniform value in (0, 1), deterministically across tasks and retries."""
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=2, dtype=np.uint64
    ):
        hashes = (hashes ^ (hashes >> 32)) * (multiplier | 1)
    return ((hashes >> 12) + 0.5) / 2**52
