"""An exact nearest-neighbour join between two large sets of points.

A k-d tree built on a sample partitions the space into cells with similar candidate counts. Each query searches
its own cell, which bounds the distance to its neighbours, and then only the other cells within that distance.
A cell with many queries is sharded across several tasks.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bandfunnel.models import kdtree
from bandfunnel.models.kdtree import KdTree, find_k_nearest
from bandfunnel.operators.running import top_n_per_group
from bandfunnel.sources.scratch import checkpoint_to_shared_storage
from bandfunnel.sources.tables import create_literal_df

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These cap the size of the sample, the tree and the cell table. Larger inputs get larger cells instead.
_MAX_CELLS = 50_000
_SAMPLE_PER_CELL = 32


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, cell_size: int = 16_384
) -> DataFrame:
    """Find each query's ``count`` nearest candidates by Euclidean distance, breaking ties by the smaller id.

    Args:
        queries: A unique string ``id`` and a ``point``, an array of finite doubles.
        candidates: Same schema as ``queries``.
        cell_size: Approximate number of candidates, and of queries, that one search holds in memory.

    Returns:
        ``id``, ``place`` (one-based rank), ``neighbour_id`` and ``distance``.
    """
    # Among candidates with identical coordinates, only the first ``count`` by id can appear in the result.
    candidates = checkpoint_to_shared_storage(
        top_n_per_group(candidates, ["point"], ["id"], count).drop("place")
    )
    candidate_count = candidates.count()
    if candidate_count == 0:
        return create_literal_df(
            queries.sparkSession,
            [],
            "id string, place int, neighbour_id string, distance double",
        )
    cell_size = max(cell_size, candidate_count // _MAX_CELLS)
    tree = _build_partition_tree(candidates, count, cell_size)

    @arrow_udf("bigint")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(tree.home_leaves(_to_matrix(points)))

    @arrow_udf("array<bigint>")
    def find_nearby_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
        rows, cells = tree.other_leaves(_to_matrix(points), radii.to_numpy())
        return _to_list_array(rows, cells, len(points))

    candidates = candidates.withColumn("cell", assign_cell("point"))
    initial_probes = queries.withColumns(
        {"cell": assign_cell("point"), "radius": lit(np.inf)}
    )
    neighbours = _search_cells(initial_probes, candidates, count, cell_size)
    if len(tree.axis) > 1:
        neighbours = checkpoint_to_shared_storage(neighbours)
        radius = coalesce(get("distances", count - 1), lit(np.inf))
        nearby_probes = neighbours.withColumn("radius", radius).withColumn(
            "cell", explode(find_nearby_cells("point", "radius"))
        )
        neighbours = neighbours.unionByName(
            _search_cells(nearby_probes, candidates, count, cell_size)
        )

    pairs = neighbours.select(
        "id",
        inline(arrays_zip("neighbour_ids", "distances")).alias(
            "neighbour_id", "distance"
        ),
    )
    ranked = top_n_per_group(pairs, ["id"], ["distance", "neighbour_id"], count)
    return ranked.select("id", "place", "neighbour_id", "distance")


def _build_partition_tree(
    candidates: DataFrame, count: int, rows_per_cell: int
) -> KdTree:
    """Build the cell boundaries from a sample. They only balance the load and do not affect the result."""
    sample_per_cell = max(min(_SAMPLE_PER_CELL, rows_per_cell), 2 * count)
    sample = (
        candidates.select("point")
        .sample(min(1.0, sample_per_cell / rows_per_cell), seed=0)
        .toArrow()
    )
    return KdTree(_to_matrix(sample["point"].combine_chunks()), count, sample_per_cell)


def _search_cells(
    probes: DataFrame, candidates: DataFrame, count: int, probes_per_shard: int
) -> DataFrame:
    """For each probe, find the nearest candidates in its ``cell`` within its ``radius``."""

    def search_cell(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("id")
        rows, matches, distances = find_k_nearest(
            _to_matrix(probe_table["point"].combine_chunks()),
            probe_table["radius"].to_numpy(),
            _to_matrix(candidate_table["point"].combine_chunks()),
            count,
        )
        ids = _to_list_array(
            rows, candidate_table["id"].combine_chunks().take(matches), len(probe_table)
        )
        points = probe_table["point"].cast(pa.list_(pa.float64()))
        return pa.table(
            [
                probe_table["id"],
                points,
                ids,
                _to_list_array(rows, distances, len(probe_table)),
            ],
            names=list(schema),
        )

    schema = {
        "id": "string",
        "point": "array<double>",
        "neighbour_ids": "array<string>",
        "distances": "array<double>",
    }
    # One row per cell, so _MAX_CELLS bounds this broadcast.
    shard_counts = broadcast(
        probes.groupBy("cell").agg(
            ceil(F.count("*") / probes_per_shard).alias("shards")
        )
    )
    point = col("point").cast(schema["point"])
    sharded_probes = probes.join(shard_counts, "cell").select(
        "cell", pmod(xxhash64("id"), "shards").alias("shard"), "id", point, "radius"
    )
    replicated = candidates.join(shard_counts, "cell").select(
        "cell", explode(sequence(lit(0), col("shards") - 1)).alias("shard"), "id", point
    )
    cogrouped = sharded_probes.groupBy("cell", "shard").cogroup(
        replicated.toDF(*replicated.columns).groupBy("cell", "shard")
    )
    return cogrouped.applyInArrow(search_cell, ", ".join(map(" ".join, schema.items())))


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1 if len(points) else 0)


def _to_list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, length: int
) -> pa.Array:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(length + 1)), values
    )
