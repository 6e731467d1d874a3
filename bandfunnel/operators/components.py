"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, so long chains are handled efficiently, and the
number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from bandfunnel.functions.columns import explode_rows
from bandfunnel.operators.skew import salted_join
from bandfunnel.sources.scratch import checkpoint_to_shared_storage


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the smallest node in its component."""
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = checkpoint_to_shared_storage(edges.where(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = checkpoint_to_shared_storage(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest of that node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    # Salt the join to handle skew: most edges of a large component soon point to one node.
    return salted_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    new_edges = edges.join(_find_min_neighbours(edges), "high").select(
        high.alias("high"), col("smallest").alias("low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        explode_rows(
            [
                {"node": col("high"), "points": True},
                {"node": col("low"), "points": False},
            ]
        )
    )
    has_extra_edges = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
