"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the path length, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from cohortlens.operators.joins import skew_join
from cohortlens.workspace import materialise_as_parquet


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row."""
    directed_edges = materialise_as_parquet(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialise_as_parquet(
            _small_star(_large_star(directed_edges))
        )
    return directed_edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbour(edges), "node")
    # Keep the edge to the minimum neighbour and reconnect the other neighbours to that minimum.
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select("node", lit(True).alias("is_upper")).unionByName(
        edges.select(col("root").alias("node"), lit(False).alias("is_upper"))
    )
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("has_root"), count("*").alias("ends")
    )
    return node_degrees.filter(col("has_root") & (col("ends") > 1)).isEmpty()
