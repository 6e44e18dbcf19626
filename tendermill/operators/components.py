"""Connected components for graphs of any size and topology.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It converges in a logarithmic number of iterations even on a long chain, and the edge
count never grows. The neighbours of a high-degree node are only aggregated and joined, never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from tendermill.operators.joins import semi_join, lookup_join
from tendermill.sources.folders import CheckpointChain, materialize


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parent_df = edges_df.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    return lookup_join(edges_df, min_parent_df, ["parent"]).select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return lookup_join(edges_df, min_parent_df, ["node"], "inner").select(
        child.alias("node"), col("smallest").alias("parent")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "role", "end")
    degrees_df = endpoints_df.groupBy("end").agg(
        count_if(col("role") == "node").alias("parents"), count("*").alias("links")
    )
    return degrees_df.filter("parents > 0 AND links > 1").isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, identified by its minimum node.

    The minimum node itself is omitted, as are nodes that only have self-loops.
    """
    src_col, dst_col = edges_df.columns
    parents_df = edges_df.filter(col(src_col) != col(dst_col))
    parents_df = parents_df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    checkpoints = CheckpointChain("components")
    while True:
        parents_df = checkpoints.materialize(parents_df.distinct())
        if _is_star_forest(parents_df):
            return parents_df.withColumnRenamed("parent", "component")
        parents_df = _small_star(_large_star(parents_df))


def sparse_components(edges_df: DataFrame) -> DataFrame:
    """Run :func:`connected_components` on edges from a ``node`` to a smaller ``parent``, where few form chains.

    A root whose children have no other edges is already a complete component and skips the iterations.
    """
    edges_df = materialize(edges_df.distinct(), "links")
    endpoints = explode(array("node", "parent"))
    multi_edge_nodes_df = (
        edges_df.select(endpoints.alias("node"))
        .groupBy("node")
        .count()
        .filter("count > 1")
    )
    chained_df = semi_join(edges_df, multi_edge_nodes_df, ["node"]).select(
        endpoints.alias("parent"), lit(True).alias("chained")
    )
    edges_df = materialize(
        lookup_join(edges_df, chained_df.distinct(), ["parent"]), "links"
    )
    resolved_df = edges_df.filter(isnull("chained")).select(
        "node", col("parent").alias("component")
    )
    return resolved_df.unionByName(
        connected_components(edges_df.filter("chained").select("node", "parent"))
    )
