"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize_and_clean_shuffle


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node as ``root``; root nodes are omitted.

    Each edge has a ``node`` and a smaller ``root``, so the result is also an edge list. Each
    iteration hooks a node and its other neighbours to its smallest neighbour, then does one step of
    pointer jumping. The iteration count is logarithmic in the longest path. Skew from edges sharing
    a root occurs only on the left side of a join, where adaptive query execution can split it.
    """
    edges_df = edges_df.select("node", "root").filter("root < node")
    while True:
        min_roots_df = materialize_and_clean_shuffle(
            edges_df.groupBy("node").agg(F.min("root").alias("least"))
        )
        hooked_df = edges_df.join(min_roots_df, "node").selectExpr(
            "if(root = least, node, root) AS node",
            "least AS root",
            "root != least AS moved",
        )
        compressed_df = hooked_df.join(
            min_roots_df.toDF("root", "above"), "root", "left"
        ).selectExpr(
            "node",
            "coalesce(above, root) AS root",
            "moved OR above IS NOT NULL AS moved",
        )
        edges_df = materialize_and_clean_shuffle(
            compressed_df.groupBy("node", "root").agg(F.bool_or("moved").alias("moved"))
        )
        if edges_df.filter("moved").count() == 0:
            return edges_df.drop("moved")
