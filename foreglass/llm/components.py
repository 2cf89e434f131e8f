"""Distributed computation of a graph's connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, when

from foreglass.llm.tables import replicate_per_salt, salt, salt_bitmask


def connected_components(
    edges: DataFrame, materialise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the lowest node id in its component.

    ``edges`` has two integer columns. In each iteration, a node's parent is the minimum of itself and its neighbours.
    The edge to the parent is redirected to the grandparent (pointer jumping), and every other edge is relinked to the
    parents of its endpoints, until each component is a star graph. Path lengths halve in each iteration. Edges are
    salted to mitigate skew from high-degree nodes, and ``materialise`` truncates the lineage.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = edges.filter("high != low")
    while True:
        edges = edges.select("high", "low", salt("high", "low"))
        endpoints = edges.select(
            explode(array("high", "low")).alias("node"), "low", "salt"
        )
        min_max_aggs = F.min("low").alias("parent"), F.max("low").alias("most")
        parents = materialise(
            endpoints.groupBy("node").agg(*min_max_aggs, salt_bitmask())
        )
        # Check for convergence: in a star graph, all edges incident to a node share the same lower endpoint.
        if parents.filter(col("parent") != col("most")).count() == 0:
            return parents.filter(col("node") != col("parent")).select(
                "node", col("parent").alias("root")
            )
        for endpoint in ("high", "low"):
            lookup = replicate_per_salt(parents).select(
                col("node").alias(endpoint),
                "salt",
                col("parent").alias(f"above_{endpoint}"),
            )
            edges = edges.join(lookup, [endpoint, "salt"])
        new_src = when(col("above_high") == col("low"), col("high")).otherwise(
            col("above_high")
        )
        edges = edges.select(
            greatest(new_src, "above_low").alias("high"),
            least(new_src, "above_low").alias("low"),
        )
        edges = materialise(edges.filter("high != low"))
