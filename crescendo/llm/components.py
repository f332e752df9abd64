"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from crescendo.operators.skew import LookupTable
from crescendo.sources.storage import checkpoint


def connected_components(edge_list: DataFrame) -> LookupTable:
    """Label every node in a two-column edge list with the smallest node in its connected component.

    Returns a lookup of ``component`` by ``node``. Self-loops and edges with a null endpoint are ignored. Even a long
    chain converges in a logarithmic number of iterations. Each iteration only aggregates minima and joins them back,
    so the neighbors of a high-degree node are never collected.
    """
    valid_edges = edge_list.toDF("a", "b").where("a != b")
    edges = checkpoint(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while True:
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        num_smaller = count_if(col("low") < col("node"))
        num_larger = count_if(col("low") == col("node"))
        is_converged = (num_smaller == 0) | ((num_smaller == 1) & (num_larger == 0))
        components = endpoints.groupBy("node").agg(
            F.min("low").alias("component"), is_converged.alias("settled")
        )
        components = LookupTable(components, ["node"])
        if not components.rows.where("NOT settled").count():
            components.rows = components.rows.drop("settled")
            return components

        large_star = components.join(edges.withColumnRenamed("low", "node")).selectExpr(
            "high", "component AS low"
        )
        min_neighbors = LookupTable(
            large_star.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
        )
        small_star = min_neighbors.join(large_star).selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )
        edges = checkpoint(small_star.distinct())
