"""Connected components of a graph in which every node has at most one outgoing edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.operators.lookup import left_join_dimension
from crankwatch.sources.scratch import materialize


def find_pointer_components(pointers: DataFrame) -> DataFrame:
    """Label each ``node`` with the id of its connected ``component``, using pointer jumping.

    ``pointers`` has one row per ``node``, with a nullable ``target`` that need not have its own
    row. Every path in a component leads to the same cycle (a sink counts as a self-loop), so the
    cycle's minimum node serves as the component id.

    Each iteration doubles the path length and tracks the minimum node along it, so a chain of n
    nodes takes about log2(n) iterations. The loop converges when neither any path's minimum nor the
    number of distinct endpoints changes; at that point all endpoints lie on cycles.
    """
    targets = pointers.filter("target IS NOT NULL").selectExpr("target AS node")
    nodes = pointers.unionByName(targets, allowMissingColumns=True).groupBy("node")
    first_hop = F.coalesce(F.max("target"), "node").alias("reached")
    paths = materialize(nodes.agg(first_hop, F.col("node").alias("least")))
    while True:
        next_hops = paths.selectExpr(
            "node AS reached", "reached AS further", "least AS ahead"
        )
        paths = materialize(
            left_join_dimension(paths, next_hops, "reached").selectExpr(
                "node",
                "reached AS midway",
                "further AS reached",
                "least(least, ahead) AS least",
                "ahead AS component",
                "ahead < least AS changed",
            )
        )
        cycle_check = paths.selectExpr(
            "count(DISTINCT midway) = count(DISTINCT reached)"
        )
        if paths.filter("changed").isEmpty() and cycle_check.first()[0]:
            return paths.select("node", "component")
