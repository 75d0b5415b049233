"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    when,
)

from bookwright.operators.skew import salted_join
from bookwright.operators.sliced_window import SlicedWindow, min_before
from bookwright.session import materialize, scratch_tables


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every component is a star.

    In a star, each child has exactly one parent, and that parent has no parent of its own.
    """
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("ends")
    )
    violates_star = (col("parents") > 0) & (col("ends") > 1)
    edge_count, violation_count = degrees.agg(
        F.sum("parents"), count_if(violates_star)
    ).first()
    return edge_count or 0, violation_count == 0


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_join(edges, min_parents, ["parent"], "node", "left", edge_count)
    return joined.select(
        "node", coalesce("grandparent", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Keep each node's edge to its smallest parent, and link its other parents to that one."""
    window = SlicedWindow(edges, ["node"], ["parent"], edge_count)
    scanned = window.scan(edges, smaller=min_before(col("parent")))
    return scanned.select(
        when(col("smaller").isNull(), col("node"))
        .otherwise(col("parent"))
        .alias("node"),
        coalesce("smaller", "parent").alias("parent"),
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with ``component``, the smallest node ID in its component.

    ``edges`` must have ``node`` and ``parent`` columns, with ``parent < node``.
    """
    with scratch_tables(edges.sparkSession, "edges") as checkpoint:
        while True:
            edges = checkpoint(edges)
            edge_count, has_converged = _check_convergence(edges)
            if has_converged:
                break
            edges = _small_star(_large_star(edges, edge_count), edge_count)
        roots = edges.select(col("parent").alias("node"), "parent").distinct()
        components = edges.unionByName(roots).withColumnRenamed("parent", "component")
        return materialize(components, "components")
