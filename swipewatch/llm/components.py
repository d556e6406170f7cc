"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.lookup import look_up
from swipewatch.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component. Roots get no row of their own.

    ``pairs`` is an undirected edge list with two node id columns; edges with a null endpoint are ignored. The number
    of iterations is logarithmic in the longest path, and no step collects a node's neighbours into a single task.
    """
    edges = materialize(_orient_edges(pairs))
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``neighbour``, dropping self-loops and duplicates."""
    edges = pairs.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("neighbour"),
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("neighbour")).toDF("neighbour", "smallest")
    )
    joined = look_up(edges, min_neighbours, ["neighbour"], ["node"], "left")
    return joined.select("node", F.coalesce("smallest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    joined = look_up(edges, min_neighbours, ["node"], ["neighbour"], "inner")
    source_node = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return _orient_edges(joined.select(source_node, "smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_smaller"), F.count("*").alias("degree")
    )
    return degrees.filter("has_smaller = 1 AND degree > 1").count() == 0
