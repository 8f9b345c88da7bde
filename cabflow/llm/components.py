"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.hot_keys import join_skewed
from cabflow.sources.filesystem import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until each component is a star, which takes a logarithmic number of iterations in
    practice. A step needs only each node's minimum neighbour, which is partially aggregated before
    the shuffle, so no task has to collect all neighbours of a high-degree node.
    """
    edges = _materialize_edges(pairs)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges


def _materialize_edges(pairs: DataFrame) -> DataFrame:
    """Materialize distinct edges from larger ``node`` to smaller ``root``, dropping self-loops."""
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    return materialize(edges.filter("node != root").distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    return (
        join_skewed(edges, min_neighbours, "node")
        .select("root", "least")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("leads", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("leads").alias("leads"), F.count("*").alias("edges")
    )
    return degrees.filter("leads = 1 and edges > 1").count() == 0
