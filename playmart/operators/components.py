"""Connected components by alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of a path, and the number of edges never grows.
Edges are always directed from the larger `node` to the smaller `other`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from playmart.functions.columns import explode_symmetric_pair
from playmart.operators.joins import lookup_join
from playmart.scratch import scratch_table


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each node in `undirected_edges` (`node`, `other`) to the smallest node of its `component`.

    The smallest node itself and isolated nodes are omitted from the result.
    """
    ordered_endpoints = (
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    edges = scratch_table(
        undirected_edges.filter("node != other").select(*ordered_endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch_table(_small_star(scratch_table(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "other")
    joined = lookup_join(edges, min_neighbours, ["other"], "left")
    return joined.select("node", coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    other = col("other")
    smallest = col("smallest")
    source_node = when(other == smallest, col("node")).otherwise(other)
    joined = lookup_join(edges, _smallest_neighbours(edges), ["node"])
    return joined.select(source_node.alias("node"), smallest.alias("other")).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    symmetric_edges = edges.select(explode_symmetric_pair("node", "other"))
    nodes = symmetric_edges.groupBy("node").agg(
        count("*").alias("edges"), F.min("other").alias("smallest")
    )
    return nodes.filter("edges > 1 AND smallest < node").isEmpty()
