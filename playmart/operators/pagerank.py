"""Weighted PageRank by power iteration.

The edges are partitioned by source once and cached. Each iteration shuffles only the scores, which
are partially aggregated per target on the map side.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import task_count
from playmart.scratch import materialize, materialize_with_metrics, scratch_table

# A node whose out-degree exceeds this has its edges salted across several tasks.
SLICE_EDGES = 100_000
_STEPS_PER_CHECKPOINT = 6


class _Partitioning(NamedTuple):
    """Co-partitioning of edges and scores for their join. Rows already partitioned this way are not reshuffled."""

    partitions: int
    keys: list[str]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.partitions, *self.keys)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_steps: int = 600,
    slice_edges: int = SLICE_EDGES,
) -> DataFrame:
    """Compute the `score` of each `node`, iterating until the largest relative change is below `tolerance`.

    `edges` has `node`, `target` and `weight`, and is read several times. Every node must occur in
    `node`; a null `target` declares a node without adding an edge. Scores sum to 1.
    """
    outflow, score = col("outflow"), col("score")
    node_stats = edges.groupBy("node").agg(
        F.sum(when(isnotnull("target"), col("weight"))).alias("outflow"),
        ceil(count("*") / slice_edges).alias("slices"),
    )
    nodes, graph_stats = materialize_with_metrics(
        scratch_table,
        node_stats,
        nodes=count("*"),
        dead_ends=count_if(outflow.isNull()),
        slices=F.max("slices"),
    )
    if not graph_stats["nodes"]:
        return nodes.select("node", lit(0.0).alias("score"))

    partitioning = _Partitioning(
        task_count(edges), ["node", "slice"] if graph_stats["slices"] > 1 else ["node"]
    )
    links = partitioning.apply(_links(edges, nodes)).persist()
    scores = nodes.withColumn("score", lit(1 / graph_stats["nodes"]))
    dangling_mass = graph_stats["dead_ends"] / graph_stats["nodes"]
    try:
        for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
            # The mass on dangling nodes is refreshed only at checkpoints, which does not change the fixed point.
            teleport = (1 - damping + damping * dangling_mass) / graph_stats["nodes"]
            scores, metrics = materialize_with_metrics(
                materialize,
                _walk(scores, links, partitioning, damping, teleport),
                total=F.sum(score),
                stranded=F.sum(when(col("is_dead_end"), score).otherwise(0)),
                change=F.max(F.abs(score - col("previous")) / score),
            )
            scores = scores.withColumn("score", score / metrics["total"])
            dangling_mass = metrics["stranded"] / metrics["total"]
            if max(metrics["change"], abs(metrics["total"] - 1)) < tolerance:
                return scores.select("node", "score")
    finally:
        links.unpersist()
    raise RuntimeError(f"PageRank did not converge in {max_steps} steps")


def _links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Normalize weights to transition probabilities, and add a zero-weight self-loop to carry each node's state."""
    transitions = lookup_join(
        edges.filter("target IS NOT NULL"), nodes, ["node"]
    ).select(
        "node",
        "target",
        pmod(xxhash64("target"), "slices").alias("slice"),
        (col("weight") / col("outflow")).alias("share"),
    )
    self_loops = nodes.select(
        "node",
        col("node").alias("target"),
        lit(0).alias("slice"),
        lit(0.0).alias("share"),
        col("slices").alias("own_slices"),
        isnull("outflow").alias("own_dead_end"),
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _walk(
    scores: DataFrame,
    links: DataFrame,
    partitioning: _Partitioning,
    damping: float,
    teleport: float,
) -> DataFrame:
    """Run the iterations up to the next checkpoint. `previous` is the score before the last iteration."""
    slice_id = explode(sequence(lit(0), col("slices") - 1))
    aggregations = [
        (teleport + damping * F.sum(col("score") * col("share"))).alias("score"),
        F.max(when(isnotnull("own_slices"), col("score"))).alias("previous"),
        F.max("own_slices").alias("slices"),
        F.max("own_dead_end").alias("is_dead_end"),
    ]
    for _ in range(_STEPS_PER_CHECKPOINT):
        keyed_scores = (
            scores.withColumn("slice", slice_id)
            if "slice" in partitioning.keys
            else scores
        )
        partitioned_scores = partitioning.apply(
            keyed_scores.select(*partitioning.keys, "score")
        ).hint("shuffle_hash")
        scores = (
            links.join(partitioned_scores, partitioning.keys)
            .groupBy("target")
            .agg(*aggregations)
            .withColumnRenamed("target", "node")
        )
    return scores
