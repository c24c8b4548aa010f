"""Exact top-k maximum inner product search between two large sets of non-negative vectors.

Items are sharded by descending norm, as in Teflioudi, Gemulla and Mykytiuk, "LEMP" (SIGMOD 2015). The first shard
gives each query a lower bound on its top-k scores, and shards that cannot beat this threshold are pruned.
Each shard is scored against its queries in tiles of bounded size, and each tile emits only its local top-k pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import task_count
from playmart.operators.ranking import number_rows, top_per_group
from playmart.scratch import scratch_table

FIRST_SHELF_ITEMS = 8_192
SHELF_ITEMS = 65_536
# Block size for matrix multiplication within a tile: this many queries by this many items.
STEP = 512
# Summation order changes a floating-point sum of non-negative terms by less than this factor.
_ROUNDING_MARGIN = 1 + 1e-9


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    dimensions: int,
    count: int,
) -> DataFrame:
    """Return the top `count` `item`s per `seeker` (query id) with `score` and `rank`. Ties go to the smaller item id.

    `queries` and `items` each have a unique id and a `vector`. The (`seeker`, `item`) pairs in `excluded` are
    skipped. If the bounds prune nothing, every pair is scored.
    """
    sharded_items = _assign_item_shards(items, dimensions)
    axis_maxima = array(*(F.max(col("vector")[axis]) for axis in range(dimensions)))
    shard_bounds = sharded_items.groupBy("shelf").agg(
        F.max("length"), axis_maxima, F.min("number")
    )
    shard_bounds = scratch_table(
        shard_bounds.toDF("shelf", "longest", "tops", "first_number")
    )
    excluded_positions = lookup_join(
        excluded, sharded_items.select("item", "shelf", "position"), ["item"]
    )
    exclusions = scratch_table(
        excluded_positions.groupBy("seeker", "shelf").agg(
            collect_list("position").alias("barred")
        )
    )
    num_tasks = max(task_count(queries), task_count(sharded_items))

    def search_shards(probes: DataFrame, queries_per_tile: int) -> DataFrame:
        tile_counts = probes.groupBy("shelf").agg(
            ceil(F.count("*") / queries_per_tile).alias("tiles")
        )
        tile_counts = broadcast(scratch_table(tile_counts))
        tile_keys = ("shelf", "tile")
        tile_queries = probes.select(
            "seeker", "vector", "floor", "floor_number", "shelf"
        )
        tile_queries = tile_queries.join(exclusions, ["seeker", "shelf"], "left").join(
            tile_counts, "shelf"
        )
        tile_queries = tile_queries.withColumn(
            "tile", pmod(xxhash64("seeker"), "tiles")
        )
        tile_items = sharded_items.join(tile_counts, "shelf").withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )
        left, right = (
            side.toDF(*side.columns)
            .repartition(num_tasks, *tile_keys)
            .groupBy(*tile_keys)
            for side in (tile_queries, tile_items)
        )
        dtypes = dict(excluded.dtypes)
        output_schema = f"seeker {dtypes['seeker']}, item {dtypes['item']}, number bigint, score double"
        return left.cogroup(right).applyInArrow(
            partial(_search_tile, count), output_schema
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, ["seeker"], [desc("score"), "number"], count)

    default_threshold = {"floor": -1.0, "floor_number": 0}
    initial_probes = queries.withColumns(
        {name: lit(value) for name, value in (default_threshold | {"shelf": 0}).items()}
    )
    initial_top_k = scratch_table(
        select_top_k(search_shards(initial_probes, FIRST_SHELF_ITEMS))
    )
    if (remaining_shards := shard_bounds.filter("shelf > 0")).isEmpty():
        return initial_top_k

    thresholds = initial_top_k.filter(col("rank") == count).selectExpr(
        "seeker", "score AS floor", "number AS floor_number"
    )
    upper_bound = (
        least(
            _l2_norm(dimensions) * col("longest"),
            _dot_product("vector", "tops", dimensions),
        )
        * _ROUNDING_MARGIN
    )
    probes = (
        queries.join(thresholds, "seeker", "left")
        .fillna(default_threshold)
        .crossJoin(broadcast(remaining_shards))
    )
    probes = probes.filter(
        _outranks_threshold(
            upper_bound, col("first_number"), col("floor"), col("floor_number")
        )
    )
    return select_top_k(
        initial_top_k.drop("rank").unionByName(search_shards(probes, SHELF_ITEMS))
    )


def _assign_item_shards(items: DataFrame, dimensions: int) -> DataFrame:
    """Assign each item a `number` in id order, a sort `position` and a shard (`shelf`).

    The smallest ids sort ahead of the largest norms, because they win the tie-break when all items score equally.
    """
    numbered = number_rows(items, ["item"], "number").withColumn(
        "length", _l2_norm(dimensions)
    )
    sorted_items = number_rows(
        numbered, [col("number") >= STEP, desc("length"), "number"], "position"
    )
    shard = F.floor((col("position") + (SHELF_ITEMS - FIRST_SHELF_ITEMS)) / SHELF_ITEMS)
    return scratch_table(sorted_items.withColumn("shelf", shard.cast("int")))


def _dot_product(left: str, right: str, dimensions: int) -> Column:
    return expr(
        " + ".join(
            f"double({left}[{axis}]) * {right}[{axis}]" for axis in range(dimensions)
        )
    )


def _l2_norm(dimensions: int) -> Column:
    return sqrt(_dot_product("vector", "vector", dimensions))


def _outranks_threshold(score, number, floor, floor_number):
    """Return whether an item outranks the one that set the threshold. Accepts NumPy arrays or Spark columns."""
    return (score > floor) | ((score == floor) & (number < floor_number))


def _search_tile(count: int, visitors: pa.Table, stock: pa.Table) -> pa.Table:
    """For each query in `visitors`, return the top `count` items of the shard `stock` that beat its threshold."""
    stock = stock.sort_by("position")
    numbers = stock["number"].to_numpy()
    item_norms = stock["length"].to_numpy()
    items = (
        pc.list_flatten(stock["vector"])
        .to_numpy()
        .astype(float)
        .reshape(len(stock), -1)
    )
    queries = (
        pc.list_flatten(visitors["vector"])
        .to_numpy()
        .astype(float)
        .reshape(-1, items.shape[1])
    )
    query_norms = np.linalg.norm(queries, axis=1)
    exclusion_queries = pc.list_parent_indices(visitors["barred"]).to_numpy()
    exclusion_items = (
        pc.list_flatten(visitors["barred"]).to_numpy() - stock["position"][0].as_py()
    )

    # Initialize each top-k list with the query's threshold, using -1 as a sentinel index.
    top_k = np.empty(
        (len(visitors), count),
        [("score", float), ("number", np.int64), ("index", np.int64)],
    )
    top_k["score"], top_k["number"] = (
        visitors[name].to_numpy()[:, None] for name in ("floor", "floor_number")
    )
    top_k["index"] = -1
    floor = top_k["score"][:, -1]
    floor_number = top_k["number"][:, -1]

    for start in range(0, len(items), STEP):
        block = slice(start, start + STEP)
        exclusions = np.flatnonzero(
            (exclusion_items >= start) & (exclusion_items < start + STEP)
        )
        upper_bound = (
            np.minimum(
                query_norms * item_norms[block].max(),
                queries @ items[block].max(axis=0),
            )
            * _ROUNDING_MARGIN
        )
        active_queries = np.flatnonzero(
            _outranks_threshold(upper_bound, numbers[block].min(), floor, floor_number)
        )
        for batch in (
            active_queries[offset : offset + STEP]
            for offset in range(0, len(active_queries), STEP)
        ):
            approx_scores = queries[batch] @ items[block].T
            batch_exclusions = exclusions[np.isin(exclusion_queries[exclusions], batch)]
            approx_scores[
                np.searchsorted(batch, exclusion_queries[batch_exclusions]),
                exclusion_items[batch_exclusions] - start,
            ] = -np.inf
            rows, columns = _find_top_candidates(
                approx_scores, numbers[block], floor[batch], floor_number[batch], count
            )
            query_indices, item_indices = batch[rows], columns + start
            # Sum axis by axis so that equal vectors get identical scores regardless of their position.
            scores = sum(
                queries[query_indices, axis] * items[item_indices, axis]
                for axis in range(items.shape[1])
            )
            _merge(
                top_k,
                query_indices,
                np.rec.fromarrays(
                    [scores, numbers[item_indices], item_indices], top_k.dtype
                ),
            )

    is_match = top_k["index"] >= 0
    query_indices, matches = (
        visitors["seeker"].take(np.nonzero(is_match)[0]),
        top_k[is_match],
    )
    item_ids = stock["item"].take(matches["index"])
    return pa.table(
        {
            "seeker": query_indices,
            "item": item_ids,
            "number": matches["number"],
            "score": matches["score"],
        }
    )


def _find_top_candidates(
    approx_scores: np.ndarray,
    numbers: np.ndarray,
    floor: np.ndarray,
    floor_number: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `count` scores that beat its threshold, allowing for rounding error."""
    rows = np.flatnonzero(approx_scores.max(axis=1) * _ROUNDING_MARGIN >= floor)
    upper_bounds = approx_scores[rows] * _ROUNDING_MARGIN
    kth = -min(count, len(numbers))
    is_top_k = upper_bounds >= np.partition(approx_scores[rows], kth, axis=1)[:, [kth]]
    row_offsets, columns = np.nonzero(
        is_top_k
        & _outranks_threshold(
            upper_bounds, numbers, floor[rows, None], floor_number[rows, None]
        )
    )
    return rows[row_offsets], columns


def _merge(
    top_k: np.ndarray, query_indices: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge `candidates` into the fixed-length `top_k` lists at `query_indices`, in place."""
    affected = np.unique(query_indices)
    count = top_k.shape[1]
    query_indices = np.append(np.repeat(affected, count), query_indices)
    candidates = np.append(top_k[affected], candidates)
    order = np.lexsort((candidates["number"], -candidates["score"], query_indices))
    top_k[affected] = candidates[
        order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(count)
        ]
    ]
