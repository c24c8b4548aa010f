"""Exact top-k inner product search over all vectors for a given set of queries.

Vectors are hash-partitioned by id into shards, and queries into blocks, so that duplicate vectors are
distributed evenly. Each task searches one shard for one query block and emits only k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from playmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from playmart.llm.sorted_lists import SortedLists, cast_for_exact_arithmetic
from playmart.operators.partitioning import shuffle_partitions
from playmart.operators.ranking import top_per_group
from playmart.scratch import scratch_table

# Target number of vector components per shard or query block.
TILE_COMPONENTS = 500_000
# Number of query-vector pairs whose score bounds are held in memory at once.
BOUNDS_PER_BATCH = 250_000

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each `embedding` with floor(scale * x), returning `vec_id` and an integer-valued `vector`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector.
    """

    def quantize_component(component: Column) -> Column:
        # The built-in floor would clamp values outside the 64-bit range.
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled).cast("double")).otherwise(
            scaled
        )

    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    vectors = valid_embeddings.select(
        col("vec_id").cast("bigint"),
        transform("embedding", quantize_component).alias("vector"),
    )
    return scratch_table(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top matches per query, excluding itself, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. The score is the exact inner product, with ties
    broken by the smaller id. Shorter vectors are zero-padded. An empty input produces no rows, and a top
    score that overflows 64 bits raises an error.
    """
    num_shards, num_blocks = (
        _tile_count(df, tile_components) for df in (vectors, queries)
    )
    num_partitions = min(
        2 * num_shards * num_blocks, shuffle_partitions(vectors.sparkSession)
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        tile_columns = {
            bucket_col: pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int"),
            replica_col: explode(sequence(lit(0), lit(num_replicas - 1))),
        }
        replicated = df.select("vec_id", "vector").withColumns(tile_columns)
        return replicated.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    cogrouped = group_by_tile(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(group_by_tile(vectors, "shard", num_shards, "block", num_blocks))
    matches = cogrouped.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_matches = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _tile_count(vectors: DataFrame, tile_components: int) -> int:
    num_vectors, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(math.ceil(num_vectors * (dimensions or 1) / tile_components), 1)


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    dimensions = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    queries, vectors = cast_for_exact_arithmetic(
        _to_matrix(block["vector"], dimensions), _to_matrix(shard["vector"], dimensions)
    )

    # Search for k + 1 results, since a query may match itself.
    index = SortedLists(vectors)
    batch_size = BOUNDS_PER_BATCH // len(shard) + 1
    results = [
        index.search(queries[start : start + batch_size], k + 1)
        for start in range(0, len(block), batch_size)
    ]
    vec_ids = shard["vec_id"].to_numpy()[
        np.concatenate([result.positions for result in results])
    ]
    scores = np.concatenate([result.scores for result in results])
    query_ids = np.broadcast_to(block["vec_id"].to_numpy()[:, None], vec_ids.shape)
    non_self_mask = vec_ids != query_ids
    return pa.table(
        [
            query_ids[non_self_mask],
            vec_ids[non_self_mask],
            scores[non_self_mask].astype(np.int64),
        ],
        MATCH_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        offsets_to_segment_ids(lengths_to_offsets(lengths)), concat_ranges(0, lengths)
    ] = pc.list_flatten(vectors).to_numpy()
    return matrix
