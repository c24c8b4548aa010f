"""Code length corrections for rare contexts, which are not replicated to every task.

Every suffix of a frequent context is also frequent. All rare contexts of an n-gram therefore end in the shortest
one, its root, and the nodes under that root are sufficient to encode the n-gram. Nodes and n-grams are
co-partitioned by root. They are shuffled as compressed payloads, since one row each would be larger than the text.
Corrections for the most common of these n-grams are computed once, before any text is processed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
)

from playmart.llm.arrays import list_array, find_run_starts, splitmix64_hash
from playmart.llm.frequent import filter_most_frequent
from playmart.llm.ppm import ContextTree, lookup_sorted, get_node_id
from playmart.operators.frames import literal_rows
from playmart.operators.partitioning import estimated_bytes
from playmart.scratch import scratch_table

PAYLOAD_SCHEMA = "shard int, data binary"
NODES_PER_SHARD = 1_000_000
# Target bytes of n-grams per task. Each shard is replicated to enough tasks to stay near this size.
TASK_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Shards:
    """Partitions contexts that are not in the sorted `frequent` array into `count` shards."""

    frequent: np.ndarray
    order: int
    count: int

    @classmethod
    def beyond(cls, trees: Sequence[ContextTree], order: int, num_nodes: int) -> Shards:
        frequent = np.unique(np.concatenate([tree.nodes >> 8 for tree in trees]))
        num_rare_nodes = num_nodes - sum(len(tree.nodes) for tree in trees)
        return cls(frequent, order, max(math.ceil(num_rare_nodes / NODES_PER_SHARD), 1))

    def of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the shard id of each node, or -1 if its context is frequent."""
        shards = np.full(len(nodes), -1, np.int32)
        unassigned = np.flatnonzero(~lookup_sorted(self.frequent, nodes >> 8)[1])
        for length in range(1, self.order + 1):
            contexts = get_node_id(nodes[unassigned] >> 8, length)
            is_root = ~lookup_sorted(self.frequent, contexts)[1]
            shards[unassigned[is_root]] = (
                splitmix64_hash(contexts[is_root]) % self.count
            )
            unassigned = unassigned[~is_root]
        return shards


def pack_shard_payloads(
    shards: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Pack integer columns into one `PAYLOAD_SCHEMA` row per shard, skipping rows with shard id -1."""
    indices = np.flatnonzero(shards >= 0)
    indices = indices[np.lexsort((keys[indices], shards[indices]))]
    starts = find_run_starts(shards[indices])
    data = [
        _pack(keys[rows], *(column[rows] for column in values))
        for rows in np.split(indices, starts)[1:]
    ]
    return pa.record_batch(
        {"shard": shards[indices[starts]], "data": pa.array(data, pa.binary())}
    )


def sum_corrections(
    texts: DataFrame, nodes: DataFrame, trees: dict[str, ContextTree], shards: Shards
) -> DataFrame:
    """Return, per `row`, the `bits` that the full set of `nodes` adds to its code lengths under `trees`.

    The `parcels` column of `texts` holds packed n-grams, each with the offset from that `row` to the row it
    occurs in. Rows that need no correction are omitted.
    """
    target_tasks = max(
        estimated_bytes(texts) / TASK_BYTES,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_replicas = math.ceil(target_tasks / shards.count)
    node_payloads = nodes.mapInArrow(
        partial(_pack_nodes, shards, list(trees)), PAYLOAD_SCHEMA
    )
    node_payloads = node_payloads.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    ngram_payloads = texts.select(
        "row", pmod(F.hash("row"), lit(num_replicas)).alias("copy"), inline("parcels")
    )
    return (
        ngram_payloads.unionByName(node_payloads, allowMissingColumns=True)
        .repartitionById(
            shards.count * num_replicas, col("shard") * num_replicas + col("copy")
        )
        .select("row", "data")
        .sortWithinPartitions(asc_nulls_first("row"))
        .mapInArrow(
            partial(_compute_shard_corrections, list(trees.values())),
            "row bigint, bits array<double>",
        )
        .groupBy("row")
        .agg(array(*(F.sum(col("bits")[i]) for i in range(len(trees)))).alias("bits"))
    )


def compute_common_corrections(
    nodes: DataFrame, trees: dict[str, ContextTree], shards: Shards
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most common rare-context n-grams in ascending order and their bit corrections (one row per language).

    The number of corrections is capped at the node count of `trees`, so they also fit in every task's memory.
    """
    rare_nodes = nodes.filter(shiftright("node", 8 * (shards.order + 1)) == 1).select(
        "node", "count"
    )
    rare_nodes = scratch_table(
        rare_nodes.mapInArrow(partial(_filter_rare_contexts, shards), rare_nodes.schema)
    )
    max_ngrams = sum(len(tree.nodes) for tree in trees.values()) // len(trees)
    top_nodes = np.unique(
        filter_most_frequent(rare_nodes, col("count"), max_ngrams)
        .select("node")
        .toArrow()["node"]
        .to_numpy()
    )
    ngrams = top_nodes % 256 ** (shards.order + 1)
    bits = np.zeros((len(trees), len(top_nodes)))
    if len(ngrams):
        payloads = pack_shard_payloads(
            shards.of(top_nodes), ngrams, np.arange(len(ngrams))
        ).to_pylist()
        payloads_df = literal_rows(
            nodes.sparkSession,
            [(0, payloads)],
            f"row bigint, parcels array<struct<{PAYLOAD_SCHEMA}>>",
        )
        corrections = sum_corrections(
            scratch_table(payloads_df), nodes, trees, shards
        ).toArrow()
        bits[:, corrections["row"].to_numpy()] = (
            pc.list_flatten(corrections["bits"]).to_numpy().reshape(-1, len(trees)).T
        )
    return ngrams, bits


def _filter_rare_contexts(
    shards: Shards, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(shards.of(batch["node"].to_numpy()) >= 0)


def _pack_nodes(
    shards: Shards, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        yield pack_shard_payloads(
            shards.of(nodes), nodes, batch["count"].to_numpy(), language_ids
        )


def _compute_shard_corrections(
    heads: Sequence[ContextTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the corrections for one shard. Node payloads (null `row`) must precede n-gram payloads."""
    rare_nodes, trees = defaultdict(list), None
    for payload in (
        payload for batch in batches for payload in batch.to_struct_array()
    ):
        first_row, columns = payload["row"].as_py(), _unpack(payload["data"].as_py())
        if first_row is None:
            for language_id in np.unique(columns[2]):
                rare_nodes[language_id].append(columns[:2, columns[2] == language_id])
            continue
        trees = trees or [
            head.extended(rare_nodes.pop(language_id, []))
            for language_id, head in enumerate(heads)
        ]
        ngrams, inverse_indices = np.unique(columns[0], return_inverse=True)
        deltas = (
            tree.code_lengths(ngrams) - head.code_lengths(ngrams)
            for tree, head in zip(trees, heads, strict=True)
        )
        bits = np.column_stack(
            [np.bincount(columns[1], delta[inverse_indices]) for delta in deltas]
        )
        row_offsets = np.flatnonzero(bits.any(axis=1))
        corrections = list_array(
            bits[row_offsets].ravel(), np.arange(len(row_offsets) + 1) * len(heads)
        )
        yield pa.record_batch({"row": row_offsets + first_row, "bits": corrections})


def _pack(sorted_keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode the keys and compress them with their values, byte-shuffling to group bytes of equal significance."""
    columns = np.stack([np.diff(sorted_keys, prepend=0), *values], axis=1).astype("<i8")
    return bytes([columns.shape[1]]) + zstandard.compress(
        columns.view(np.uint8).T.tobytes(), 1
    )


def _unpack(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        8 * data[0], -1
    )
    columns = byte_planes.T.copy().view("<i8").T
    columns[0] = columns[0].cumsum()
    return columns
