"""Exact substring deduplication: use suffix arrays to remove passages that also occur in an earlier document.

The goal is the same as in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), but
without a corpus-wide suffix array:

1. Documents are hash-partitioned into blocks of a few megabytes. This single shuffle of the text is read three times.
2. Blocks use `anchors` to route all copies of a passage to the same shard.
3. Each shard builds a suffix array over the segments routed to it. Suffixes with a long common prefix are
   adjacent in the array, and all except those from the earliest document are duplicates.
4. The duplicate spans are sent back to their blocks and removed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm import anchors
from playmart.llm.arrays import (
    MEGABYTE,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    struct_array,
)
from playmart.llm.corpus import DOCUMENT_KEY, MAX_DOC_ID, identity, ordinal
from playmart.llm.suffix_array import build_plcp_array, build_suffix_array
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize_with_metrics, scratch_table

MIN_BYTES = 50

# `start` and `stop` are byte offsets within a block. A null `piece` marks a segment already known to be a full duplicate.
SPAN_SCHEMA = "block int, start bigint, stop bigint"
SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, route bigint, ordinal bigint, piece binary"
RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. They do not affect the results."""

    block_bytes: int = 4 * MEGABYTE
    shard_bytes: int = MEGABYTE // 2
    many_holders: int = anchors.HIGH_DOC_FREQUENCY


def find_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    sizing: PartitionConfig | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_bytes`-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with `document` (a struct of all columns except `text`), `n_bytes`, `spans`
    (the maximal removed ranges, zero-based with an exclusive `stop`) and `kept` (the remaining bytes). With
    `whole_characters`, spans are expanded to character boundaries.

    Substrings are matched against the original input and never cross document boundaries. Duplicates within a
    document, or between rows with the same id, are kept. Null ids sort last. A null text has zero bytes and a
    null `kept`. Task memory grows with the longest document.

    Rows with the same id and text hash to the same block. If they could overflow it, they are deduplicated
    before the search and the results are joined back.
    """
    sizing = sizing or PartitionConfig()
    row_bytes = zeroifnull(octet_length("text")) + min_bytes
    sizes = documents.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("bytes"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("surplus"),
    )
    total_bytes, surplus_bytes = sizes.agg(
        zeroifnull(F.sum("bytes")), zeroifnull(F.max("surplus"))
    ).first()
    if surplus_bytes <= sizing.block_bytes:
        return _search_in_blocks(
            documents, total_bytes, min_bytes, whole_characters, sizing
        )

    deduped, metrics = materialize_with_metrics(
        scratch_table,
        documents.select("doc_id", "text").distinct(),
        bytes=F.sum(row_bytes),
    )
    results = _search_in_blocks(
        deduped.select("*", *identity()),
        metrics["bytes"],
        min_bytes,
        whole_characters,
        sizing,
    )
    results_by_key = scratch_table(
        results.select("document.*", "*").drop("document", "doc_id")
    )
    return lookup_join(
        documents.select(*identity(), _metadata_struct()), results_by_key, DOCUMENT_KEY
    ).drop(*DOCUMENT_KEY)


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from each document's `text`, respecting character boundaries.

    Documents whose entire text is removed are dropped. Null texts, empty texts and all other columns are unchanged.
    """
    results = find_repeated_passages(documents, min_bytes, whole_characters=True)
    text = col("kept").cast("string")
    document = col("document")
    columns = [
        (text if name == "text" else document[name]).alias(name)
        for name in documents.columns
    ]
    return results.where("n_bytes = 0 OR length(kept) > 0").select(*columns)


def _search_in_blocks(
    documents: DataFrame,
    total_bytes: int,
    min_bytes: int,
    whole_characters: bool,
    sizing: PartitionConfig,
) -> DataFrame:
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / sizing.block_bytes), parallelism)
    search = _RepeatSearch(
        min_bytes, math.ceil(num_blocks / 2), whole_characters, sizing
    )

    rows = documents.select(
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block"),
        ordinal().alias("ordinal"),
        col("text").cast("binary").alias("text"),
        _metadata_struct(),
    )
    blocks = rows.groupBy("block")
    reports = blocks.applyInArrow(
        lambda block: search.report(block), anchors.ANCHOR_REPORT_SCHEMA
    )
    routes = reports.groupBy("bucket").applyInArrow(
        lambda group: search.answer(group), anchors.ANCHOR_ROUTES_SCHEMA
    )
    segments = blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda block, group: search.pieces(block, group), SEGMENT_SCHEMA
    )
    spans = (
        segments.repartition("route")
        .sortWithinPartitions("route", "ordinal")
        .mapInArrow(search.spans, SPAN_SCHEMA)
    )
    output_schema = StructType(
        [rows.schema["document"], *StructType.fromDDL(RESULT_SCHEMA)]
    )
    # Timestamps arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(output_schema)
    blocks_with_spans = blocks.cogroup(spans.groupBy("block"))
    return blocks_with_spans.applyInArrow(
        lambda block, group: search.cut(block, group).cast(arrow_schema), output_schema
    )


def _metadata_struct() -> Column:
    return struct("*").dropFields("text").alias("document")


class _Block:
    """The documents of a block, concatenated in a deterministic order so that offsets match across reads."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.take(
            pc.sort_indices(rows, [("ordinal", "ascending"), ("text", "ascending")])
        )
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = flatten_bytes(self.rows["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def merged(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort spans and merge overlapping or adjacent ones within each document."""
        order = np.argsort(starts)
        starts = starts[order]
        stops = np.maximum.accumulate(stops[order])
        run_starts = find_run_starts(
            np.cumsum(starts > np.roll(stops, 1)), self.document_at(starts)
        )
        return starts[run_starts], np.maximum.reduceat(stops, run_starts)

    def widened(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand spans to UTF-8 character boundaries, moving each end past up to three continuation bytes."""
        is_continuation = np.append(self.data & 0xC0 == 0x80, False)
        is_continuation[self.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            stops = stops + is_continuation[stops]
        return starts, stops

    def piece_rows(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        routes: np.ndarray,
        segments: pa.Array,
    ) -> pa.RecordBatch:
        columns = {
            "block": np.full(len(starts), self.number, np.int32),
            "start": starts,
            "stop": stops,
            "route": routes.astype(np.int64),
            "ordinal": self.rows["ordinal"].to_numpy()[self.document_at(starts)],
            "piece": segments,
        }
        return pa.record_batch(columns)


@dataclass(frozen=True)
class _RepeatSearch:
    """The executor-side steps of the search, in execution order."""

    width: int
    buckets: int
    whole_characters: bool
    sizing: PartitionConfig

    def report(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        return anchors.report(block.number, self._stretches(block))

    def answer(self, reports: pa.Table) -> pa.Table:
        return anchors.answer(reports, self.sizing.many_holders)

    def pieces(self, rows: pa.Table, anchor_routes: pa.Table) -> pa.Table:
        """Extract a segment for each run of windows with the same route.

        For identical segments, only the bytes from the earliest document are shuffled.
        """
        block = _Block(rows)
        anchor_spans, routes = anchors.route_spans(
            self._stretches(block), anchor_routes
        )
        run_ids = np.cumsum(anchor_spans.starts != np.roll(anchor_spans.stops, 1))
        run_starts = find_run_starts(routes, anchor_spans.documents, run_ids)
        starts, routes = anchor_spans.starts[run_starts], routes[run_starts]
        num_windows = np.maximum.reduceat(anchor_spans.stops, run_starts) - starts

        splits = np.where(routes == anchors.ROUTE_BY_WINDOW, num_windows, 1)
        starts, num_windows, routes = (
            concat_ranges(starts, splits),
            np.repeat(num_windows // splits, splits),
            np.repeat(routes, splits),
        )
        stops = starts + num_windows + self.width - 1
        content = block.data.tobytes()
        segments = [
            content[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
        ]
        routed_by_window = np.flatnonzero(routes == anchors.ROUTE_BY_WINDOW)
        routes[routed_by_window] = [zlib.crc32(segments[i]) for i in routed_by_window]

        originals, duplicates = _split_duplicate_segments(
            block.piece_rows(starts, stops, routes, pa.array(segments, pa.binary()))
        )
        starts, stops = block.merged(
            duplicates["start"].to_numpy(), duplicates["stop"].to_numpy()
        )
        placeholder_routes = np.full(len(starts), block.number)
        null_segments = pa.nulls(len(starts), pa.binary())
        return pa.Table.from_batches(
            [
                originals,
                block.piece_rows(starts, stops, placeholder_routes, null_segments),
            ]
        )

    def spans(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group segments (sorted by route and document) into shards without splitting a route, and search each shard."""
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            originals, duplicates = _split_duplicate_segments(
                pa.concat_batches([*pending, batch])
            )
            yield duplicates.select(["block", "start", "stop"])
            route_starts = find_run_starts(originals["route"].to_numpy())
            shard_starts = route_starts[
                find_run_starts(
                    flatten_bytes(originals["piece"])[1][route_starts]
                    // self.sizing.shard_bytes
                )
            ]
            for start, stop in pairwise(shard_starts):
                yield self._repeats_in_shard(originals[start:stop])
            pending = [originals[start:] for start in shard_starts[-1:]]
        yield from map(self._repeats_in_shard, pending)

    def cut(self, rows: pa.Table, spans: pa.Table) -> pa.Table:
        block = _Block(rows)
        starts = spans["start"].to_numpy()
        stops = spans["stop"].to_numpy()
        starts, stops = block.merged(
            *(
                block.widened(starts, stops)
                if self.whole_characters
                else (starts, stops)
            )
        )
        bounds = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(block.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))

        span_offsets = np.searchsorted(starts, block.offsets)
        deduped_texts = binary_array(
            block.data[keep_mask],
            block.offsets - lengths_to_offsets(stops - starts)[span_offsets],
        )
        doc_starts = block.offsets[block.document_at(starts)]
        columns = {
            "document": block.rows["document"],
            "n_bytes": np.diff(block.offsets),
            "spans": list_array(
                struct_array(start=starts - doc_starts, stop=stops - doc_starts),
                span_offsets,
            ),
            "kept": pc.if_else(block.rows["text"].is_valid(), deduped_texts, None),
        }
        return pa.table(columns)

    def _stretches(self, block: _Block) -> anchors.AnchorSpans:
        return anchors.compute_anchor_spans(
            block.data, block.offsets, self.width, self.buckets
        )

    def _repeats_in_shard(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(segments["piece"])
        segment_ids = offsets_to_segment_ids(offsets)
        suffix_array = build_suffix_array(data)
        group_starts = np.flatnonzero(
            build_plcp_array(data, suffix_array)[suffix_array] < self.width
        )

        # Suffixes whose window extends past the end of their segment stay in the suffix array but never count as matches.
        is_full_window = (
            np.arange(len(data)) + self.width <= offsets[segment_ids + 1]
        )[suffix_array]
        ordinals = np.where(
            is_full_window,
            segments["ordinal"].to_numpy()[segment_ids[suffix_array]],
            MAX_DOC_ID,
        )
        min_ordinals = np.repeat(
            np.minimum.reduceat(ordinals, group_starts),
            np.diff(group_starts, append=len(data)),
        )
        duplicate_positions = np.sort(
            suffix_array[is_full_window & (ordinals > min_ordinals)]
        )

        run_starts = find_run_starts(
            duplicate_positions - np.arange(len(duplicate_positions)),
            segment_ids[duplicate_positions],
        )
        run_segment_ids = segment_ids[duplicate_positions[run_starts]]
        starts = (
            segments["start"].to_numpy()[run_segment_ids]
            + duplicate_positions[run_starts]
            - offsets[run_segment_ids]
        )
        stops = (
            starts
            + np.diff(run_starts, append=len(duplicate_positions))
            + self.width
            - 1
        )
        return pa.record_batch(
            {
                "block": segments["block"].take(run_segment_ids),
                "start": starts,
                "stop": stops,
            }
        )


def _split_duplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into (originals, duplicates). A duplicate is null or identical to a segment of an earlier document."""
    codes = (
        segments["piece"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    ordinals = segments["ordinal"].to_numpy()
    min_ordinals = np.full(len(segments), MAX_DOC_ID)
    np.minimum.at(min_ordinals, codes, ordinals)
    is_duplicate = (ordinals > min_ordinals[codes]) | segments[
        "piece"
    ].is_null().to_numpy(zero_copy_only=False)
    return segments.filter(~is_duplicate), segments.filter(is_duplicate)
