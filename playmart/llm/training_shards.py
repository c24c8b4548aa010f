"""Tokenize a corpus and write it as shards in training order.

Documents, each followed by an end token, are concatenated into one stream and split into fixed-length
sequences. A keyed permutation assigns each sequence a slot, and each shard holds a range of slots, so
training reads files sequentially and can resume at any slot with one seek. A complete output folder contains:

    shard-NNNNNN.bin   little-endian token ids, a fixed number of bytes per slot
    sequences/         slot, shard, byte_offset, sequence (index in the stream), n_tokens, sha256
    documents/         doc_id, first_token (offset in the stream), n_tokens
    manifest.json      the `Manifest`, written last
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    make_valid_utf8,
    monotonically_increasing_id,
    substring,
    zeroifnull,
)

from playmart.functions.columns import truncated_div
from playmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    iter_slices,
)
from playmart.llm.bpe import ENCODE_SLICE_BYTES, BytePairCodec
from playmart.llm.corpus import ordinal
from playmart.llm.feistel import FeistelPermutation
from playmart.operators.partitioning import shuffle_partitions, repartition_small_input
from playmart.operators.ranking import number_rows
from playmart.scratch import materialize_with_metrics, scratch_table

MANIFEST_FILE = "manifest.json"
ENCODED_SCHEMA = (
    "doc_id bigint, run bigint, start bigint, n_tokens bigint, tokens binary"
)
SEQUENCE_INDEX_SCHEMA = "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, sha256 string"

# A job ends with three copies of the token ids on disk, so the two intermediate copies are heavily compressed.
STREAM_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "7"}
# A single sequence is too short to compress well, so the prefixes of a few documents serve as a zstd dictionary.
PRIMER_DOCUMENTS, PRIMER_BYTES = 200, 2_048
FRAGMENT_COMPRESSION_LEVEL = 6
# Broadcast the offsets of up to this many document runs, at 16 bytes each. Above that, use a shuffle join.
MAX_BROADCAST_RUNS = 4_000_000


@dataclass(frozen=True)
class Manifest:
    tokens: int
    end_token: int
    sequence_tokens: int
    shard_sequences: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def token_type(self) -> np.dtype:
        return _token_dtype(self.end_token)

    @property
    def stride(self) -> int:
        return self.sequence_tokens * self.token_type.itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Return the permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def write_shards(
    documents: DataFrame,
    codec: BytePairCodec,
    folder: str,
    key: int,
    sequence_tokens: int = 4_096,
    shard_sequences: int = 2_048,
) -> Manifest:
    """Tokenize each `text` once and write all tokens to a new `folder` accessible to both Spark and pyarrow.

    The stream is ordered by `doc_id`, so the same documents and key produce identical bytes regardless of the
    input layout, and task retries are idempotent. Rows with duplicate or null ids are all written, in
    nondeterministic order. The end token is the first id after the vocabulary, and also pads the one partial
    sequence. A null or empty text encodes to just an end token, and an empty table produces no shards.
    """
    spark = documents.sparkSession
    uri = _as_uri(spark, folder)
    texts = repartition_small_input(documents.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"),
        ordinal().alias("ordinal"),
        monotonically_increasing_id().alias("row"),
        make_valid_utf8("text").alias("text"),
    )
    encoded = texts.mapInArrow(partial(_encode_documents, codec), ENCODED_SCHEMA)
    stream, total_tokens = _assign_token_offsets(scratch_table(encoded, STREAM_OPTIONS))
    manifest = Manifest(total_tokens, len(codec), sequence_tokens, shard_sequences, key)
    stream.select("doc_id", "first_token", "n_tokens").write.parquet(
        f"{folder}/documents"
    )
    primer = b"".join(
        prefix
        for (prefix,) in stream.select(substring("tokens", 1, PRIMER_BYTES)).take(
            PRIMER_DOCUMENTS
        )
    )

    # Slots are dense, so whole shards can be range-partitioned evenly without sampling.
    num_partitions = max(min(manifest.shards, shuffle_partitions(spark)), 1)
    partition_id = truncated_div(
        truncated_div("slot", shard_sequences) * num_partitions, max(manifest.shards, 1)
    )
    (
        stream.select("first_token", "tokens")
        .mapInArrow(
            partial(_split_into_fragments, manifest, primer),
            "slot bigint, first_token bigint, packed binary",
        )
        .repartitionById(num_partitions, partition_id.cast("int"))
        .sortWithinPartitions("slot", "first_token")
        .mapInArrow(partial(_write_range, manifest, primer, uri), SEQUENCE_INDEX_SCHEMA)
        .write.parquet(f"{folder}/sequences")
    )
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{path}/{MANIFEST_FILE}") as output:
        output.write(json.dumps(asdict(manifest)).encode())
    return manifest


def read_sequence_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location, checksum and unpadded token count of each sequence in a complete output folder."""
    return spark.read.schema(SEQUENCE_INDEX_SCHEMA).parquet(f"{folder}/sequences")


def read_sequences(
    folder: str, first_slot: int = 0, step: int = 1
) -> Iterator[np.ndarray]:
    """Yield sequences in training order starting at `first_slot`, without Spark. `folder` is a URI or absolute path.

    For distributed training, start the workers at consecutive slots and set `step` to the number of workers.
    The worker count may change when training resumes.
    """
    if first_slot < 0 or step < 1:
        raise ValueError("reading starts at slot 0 or later and goes forward")
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as manifest_file:
        manifest = Manifest(**json.loads(manifest_file.read()))
    assigned_slots = range(first_slot, manifest.sequences, step)
    for shard, slots in groupby(
        assigned_slots, lambda slot: slot // manifest.shard_sequences
    ):
        with fs.open_input_file(_shard_path(path, shard)) as shard_file:
            for slot in slots:
                data = shard_file.read_at(
                    manifest.stride, slot % manifest.shard_sequences * manifest.stride
                )
                if len(data) < manifest.stride:
                    raise EOFError(
                        f"{_shard_path(path, shard)} ends before slot {slot} does"
                    )
                yield np.frombuffer(data, manifest.token_type)


def _encode_documents(
    codec: BytePairCodec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document as packed token ids, with its `start` offset within its `run` of consecutive document ids."""
    for batch in batches:
        remaining = batch
        for texts in iter_slices(batch["text"], ENCODE_SLICE_BYTES):
            token_lists = codec.encode_batch(texts)
            rows = remaining[: len(texts)]
            remaining = remaining[len(texts) :]
            list_offsets = token_lists.offsets.to_numpy()
            token_ids = np.insert(
                token_lists.values.to_numpy().astype(_token_dtype(len(codec))),
                list_offsets[1:],
                len(codec),
            )
            offsets = list_offsets + np.arange(len(list_offsets))
            run_starts = find_run_starts(
                rows["ordinal"].to_numpy() - np.arange(len(rows))
            )
            run_start_by_row = np.repeat(
                run_starts, np.diff(run_starts, append=len(rows))
            )
            columns = {
                "doc_id": rows["doc_id"],
                "run": rows["row"].take(run_start_by_row),
                "start": offsets[:-1] - offsets[run_start_by_row],
                "n_tokens": np.diff(offsets),
                "tokens": binary_array(token_ids, offsets),
            }
            yield pa.record_batch(columns)


def _assign_token_offsets(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Order runs by id and return the documents with their global `first_token` offset, plus the total token count."""
    run_sizes = encoded.groupBy("run").agg(
        F.min(ordinal()).alias("first_id"), F.sum("n_tokens").alias("size")
    )
    ordered_runs = number_rows(
        run_sizes, ["first_id", "run"], "position", cumulate="size"
    )
    runs, metrics = materialize_with_metrics(
        scratch_table, ordered_runs, runs=count("*"), tokens=zeroifnull(F.sum("size"))
    )
    run_offsets = runs.select("run", (col("running_sum") - col("size")).alias("shift"))
    joined = encoded.join(
        (
            broadcast(run_offsets)
            if metrics["runs"] <= MAX_BROADCAST_RUNS
            else run_offsets
        ),
        "run",
    )
    return (
        joined.withColumn("first_token", col("start") + col("shift")),
        metrics["tokens"],
    )


def _split_into_fragments(
    manifest: Manifest, primer: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each batch's contiguous token ranges at sequence boundaries into compressed fragments keyed by slot."""
    seq_len = manifest.sequence_tokens
    compressor = zstandard.ZstdCompressor(
        FRAGMENT_COMPRESSION_LEVEL, _build_zstd_dictionary(primer)
    )
    for batch in batches:
        data, offsets = flatten_bytes(batch["tokens"])
        token_ids, offsets = (
            data.view(manifest.token_type),
            offsets // manifest.token_type.itemsize,
        )
        shifts = batch["first_token"].to_numpy() - offsets[:-1]
        run_starts = find_run_starts(shifts)
        shifts, bounds = shifts[run_starts], offsets[np.append(run_starts, len(batch))]
        first_positions = bounds[:-1] + shifts
        last_positions = bounds[1:] + shifts - 1

        fragment_counts = last_positions // seq_len - first_positions // seq_len + 1
        sequence_ids = concat_ranges(first_positions // seq_len, fragment_counts)
        starts = np.maximum(
            sequence_ids * seq_len, np.repeat(first_positions, fragment_counts)
        )
        compressed = [
            compressor.compress(fragment)
            for fragment in np.split(
                token_ids, (starts - np.repeat(shifts, fragment_counts))[1:]
            )
        ]
        yield pa.record_batch(
            {
                "slot": manifest.order.forward(sequence_ids),
                "first_token": starts,
                "packed": compressed,
            }
        )


def _write_range(
    manifest: Manifest, primer: bytes, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted fragments as whole shards. Each shard is written to a temporary file and renamed once complete."""
    fs, path = FileSystem.from_uri(uri)
    decompress = zstandard.ZstdDecompressor(
        dict_data=_build_zstd_dictionary(primer)
    ).decompress
    fragments = (
        row | {"ids": decompress(row["packed"])}
        for batch in batches
        for row in batch.to_pylist()
    )
    for shard, shard_fragments in groupby(
        fragments, lambda fragment: fragment["slot"] // manifest.shard_sequences
    ):
        temp_path = f"{path}/.unfinished-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as output:
            index_entries = [
                _write_sequence(manifest, output, parts)
                for _, parts in groupby(shard_fragments, lambda part: part["slot"])
            ]
        fs.move(temp_path, _shard_path(path, shard))
        yield pa.RecordBatch.from_pylist(index_entries)


def _write_sequence(
    manifest: Manifest, output: pa.NativeFile, fragments: Iterable[dict]
) -> dict:
    fragments = list(fragments)
    token_ids = np.frombuffer(
        b"".join(fragment["ids"] for fragment in fragments), manifest.token_type
    )
    padded = np.full(manifest.sequence_tokens, manifest.end_token, manifest.token_type)
    padded[: len(token_ids)] = token_ids
    index_entry = {
        "slot": fragments[0]["slot"],
        "shard": fragments[0]["slot"] // manifest.shard_sequences,
        "byte_offset": output.tell(),
        "sequence": fragments[0]["first_token"] // manifest.sequence_tokens,
        "n_tokens": len(token_ids),
        "sha256": hashlib.sha256(padded).hexdigest(),
    }
    output.write(padded)
    return index_entry


def _build_zstd_dictionary(primer: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(primer, zstandard.DICT_TYPE_RAWCONTENT)


def _token_dtype(end_token: int) -> np.dtype:
    return np.dtype("<u2" if end_token < 2**16 else "<u4")


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:06d}.bin"


def _as_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a path to a fully qualified URI using Spark's Hadoop config, so tasks do not treat it as a local path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
