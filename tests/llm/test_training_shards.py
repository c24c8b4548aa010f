import hashlib
import os
import shutil

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from playmart.llm import queries, training_shards
from playmart.llm.feistel import FeistelPermutation
from playmart.llm.training_shards import (
    read_sequences,
    read_sequence_index,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, settings

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 20_000),
    *(generate_text(seed, seed) for seed in range(40)),
]
ROWS = [*enumerate(TEXTS), (3, "x"), (None, "no id")]


@pytest.fixture(scope="module")
def written(spark, codec, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training") / "run 1"
    documents_df = make_documents_df(spark, ROWS)
    return output_dir, write_shards(
        documents_df, codec, str(output_dir), 7, sequence_tokens=64, shard_sequences=100
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=-3)
    indices = np.arange(size)
    assert (
        sorted(permutation.forward(indices))
        == list(indices)
        == list(permutation.inverse(permutation.forward(indices)))
    )


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    permutations = [
        indices,
        *(FeistelPermutation(len(indices), key).forward(indices) for key in (0, 1)),
    ]
    assert (
        np.abs(
            np.corrcoef([*permutations, np.roll(permutations[1], 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_shards_have_fixed_stride_and_match_index(spark, written):
    output_dir, manifest = written
    *full_sizes, last_size = [
        path.stat().st_size for path in sorted(output_dir.glob("*.bin"))
    ]
    assert (
        len(full_sizes) > 5
        and set(full_sizes) == {100 * 128}
        and sum(full_sizes) + last_size == manifest.sequences * 128
    )
    sequence_ids = manifest.order.inverse(np.arange(manifest.sequences)).tolist()
    checksums = [
        hashlib.sha256(token_ids).hexdigest()
        for token_ids in read_sequences(str(output_dir))
    ]
    expected = [
        (
            slot,
            slot // 100,
            slot % 100 * 128,
            sequence_id,
            min(64, manifest.tokens - 64 * sequence_id),
            checksum,
        )
        for slot, (sequence_id, checksum) in enumerate(
            zip(sequence_ids, checksums, strict=True)
        )
    ]
    assert_same_rows(read_sequence_index(spark, str(output_dir)), expected)


def test_unshuffling_sequences_restores_all_documents(spark, codec, written):
    output_dir, manifest = written
    tokens = np.stack(list(read_sequences(str(output_dir))))[
        manifest.order.forward(np.arange(manifest.sequences))
    ].ravel()
    doc_spans = spark.read.parquet(str(output_dir / "documents")).collect()
    texts = codec.decode_batch(
        pa.array(
            [
                tokens[offset : offset + count - 1].tolist()
                for _, offset, count in doc_spans
            ]
        )
    )
    restored = zip(
        [row.doc_id for row in doc_spans],
        texts.cast(pa.string()).to_pylist(),
        strict=True,
    )
    assert_same_rows(restored, [(doc_id, text or "") for doc_id, text in ROWS])
    assert (
        np.count_nonzero(tokens == manifest.end_token)
        == len(ROWS) + len(tokens) - manifest.tokens
    )


@pytest.mark.parametrize("first_slot", [1, 100, 257, 10**6])
def test_reading_resumes_at_any_slot(written, first_slot):
    output_dir = str(written[0])
    np.testing.assert_array_equal(
        list(read_sequences(output_dir, first_slot)),
        list(read_sequences(output_dir))[first_slot:],
    )


def test_multiple_trainers_read_each_remaining_slot_once(written):
    output_dir = str(written[0])
    first_slot = 95
    num_trainers = 3
    remaining = list(read_sequences(output_dir, first_slot))
    for rank in range(num_trainers):
        rank_sequences = list(
            read_sequences(output_dir, first_slot + rank, num_trainers)
        )
        np.testing.assert_array_equal(rank_sequences, remaining[rank::num_trainers])


def test_truncated_shard_raises_eof_error(written, tmp_path):
    copy_dir = shutil.copytree(written[0], tmp_path / "copy")
    os.truncate(copy_dir / "shard-000001.bin", 100 * 128 - 2)
    with pytest.raises(EOFError, match="slot 199"):
        list(read_sequences(str(copy_dir)))


def test_task_retry_after_first_shard_is_idempotent(
    spark, codec, tmp_path, monkeypatch
):
    documents_df = make_documents_df(spark, enumerate(TEXTS))
    original_write_range = training_shards._write_range

    def write_and_read_back(name):
        output_dir = str(tmp_path / name)
        write_shards(
            documents_df, codec, output_dir, 7, sequence_tokens=64, shard_sequences=100
        )
        return b"".join(read_sequences(output_dir)), sorted(
            read_sequence_index(spark, output_dir).collect()
        )

    def fail_on_first_attempt(*args):
        for entries in original_write_range(*args):
            yield entries
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure that is made up for the test")

    baseline = write_and_read_back("undisturbed")
    monkeypatch.setattr(training_shards, "_write_range", fail_on_first_attempt)
    assert write_and_read_back("retried") == baseline


def test_shards_are_independent_of_input_layout(spark, codec, tmp_path, monkeypatch):
    def write_and_read_back(documents_df, name):
        write_shards(
            documents_df,
            codec,
            str(tmp_path / name),
            7,
            sequence_tokens=64,
            shard_sequences=100,
        )
        return [path.read_bytes() for path in sorted((tmp_path / name).glob("*.bin"))]

    rows = [(i + i // 10, text) for i, text in enumerate(TEXTS)]
    baseline = write_and_read_back(
        make_documents_df(spark, rows).orderBy("doc_id"), "sorted"
    )
    monkeypatch.setattr(training_shards, "MAX_BROADCAST_RUNS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            write_and_read_back(make_documents_df(spark, rows[::-1]), "scattered")
            == baseline
            != []
        )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, codec, tmp_path
):
    assert (
        write_shards(make_documents_df(spark, []), codec, str(tmp_path), 7).shards == 0
    )
    assert (
        not list(read_sequences(str(tmp_path)))
        and read_sequence_index(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(make_documents_df(spark, ROWS[:1]), codec, str(tmp_path), 7)


def test_sequence_index_covers_all_corpus_tokens(spark, codec, data_dir):
    texts = pa.array(
        [text for (text,) in read_table_rows(data_dir, "documents", "text")]
    )
    index = queries.training_sequences(spark, data_dir).toArrow().to_pydict()
    assert sum(index["n_tokens"]) == len(codec.encode_batch(texts).values) + len(texts)
    assert (
        sorted(index["slot"])
        == sorted(index["sequence"])
        == list(range(len(index["slot"])))
    )
