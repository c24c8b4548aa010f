import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from playmart.llm import queries
from playmart.llm.bpe import DEFAULT_RANK_FILE, BytePairCodec
from playmart.llm.pre_tokens import SPLIT_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return make_tiktoken_encoder(base64.b64decode(line.split()[0]) for line in lines)


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" \n\t\x1c\x85\xa0 　's1=eé—あ"), min_size=1))
def test_token_ids_match_tiktoken_for_arbitrary_text(codec, expected_ids, texts):
    assert codec.encode_batch(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_pre_tokenization_matches_tiktoken_across_code_points(codec, expected_ids):
    samples = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(samples[start : start + 64]) for start in range(0, len(samples), 64)
    ]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_token_unreachable_by_merges_only_matches_whole_pre_token():
    tokens = [*SINGLE_BYTES, b"aa", b"xyz"]
    text = "xyz\nxyzxyz aaaaa"
    assert BytePairCodec(tokens).encode_batch(pa.array([text])).to_pylist() == [
        make_tiktoken_encoder(tokens)(text)
    ]


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(SINGLE_BYTES[1:])


def test_edge_case_and_long_texts_round_trip(spark, codec, expected_ids):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "=" * 5_000, "ab" * 3_000]
        ),
        (3, "x"),
        (None, "no id"),
    ]
    encoded_df = make_documents_df(spark, rows).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.withColumn("decoded", codec.decode("ids")), expected)


def test_handles_nulls_invalid_utf8_and_empty_input(spark, codec):
    invalid_utf8 = lit(b"a\xff").cast("string")
    columns = (
        codec.encode("text"),
        codec.decode(lit(None).cast("array<int>")),
        codec.decode(codec.encode(invalid_utf8)),
    )
    assert make_documents_df(spark, [(1, None)]).select(*columns).collect() == [
        ([], b"", "a�".encode())
    ]
    assert make_documents_df(spark, []).select(*columns).collect() == []


def test_round_trip_query_matches_tiktoken_on_corpus(spark, data_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        checksums = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *checksums

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)
