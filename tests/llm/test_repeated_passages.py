import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from playmart.llm import queries
from playmart.llm.repeated_passages import (
    PartitionConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from playmart.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows

PASSAGE = generate_text(1, 200)
BYTE_RUNS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"aab"]),
        st.integers(1, 20),
    )
)


def compute_expected_repeats(rows, width):
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(encoded_docs, key=lambda doc: -doc[1]):
        first_seen.update(
            (data[start : start + width], sort_key)
            for start in range(len(data) - width + 1)
        )
    for (doc_id, sort_key, data), (_, text) in zip(encoded_docs, rows, strict=True):
        keep_mask = bytearray(b"\x01" * len(data))
        for start in range(len(data) - width + 1):
            if first_seen[data[start : start + width]] < sort_key:
                keep_mask[start : start + width] = bytes(width)
        spans = [list(run.span()) for run in re.finditer(b"\x00+", keep_mask)]
        yield doc_id, len(data), spans, (
            None if text is None else bytes(compress(data, keep_mask))
        )


def generate_overlapping_documents():
    rng = random.Random(0)

    def generate_fragment():
        start = rng.randrange(len(PASSAGE))
        excerpt = PASSAGE[start : start + rng.randint(40, 120)]
        return rng.choice(
            [excerpt, generate_text(rng.random(), 9), "é=" * rng.randint(1, 60)]
        )

    other_passage = generate_text(2, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (doc_id, "".join(generate_fragment() for _ in range(6)))
            for doc_id in rng.sample(range(100, 900), 120)
        ),
        *((1_000 + i, PASSAGE) for i in range(40)),
        (20, other_passage[:30]),
        (21, other_passage[30:79]),
        (22, other_passage[100:150]),
        (23, other_passage + other_passage),
        (23, other_passage + other_passage),
        (23, other_passage[::-1]),
        (-5, "=" * 3_000),
        (30, "=" * 60),
        (None, other_passage + "!"),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.binary()
    | BYTE_RUNS_STRATEGY.map(
        lambda runs: b"".join(unit * count for unit, count in runs)
    )
)
@example((PASSAGE * 3).encode())
def test_suffix_and_plcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in pairwise([b"", *(text[start:] for start in suffix_array)])
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


@pytest.mark.parametrize(
    ("width", "sizing"),
    [
        (50, PartitionConfig()),
        (50, PartitionConfig(block_bytes=3_000, shard_bytes=2_000, many_holders=45)),
        (7, PartitionConfig(block_bytes=20_000, many_holders=1)),
        (1, PartitionConfig()),
    ],
)
def test_result_is_exact_regardless_of_partitioning(spark, width, sizing):
    repeats_df = find_repeated_passages(
        make_documents_df(spark, generate_overlapping_documents()), width, sizing=sizing
    )
    flattened_df = repeats_df.selectExpr(
        "document.doc_id",
        "n_bytes",
        "transform(spans, s -> array(s.start, s.stop))",
        "kept",
    )
    assert_same_rows(
        flattened_df, compute_expected_repeats(generate_overlapping_documents(), width)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    num_duplicates = 12_000
    duplicate_row = (None, f"<{PASSAGE[:200]}>")
    duplicates_df = spark.range(num_duplicates, numPartitions=64).select(
        lit(None).alias("doc_id"), lit(duplicate_row[1]).alias("text")
    )
    documents_df = make_documents_df(spark, [(1, PASSAGE), duplicate_row]).unionByName(
        duplicates_df, allowMissingColumns=True
    )
    repeats_df = find_repeated_passages(
        documents_df, sizing=PartitionConfig(block_bytes=100_000)
    )
    rows = repeats_df.select(
        "document.doc_id", "document.words", "kept", spark_partition_id().alias("task")
    ).collect()

    expected = {
        (1, "own words", PASSAGE.encode()): 1,
        (None, "own words", b"<>"): 1,
        (None, None, b"<>"): num_duplicates,
    }
    assert Counter((row.doc_id, row.words, bytes(row.kept)) for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < 0.6 * num_duplicates


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    long_text = generate_text(5, 150_000)
    rows = [
        (1, f"é{PASSAGE}é"),
        (2, f"aĩ{PASSAGE}èb"),
        (3, PASSAGE),
        (4, None),
        (5, ""),
        (6, long_text),
        (7, f"<{long_text}>"),
    ]
    expected = [rows[0], (2, "ab"), (4, None), (5, ""), (6, long_text), (7, "<>")]
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        make_documents_df(spark, expected),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        make_documents_df(spark, rows),
    )


def test_corpus_query_matches_reference_with_single_file_scan(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in compute_expected_repeats(
            read_table_rows(tiny_dir, "documents", "doc_id", "text"), 50
        )
    ]
    result_df = queries.repeated_passages(spark, tiny_dir)
    assert_same_rows(result_df.collect(), expected)
    assert get_physical_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1
