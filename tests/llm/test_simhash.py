import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from playmart.llm import queries
from playmart.llm.hamming_balls import find_spanning_edges
from playmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from playmart.operators.frames import literal_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows

ORIGINAL_TEXT = generate_text(1, 3_000)


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * votes.count("1") > len(hash_bits)))
            for votes in zip(*hash_bits, strict=True)
        ),
        2,
    )


def compute_expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_spanning_edges_match_brute_force_components(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))):
        flippable_bits = rng.sample(range(64), 14)
        for _ in range(12):
            fingerprints.add(
                to_signed_int64(
                    centre
                    ^ sum(
                        1 << bit
                        for bit in rng.sample(flippable_bits, rng.randint(0, 5))
                    )
                )
            )
    edges = find_spanning_edges(
        literal_rows(spark, zip(fingerprints), "fingerprint bigint"), radius
    ).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert compute_expected_components(
        fingerprints, edges
    ) == compute_expected_components(fingerprints, close_pairs)
    assert all(0 < hamming_distance(*edge) <= radius for edge in edges) and len(
        set(map(frozenset, edges))
    ) == len(edges)


def test_dense_cluster_is_connected_without_quadratic_edge_count(spark):
    fingerprints = [
        to_signed_int64(1 << i | 1 << j) for i, j in combinations(range(64), 2)
    ]
    edges = find_spanning_edges(
        literal_rows(spark, zip(fingerprints), "fingerprint bigint"), 4
    ).collect()
    assert len(
        set(compute_expected_components(fingerprints, edges).values())
    ) == 1 and len(edges) < 10 * len(fingerprints)


def test_handles_edge_case_rows_and_exact_and_near_duplicates(spark):
    duplicate_rows = [
        (21, ORIGINAL_TEXT),
        (21, ORIGINAL_TEXT),
        (20, ORIGINAL_TEXT.upper() + " edited"),
        (None, ORIGINAL_TEXT.replace(" ", "\n")),
    ]
    distinct_rows = [
        (20, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (30, generate_text(4, 100_000)),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_rows,
        *distinct_rows,
        distinct_rows[0],
    ]
    components = [
        0,
        0,
        0,
        *range(3, len(EDGE_CASE_TEXTS)),
        20,
        20,
        20,
        20,
        20,
        None,
        30,
        20,
    ]
    expected_groups = [
        (doc_id, to_signed_int64(compute_expected_fingerprint(text)), component)
        for (doc_id, text), component in zip(rows, components, strict=True)
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected_groups
    )
    deduplicated_rows = [
        rows[0],
        *rows[3 : len(EDGE_CASE_TEXTS)],
        duplicate_rows[2],
        *distinct_rows,
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, rows)),
        make_documents_df(spark, deduplicated_rows),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_corpus_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: compute_expected_fingerprint(text)
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[src], fingerprints[dst]) <= 4
    ]
    components = compute_expected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert max(Counter(components.values()).values()) > 2
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)
