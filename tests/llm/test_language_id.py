import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries, rare_contexts
from playmart.llm.language_id import LanguageIdentifier
from playmart.operators.frames import literal_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, count_bytes_shuffled

NGRAM_ORDER = 3
TRAINING_ROWS = [
    ("aa", generate_text(1, 300, "abcé")),
    ("aa", "abc abc"),
    ("aa", "abc abc"),
    ("zz", generate_text(2, 300, "cxyz")),
    ("zz twin", generate_text(2, 300, "cxyz")),
    ("aa", None),
    ("never", ""),
    (None, "qqq"),
]


def make_labelled_df(spark, rows):
    return with_clashing_columns(literal_rows(spark, rows, "lang string, text string"))


def compute_expected_code_length(training_texts, text):
    def iter_byte_contexts(content):
        padded = b" " * NGRAM_ORDER + (content or "").encode()
        for end in range(NGRAM_ORDER, len(padded)):
            yield [
                padded[start:end] for start in range(end - NGRAM_ORDER, end + 1)
            ], padded[end]

    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        pair for content in training_texts for pair in iter_byte_contexts(content)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_byte_contexts(text):
        excluded_bytes = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count
                for next_byte, count in byte_counts.items()
                if next_byte not in excluded_bytes
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded_bytes |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded_bytes))
    return bits


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(make_labelled_df(spark, TRAINING_ROWS), NGRAM_ORDER)


def test_code_lengths_match_reference_implementation(identifier):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 50, "abcé"),
        generate_text(4, 50, "abxy"),
    ]
    assert list(identifier.trees) == ["aa", "zz", "zz twin"]
    corpora = [
        [text for lang, text in TRAINING_ROWS if lang == language]
        for language in identifier.trees
    ]
    expected = [
        [compute_expected_code_length(corpus, text) for corpus in corpora]
        for text in texts
    ]
    np.testing.assert_allclose(identifier.code_lengths(pa.array(texts)), expected)


def test_handles_edge_cases_ties_and_long_mixed_language_text(spark, identifier):
    texts = [
        None,
        "",
        "12 + 3 🎧",
        "ab éa",
        generate_text(5, 40, "cxyz"),
        generate_text(6, 2_000, "cxyz") + generate_text(7, 200_000, "abcé"),
    ]
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", identifier.identify("text")
    )
    predictions = [
        (result.lang, round(result.score, 2))
        for _, result in sorted(predictions_df.collect())
    ]
    assert predictions == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("aa", 1),
        ("zz", 0.5),
        ("aa", 1),
    ]


def test_pruned_model_probabilities_sum_to_one(spark):
    pruned_model = LanguageIdentifier.fit(
        make_labelled_df(spark, TRAINING_ROWS), NGRAM_ORDER, max_nodes=120
    )
    for context in (b"abc", b"  x", b"???"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert [
            np.exp2(-tree.code_lengths(ngrams)).sum()
            for tree in pruned_model.trees.values()
        ] == pytest.approx([1, 1, 1])


@pytest.mark.parametrize("max_nodes", [1, 400])
def test_pruned_model_with_rare_context_lookup_matches_full_model(
    spark, request, identifier, max_nodes
):
    if max_nodes == 1:
        request.getfixturevalue("as_on_a_cluster")
    texts = [
        *EDGE_CASE_TEXTS,
        "c",
        "cc c",
        TRAINING_ROWS[0][1],
        generate_text(3, 50, "abcé"),
        generate_text(4, 50, "abxy"),
        generate_text(5, 40, "cxyz"),
    ]
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (None, "abc"), (None, "abc")]
    )
    pruned_model = LanguageIdentifier.fit(
        make_labelled_df(spark, TRAINING_ROWS), NGRAM_ORDER, max_nodes
    )
    assert (
        sum((tree.nodes >> 8 > 1).sum() for tree in pruned_model.trees.values())
        <= max_nodes
    )

    expected_df = documents_df.select(
        "doc_id", identifier.identify("text").alias("found")
    ).select("doc_id", "found.*")
    assert_same_rows(pruned_model.judge(documents_df), expected_df)
    with pytest.raises(ValueError, match="apply it with judge"):
        pruned_model.identify("text")


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rare_context_lookup_shuffles_under_two_bytes_per_character(spark, identifier):
    texts = [generate_text(seed, 2_000, "abcéxyz") for seed in range(60)]
    documents_df = make_documents_df(spark, enumerate(texts)).localCheckpoint()
    predictions = []
    pruned_model = LanguageIdentifier.fit(
        make_labelled_df(spark, TRAINING_ROWS), NGRAM_ORDER, max_nodes=1
    )
    assert count_bytes_shuffled(
        spark, lambda: predictions.extend(pruned_model.judge(documents_df).collect())
    ) < 2 * sum(map(len, texts))
    assert_same_rows(predictions, identifier.judge(documents_df))


def test_predictions_are_independent_of_shard_count(spark, monkeypatch, identifier):
    monkeypatch.setattr(rare_contexts, "NODES_PER_SHARD", 300)
    documents_df = make_documents_df(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 90, "abcéxyz") for seed in range(20)),
            ]
        ),
    )
    pruned_model = LanguageIdentifier.fit(
        make_labelled_df(spark, TRAINING_ROWS), NGRAM_ORDER, max_nodes=400
    )
    assert_same_rows(pruned_model.judge(documents_df), identifier.judge(documents_df))


def test_language_is_undetermined_without_training_data(spark):
    untrained_model = LanguageIdentifier.fit(make_labelled_df(spark, []))
    assert make_documents_df(spark, [(1, "abc")]).select(
        untrained_model.identify("text")
    ).first()[0] == ("und", 0, None)


def test_held_out_accuracy(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
