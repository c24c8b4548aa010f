"""Tests for the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries
from playmart.llm.boosted_trees import BoostedTrees, Boosting
from playmart.llm.quality import QualityClassifier
from playmart.llm.text_statistics import text_statistics
from playmart.operators.frames import literal_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_are_independent_of_adjacent_rows():
    text = b"Go go 42!\nGo go 42!"
    expected = {
        "bytes": 19,
        "upper_case_share": 2 / 19,
        "digit_share": 4 / 19,
        "words": 6,
        "mean_word_bytes": 14 / 6,
        "stutter_share": 2 / 6,
        "repeated_1_gram_share": 4 / 6,
        "repeated_2_gram_share": 2 / 6,
        "repeated_5_gram_share": 0,
        "repeated_line_share": 1 / 2,
    }
    statistics = text_statistics(pa.array([b"unseen", text, b"", text])[1:])
    for row in (0, 2):
        assert {name: statistics[name][row] for name in expected} == pytest.approx(
            expected
        )
    assert not any(values[1] for values in statistics.values())


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(int)
    model = BoostedTrees.fit(rows[:2_000], labels[:2_000], Boosting())
    assert np.mean((model.probabilities(rows[2_000:]) > 0.5) == labels[2_000:]) > 0.97

    def traverse(row, features, thresholds, leaves, node=0):
        if node >= len(features):
            return leaves[node - len(features)]
        return traverse(
            row,
            features,
            thresholds,
            leaves,
            2 * node + (2 if row[features[node]] > thresholds[node] else 1),
        )

    trees = list(zip(model.features, model.thresholds, model.leaves, strict=True))
    margins = np.array(
        [
            model.base_margin + sum(traverse(row, *tree) for tree in trees)
            for row in rows[:50]
        ]
    )
    np.testing.assert_allclose(
        model.probabilities(rows[:50]), 1 / (1 + np.exp(-margins))
    )


def test_classifier_handles_edge_case_rows_and_labels(spark):
    good_rows = [(i, generate_text(i, 20 + 9 * i)) for i in range(30)]
    spam_rows = [(100 + i, "buy " * (30 + 11 * i)) for i in range(30)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "no id"),
        good_rows[0],
        (300, generate_text(1, 300) + " buy" * 400_000),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in good_rows + spam_rows]
    labels += [(0, 1), (200, 0), (201, None), (None, 1), (999, 0)]
    documents_df = make_documents_df(spark, good_rows + spam_rows + edge_case_rows)
    classifier = QualityClassifier.fit(
        documents_df, literal_rows(spark, labels, LABEL_SCHEMA)
    )

    scores = dict(
        make_documents_df(spark, edge_case_rows)
        .select("doc_id", classifier.score("text"))
        .collect()
    )
    assert (
        all(0 < score < 1 for score in scores.values())
        and scores[200] == scores[201]
        and scores[300] < 0.3
    )
    assert_same_rows(
        classifier.drop_poor(make_documents_df(spark, 2 * good_rows + spam_rows)),
        make_documents_df(spark, 2 * good_rows),
    )


def test_score_is_one_half_without_training_data(spark):
    classifier = QualityClassifier.fit(
        make_documents_df(spark, []), literal_rows(spark, [], LABEL_SCHEMA)
    )
    assert (
        make_documents_df(spark, [(1, "any")])
        .select(classifier.score("text"))
        .first()[0]
        == 0.5
    )
    assert classifier.drop_poor(make_documents_df(spark, [])).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in queries.document_quality(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.8
        )
    assert np.mean([row.predicted == true_labels[row.doc_id] for row in rows]) > 0.93
