"""Test that models produce identical predictions after a save/load round trip. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from playmart.llm import quality
from playmart.llm.hmm import BaumWelch
from playmart.llm.language_id import LanguageIdentifier
from playmart.llm.language_model import LanguageModel
from playmart.llm.model_files import read_arrays, write_arrays
from playmart.llm.quality import QualityClassifier
from playmart.operators.frames import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows

TEXTS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 80),
            generate_text(2, 80, "xyzé"),
            "buy " * 70,
        ]
    )
)


def test_arrays_round_trip_and_reject_overwrite_or_wrong_model_type(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    arrays = {
        "one": np.array(2**60 + 1),
        "none": np.zeros((0, 3)),
        "turned": np.arange(6.0).reshape(2, 3).T,
    }
    write_arrays(spark, model_dir, "Toy", arrays)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_arrays(spark, model_dir, "Toy", {"one": 2})
    with pytest.raises(ValueError, match="holds no QualityClassifier"):
        QualityClassifier.load(spark, model_dir)

    loaded = read_arrays(spark, model_dir, "Toy")
    for name, array in arrays.items():
        np.testing.assert_array_equal(loaded[name], array, strict=True)


def test_quality_classifier_round_trips_and_rejects_feature_mismatch(
    spark, tmp_path, monkeypatch
):
    examples = [
        (doc_id, generate_text(doc_id, 40) if doc_id % 2 else "buy " * (30 + doc_id))
        for doc_id in range(20)
    ]
    labels_df = literal_rows(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(20)],
        "doc_id bigint, quality int",
    )
    fitted = QualityClassifier.fit(make_documents_df(spark, examples), labels_df)
    model_dir = str(tmp_path / "model")
    fitted.save(spark, model_dir)
    loaded = QualityClassifier.load(spark, model_dir)
    scores = (
        make_documents_df(spark, TEXTS)
        .select(fitted.score("text"), loaded.score("text"))
        .collect()
    )
    assert (
        all(expected == actual for expected, actual in scores) and len(set(scores)) > 1
    )

    monkeypatch.setattr(
        quality, "text_statistics", lambda texts: {"bytes": np.zeros(len(texts))}
    )
    with pytest.raises(ValueError, match="other text statistics"):
        QualityClassifier.load(spark, model_dir)


@pytest.mark.parametrize("languages", [[], ["order", "twin", "zz"]])
def test_loaded_language_identifier_preserves_tie_breaking(spark, tmp_path, languages):
    training_rows = zip(
        languages,
        [generate_text(3, 200), generate_text(3, 200), generate_text(4, 200, "xyzé")],
        strict=False,
    )
    fitted = LanguageIdentifier.fit(
        literal_rows(spark, training_rows, "lang string, text string"), order=2
    )
    fitted.save(spark, str(tmp_path / "model"))
    loaded = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    predictions = (
        make_documents_df(spark, TEXTS)
        .select(fitted.identify("text"), loaded.identify("text"))
        .collect()
    )
    assert all(expected == actual for expected, actual in predictions)


def test_loaded_language_identifier_preserves_rare_contexts(spark, tmp_path):
    training_df = literal_rows(
        spark,
        [("aa", generate_text(3, 200)), ("zz", generate_text(4, 200, "xyzé"))],
        "lang string, text string",
    )
    LanguageIdentifier.fit(training_df, max_nodes=100).save(
        spark, str(tmp_path / "model")
    )
    loaded = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    documents_df = make_documents_df(spark, TEXTS)
    assert_same_rows(
        loaded.judge(documents_df),
        LanguageIdentifier.fit(training_df).judge(documents_df),
    )


def test_loaded_language_model_preserves_words_outside_lexicon(spark, tmp_path):
    training_df = make_documents_df(spark, [*TEXTS, (99, generate_text(5, 400, "abc"))])
    fitted = LanguageModel.fit(training_df, 5, 30, BaumWelch(states=2, iterations=1))
    fitted.save(spark, str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(loaded.score(training_df), fitted.score(training_df))
