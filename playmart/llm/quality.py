"""Score text quality with boosted trees trained on text statistics."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from playmart.functions.columns import ColumnOrName
from playmart.llm.arrays import MEGABYTE, apply_in_slices, list_array
from playmart.llm.boosted_trees import BoostedTrees, Boosting
from playmart.llm.corpus import utf8
from playmart.llm.model_files import read_arrays, write_arrays
from playmart.llm.text_statistics import text_statistics
from playmart.operators.partitioning import repartition_small_input

# The threshold is below 0.5 because dropping a good text is considered worse than keeping a low-quality one.
MIN_QUALITY_SCORE = 0.3
SLICE_BYTES = MEGABYTE


@dataclass(frozen=True)
class QualityClassifier:
    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        boosting: Boosting | None = None,
    ) -> QualityClassifier:
        """Train on `documents` using `labels` (`doc_id`, `quality`), where 1 is high quality and 0 is low quality.

        The trees are fitted in a single process on at most `max_examples` documents, sampled by ID hash.
        This also bounds the size of the label broadcast, which avoids shuffling text. Null IDs and other label
        values are ignored. IDs are deduplicated, keeping the lowest label. With no examples, all scores are 0.5.
        """
        valid_labels_df = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"))
        )
        matched_labels_df = valid_labels_df.join(
            documents.select("doc_id"), "doc_id", "semi"
        )
        sample_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )

        texts_df = repartition_small_input(documents.select("doc_id", "text")).join(
            broadcast(sample_df), "doc_id"
        )
        features = apply_in_slices(
            _feature_lists, utf8("text"), "array<double>", SLICE_BYTES
        )
        features_df = texts_df.select("doc_id", "label", features.alias("features"))
        deduplicated_df = features_df.groupBy("doc_id", "label").agg(
            F.max("features").alias("features")
        )
        examples = deduplicated_df.toArrow().sort_by("doc_id")

        feature_matrix = (
            pc.list_flatten(examples["features"])
            .to_numpy()
            .reshape(-1, len(_feature_names()))
        )
        return cls(
            BoostedTrees.fit(
                feature_matrix, examples["label"].to_numpy(), boosting or Boosting()
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityClassifier:
        """Load a classifier written by `save`. Raises if its feature names differ from the current ones."""
        arrays = read_arrays(spark, folder, cls.__name__)
        if arrays.pop("feature_names").tolist() != _feature_names():
            raise ValueError(
                f"the classifier in {folder} was fitted on other text statistics; fit it again"
            )
        return cls(BoostedTrees(arrays.pop("base_margin").item(), **arrays))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder."""
        write_arrays(
            spark,
            folder,
            type(self).__name__,
            asdict(self.trees) | {"feature_names": _feature_names()},
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is high quality. Nulls are scored as empty strings."""
        return apply_in_slices(self._scores, utf8(text), "double", SLICE_BYTES)

    def drop_poor(
        self, documents: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Return the rows whose `text` scores at least `min_score`, unchanged."""
        return documents.filter(self.score("text") >= min_score)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.trees.probabilities(_extract_features(texts)))


def _feature_names() -> list[str]:
    return list(text_statistics(pa.array([b""])))


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    feature_matrix = _extract_features(texts)
    return list_array(
        feature_matrix.ravel(),
        np.arange(len(feature_matrix) + 1) * feature_matrix.shape[1],
    )
