"""Language identification by compression: predict the language whose model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    shiftright,
    when,
    zip_with,
)

from playmart.functions.columns import ColumnOrName
from playmart.llm.arrays import (
    MEGABYTE,
    apply_in_slices,
    list_array,
    offsets_to_segment_ids,
    iter_slices,
    segment_sums,
    struct_array,
)
from playmart.llm.corpus import utf8
from playmart.llm.frequent import filter_most_frequent
from playmart.llm.model_files import read_arrays, write_arrays
from playmart.llm.ppm import MAX_ORDER, ContextTree, extract_byte_ngrams, get_node_id
from playmart.llm.rare_contexts import (
    PAYLOAD_SCHEMA,
    Shards,
    compute_common_corrections,
    pack_shard_payloads,
    sum_corrections,
)
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_small_input
from playmart.scratch import materialize_with_metrics, scratch_table

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
SLICE_BYTES = 2 * MEGABYTE
EMPTY_CONTEXT = 1
PREDICTION_SCHEMA = "lang string, score double, bits double"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one PPM model per language.

    `trees` is sent to every task. If it is pruned to the frequent contexts, the `nodes` table holds all counts.
    """

    order: int
    trees: dict[str, ContextTree]
    nodes: DataFrame | None = None

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 4, max_nodes: int = 2_000_000
    ) -> LanguageIdentifier:
        """Count the byte n-grams of every `text` with a non-null `lang`, using contexts of up to `order` bytes.

        `max_nodes` limits the counts sent to every task, excluding unigrams. The rest stay in a table and
        are looked up by shard, so the limit does not affect code lengths. Duplicate rows are counted each
        time; languages with only null or empty texts are omitted.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
        labelled_df = repartition_small_input(
            documents.filter("lang IS NOT NULL").select(
                "lang", utf8("text").alias("text")
            )
        )
        partial_counts_df = labelled_df.mapInArrow(
            partial(_count_grams, order=order), "lang string, gram bigint, count bigint"
        )
        total_count = F.sum("count").alias("count")
        ngrams_df = partial_counts_df.groupBy("lang", "gram").agg(total_count)

        suffix_nodes = explode(
            array(
                *(get_node_id(col("gram"), length + 1) for length in range(order + 1))
            )
        )
        nodes_df = (
            ngrams_df.withColumn("node", suffix_nodes)
            .groupBy("lang", "node")
            .agg(total_count)
        )
        nodes_df, metrics = materialize_with_metrics(
            scratch_table, nodes_df, nodes=count("*")
        )
        if metrics["nodes"] <= max_nodes or not order:
            return cls(order, _build_context_trees(nodes_df, order))
        return cls(
            order,
            _build_context_trees(_filter_frequent_contexts(nodes_df, max_nodes), order),
            nodes_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageIdentifier:
        """Load a model written by `save`. The nodes table, if any, is read lazily from `folder` at prediction time."""
        arrays = read_arrays(spark, f"{folder}/arrays", cls.__name__)
        if arrays.pop("has_corrections", False):
            raise ValueError(
                f"{folder} lacks the counts of its rare contexts; fit the model again"
            )
        order = arrays.pop("order").item()
        nodes_df = (
            spark.read.parquet(f"{folder}/nodes")
            if arrays.pop("has_nodes", False)
            else None
        )
        trees = {
            name.removeprefix("tree/"): ContextTree(*arrays[name], order)
            for name in sorted(arrays)
        }
        return cls(order, trees, nodes_df)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The arrays are written last so that a partial write cannot be loaded."""
        if has_nodes := self.nodes is not None:
            self.nodes.write.parquet(f"{folder}/nodes")
        trees = {
            f"tree/{language}": [tree.nodes, tree.counts]
            for language, tree in self.trees.items()
        }
        arrays = {"order": self.order, "has_nodes": has_nodes, **trees}
        write_arrays(spark, f"{folder}/arrays", type(self).__name__, arrays)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the prediction fields described in `identify`. Supports any model size."""
        texts_df = repartition_small_input(documents.select("doc_id", "text"))
        if self.nodes is None:
            return texts_df.select(
                "doc_id", self.identify("text").alias("found")
            ).select("doc_id", "found.*")

        pruned_model = replace(self, nodes=None)
        partitioner = Shards.beyond(
            [*self.trees.values()], self.order, self.nodes.count()
        )
        schema = f"has_letter boolean, listed_bits array<double>, parcels array<struct<{PAYLOAD_SCHEMA}>>"
        score_fn = partial(
            pruned_model._code_listed,
            partitioner,
            *compute_common_corrections(self.nodes, self.trees, partitioner),
        )
        partial_scores = apply_in_slices(score_fn, utf8("text"), schema, SLICE_BYTES)
        scored_df = texts_df.select("doc_id", partial_scores.alias("parts"))
        # These IDs are consecutive within a partition, and therefore within a slice.
        indexed_df = scratch_table(
            scored_df.select(
                monotonically_increasing_id().alias("row"), "doc_id", "parts.*"
            )
        )

        corrections_df = sum_corrections(
            indexed_df, self.nodes, self.trees, partitioner
        )
        bits = coalesce(
            zip_with("listed_bits", "bits", lambda base, correction: base + correction),
            "listed_bits",
        )
        predict_fn = partial(_choose_from_lists, list(self.trees))
        prediction = apply_in_slices(
            predict_fn, when(col("has_letter"), bits), PREDICTION_SCHEMA, SLICE_BYTES
        )
        return (
            indexed_df.join(corrections_df, "row", "left")
            .select("doc_id", prediction.alias("found"))
            .select("doc_id", "found.*")
        )

    def identify(self, text: ColumnOrName) -> Column:
        """Predict the language of the full text, returning a struct of `lang`, `score` and `bits`.

        `bits` is the shortest code length, and `score` is that language's posterior probability under a
        uniform prior. Ties are broken by language name. Returns `und`, score 0 and null bits if the text
        is null or has no letters, or if the model has no languages.
        A column expression cannot perform a join, so this raises for models with a `nodes` table; use `judge`.
        """
        self._require_whole_trees()
        return apply_in_slices(
            self._identify, utf8(text), PREDICTION_SCHEMA, SLICE_BYTES
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits by text (rows) and language (columns). Each distinct n-gram is scored once."""
        self._require_whole_trees()
        ngrams, ngram_idx, offsets = _get_distinct_ngrams(texts, self.order)
        return _sum_by_text(self._gram_bits(ngrams), ngram_idx, offsets)

    def _gram_bits(self, ngrams: np.ndarray) -> np.ndarray:
        return np.array([tree.code_lengths(ngrams) for tree in self.trees.values()])

    def _require_whole_trees(self) -> None:
        if self.nodes is not None:
            raise ValueError(
                "this model keeps its rare contexts in a table; apply it with judge"
            )

    def _code_listed(
        self,
        partitioner: Shards,
        common_ngrams: np.ndarray,
        corrections: np.ndarray,
        texts: pa.Array,
    ) -> pa.Array:
        """Compute partial code lengths from the in-memory trees and the `corrections` for `common_ngrams`.

        The remaining rare-context n-grams of all texts are packed into shard payloads in the first row's `parcels`.
        """
        ngrams, ngram_idx, offsets = _get_distinct_ngrams(texts, self.order)
        ngram_bits = self._gram_bits(ngrams)
        shard_ids = partitioner.of(get_node_id(ngrams, self.order + 1))
        _, matched_idx, correction_idx = np.intersect1d(
            ngrams, common_ngrams, assume_unique=True, return_indices=True
        )
        ngram_bits[:, matched_idx] += corrections[:, correction_idx]
        shard_ids[matched_idx] = -1

        bits = _sum_by_text(ngram_bits, ngram_idx, offsets)
        has_letter = _has_letter(texts)
        text_idx = offsets_to_segment_ids(offsets)
        needs_lookup = (shard_ids >= 0)[ngram_idx] & has_letter[text_idx]
        lookup_idx = ngram_idx[needs_lookup]
        payloads = pack_shard_payloads(
            shard_ids[lookup_idx], ngrams[lookup_idx], text_idx[needs_lookup]
        ).to_struct_array()
        return struct_array(
            has_letter=has_letter,
            listed_bits=list_array(
                bits.ravel(), np.arange(len(texts) + 1) * len(self.trees)
            ),
            parcels=list_array(
                payloads, np.append(0, np.full(len(texts), len(payloads)))
            ),
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        return _predict_languages(
            list(self.trees), self.code_lengths(texts), _has_letter(texts)
        )


def _get_distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, the index of each byte's n-gram, and the text offsets."""
    ngrams, offsets = extract_byte_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    sorted_ngrams, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return sorted_ngrams, ranks[encoded.indices.to_numpy()], offsets


def _sum_by_text(
    ngram_bits: np.ndarray, ngram_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    bits = np.empty((len(offsets) - 1, len(ngram_bits)))
    for language_idx, language_bits in enumerate(ngram_bits):
        bits[:, language_idx] = segment_sums(language_bits[ngram_idx], offsets)
    return bits


def _choose_from_lists(languages: list[str], lists: pa.Array) -> pa.Array:
    """Predict languages from per-text lists of code lengths. The list is null for a text with no letters."""
    has_letter = lists.is_valid().to_numpy(zero_copy_only=False)
    code_lengths = np.zeros((len(lists), len(languages)))
    code_lengths[has_letter] = lists.flatten().to_numpy().reshape(-1, len(languages))
    return _predict_languages(languages, code_lengths, has_letter)


def _predict_languages(
    languages: list[str], code_lengths: np.ndarray, has_letter: np.ndarray
) -> pa.Array:
    # Append an infinite-cost sentinel column for "undetermined". argmin selects it only if there are no languages.
    bits = np.column_stack([code_lengths, np.full(len(code_lengths), np.inf)])
    best_idx = np.where(has_letter, bits.argmin(axis=1), len(languages))
    is_identified = best_idx < len(languages)
    min_bits = bits.min(axis=1)
    scores = np.zeros(len(bits))
    scores[is_identified] = 1 / np.exp2(
        min_bits[is_identified, None] - bits[is_identified]
    ).sum(axis=1)
    predictions = pa.array([*languages, UNDETERMINED]).take(best_idx)
    return struct_array(
        lang=predictions, score=scores, bits=pa.array(min_bits, mask=~is_identified)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array(
        [
            bool(LETTER.search(text.decode(errors="replace")))
            for text in texts.to_pylist()
        ]
    )


def _filter_frequent_contexts(nodes_df: DataFrame, max_nodes: int) -> DataFrame:
    """Keep up to `max_nodes` nodes from the most frequent contexts, and always keep unigram nodes.

    Contexts are ranked by their maximum relative frequency across languages. A context is therefore kept or
    dropped with all its nodes in all languages, and is never kept without its lower-order contexts.
    """
    language_totals_df = scratch_table(
        nodes_df.groupBy("lang").agg(F.sum("count").alias("size"))
    )
    context_nodes_df = nodes_df.withColumn("context", shiftright("node", 8))
    counts_df = lookup_join(
        context_nodes_df.groupBy("lang", "context").agg(F.sum("count").alias("uses")),
        language_totals_df,
        ["lang"],
    )
    frequencies_df = scratch_table(
        counts_df.groupBy("context").agg(
            F.max(col("uses") / col("size")).alias("share")
        )
    )
    top_nodes_df = filter_most_frequent(
        scratch_table(context_nodes_df.join(frequencies_df, "context")),
        col("share"),
        max_nodes,
    )
    is_unigram = col("context") == EMPTY_CONTEXT
    return (
        top_nodes_df.filter(~is_unigram)
        .select(*nodes_df.columns)
        .union(context_nodes_df.filter(is_unigram).select(*nodes_df.columns))
    )


def _build_context_trees(nodes_df: DataFrame, order: int) -> dict[str, ContextTree]:
    table, trees = nodes_df.toArrow(), {}
    for language in sorted(table["lang"].unique().to_pylist()):
        language_nodes = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree(
            language_nodes["node"].to_numpy(), language_nodes["count"].to_numpy(), order
        )
    return trees


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language)), SLICE_BYTES
            ):
                ngrams, counts = np.unique(
                    extract_byte_ngrams(texts, order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
