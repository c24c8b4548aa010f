"""Score texts by their likelihood under a hidden Markov language model and a unigram baseline.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. States emit the end
token, a frequent word, or a rare-word symbol whose probability is divided among rare words by count. The
full word counts stay in a table: tasks receive only the most frequent words, and a join looks up the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from playmart.llm.arrays import (
    MEGABYTE,
    apply_in_slices,
    binary_array,
    flatten_bytes,
    list_array,
    tokenize_lowercase,
    lengths_to_offsets,
    iter_slices,
    segment_sums,
    struct_array,
)
from playmart.llm.corpus import utf8
from playmart.llm.frequent import filter_most_frequent
from playmart.llm.hmm import SYMBOL_DTYPE, BaumWelch, HiddenMarkovModel
from playmart.llm.model_files import read_arrays, write_arrays
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_small_input
from playmart.scratch import materialize_with_metrics, scratch_table

# Additive smoothing pseudocount, applied to every token and to one extra token representing all unseen words.
SMOOTHING = 0.1
END, RARE, FIRST_WORD = 0, 1, 2
# Longer words are looked up by the join, so the lexicon's word count bounds its size in bytes.
LEXICON_WORD_BYTES = 64
LEXICON_TOTALS = ("emitted_words", "texts", "tokens", "distinct_tokens")
SLICE_BYTES = 8 * MEGABYTE


@dataclass(frozen=True)
class Lexicon:
    """The most frequent `words` and their `counts` in descending count order, plus training corpus totals."""

    words: pa.Array
    counts: np.ndarray
    emitted_words: int
    texts: int
    tokens: int
    distinct_tokens: int

    @property
    def total_weight(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct_tokens + 1)

    @property
    def symbol_weights(self) -> np.ndarray:
        """Return the smoothed count of each symbol."""
        emitted_counts = self.counts[: self.emitted_words]
        n_rare_words = self.distinct_tokens - bool(self.texts) - len(emitted_counts)
        rare_weight = (
            self.tokens - self.texts - emitted_counts.sum() + SMOOTHING * n_rare_words
        )
        return np.concatenate([[self.texts, rare_weight], emitted_counts]) + SMOOTHING

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon length if the word is missing."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def symbols(
        self, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map word ranks to symbols, appending `END` to each text. Return the symbols and updated offsets."""
        word_symbols = np.where(
            ranks < self.emitted_words, FIRST_WORD + ranks, RARE
        ).astype(SYMBOL_DTYPE)
        return np.insert(word_symbols, offsets[1:], END), offsets + np.arange(
            len(offsets)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words, offsets = tokenize_lowercase(texts)
        return binary_array(*self.symbols(self.ranks(words), offsets))


@dataclass(frozen=True)
class LanguageModel:
    word_counts: DataFrame
    lexicon: Lexicon
    chain: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        emitted_words: int = 16_000,
        lexicon_words: int = 400_000,
        training: BaumWelch | None = None,
    ) -> LanguageModel:
        """Train on all tokens in the `text` column. Nulls are treated as empty, and duplicate rows count each time.

        The top `emitted_words` words get their own emission probability in each state. `lexicon_words` limits
        the number of word counts sent to every task.
        """
        if FIRST_WORD + emitted_words > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError(
                f"at most {np.iinfo(SYMBOL_DTYPE).max - FIRST_WORD} words can be emitted"
            )
        texts_df = repartition_small_input(documents.select(utf8("text").alias("text")))
        partial_counts_df = texts_df.mapInArrow(
            _count_words, "word binary, count bigint"
        )
        word_counts_df, metrics = materialize_with_metrics(
            scratch_table,
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
            words=coalesce(F.sum("count"), lit(0)),
            distinct=count("*"),
        )
        short_words_df = word_counts_df.filter(length("word") <= LEXICON_WORD_BYTES)
        top_words = filter_most_frequent(
            short_words_df, col("count"), lexicon_words
        ).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        text_count = documents.count()
        lexicon = Lexicon(
            words=top_words["word"].combine_chunks().cast(pa.binary()),
            counts=top_words["count"].to_numpy(),
            emitted_words=min(emitted_words, len(top_words)),
            texts=text_count,
            tokens=metrics["words"] + text_count,
            distinct_tokens=metrics["distinct"] + bool(text_count),
        )

        symbols = apply_in_slices(lexicon.encode, "text", "binary", SLICE_BYTES)
        sequences_df = scratch_table(texts_df.select(symbols.alias("symbols")))
        frequencies = lexicon.symbol_weights / lexicon.symbol_weights.sum()
        return cls(
            word_counts_df,
            lexicon,
            HiddenMarkovModel.fit(sequences_df, frequencies, training or BaumWelch()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by `save`. The full word counts are read lazily from `folder` at scoring time."""
        arrays = read_arrays(spark, f"{folder}/arrays", cls.__name__)
        words = binary_array(arrays.pop("word_bytes"), arrays.pop("word_offsets"))
        lexicon = Lexicon(
            words,
            arrays.pop("counts"),
            **{name: arrays.pop(name).item() for name in LEXICON_TOTALS},
        )
        return cls(
            spark.read.parquet(f"{folder}/word_counts"),
            lexicon,
            HiddenMarkovModel(**arrays),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The arrays are written last so that a partial write cannot be loaded."""
        self.word_counts.write.parquet(f"{folder}/word_counts")
        word_bytes, word_offsets = flatten_bytes(self.lexicon.words)
        word_arrays = {
            "word_bytes": word_bytes,
            "word_offsets": word_offsets,
            "counts": self.lexicon.counts,
        }
        totals = {name: getattr(self.lexicon, name) for name in LEXICON_TOTALS}
        write_arrays(
            spark,
            f"{folder}/arrays",
            type(self).__name__,
            word_arrays | totals | asdict(self.chain),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

        Both scores are log10 probabilities of the full text: `base_score` under the unigram baseline and `score`
        under the HMM. A null or empty text has only the end token. Duplicate rows are scored separately.
        A model trained on an empty corpus returns 0 for `n_known` and `base_score`.
        """
        schema = "n_tokens bigint, n_known bigint, base_score double, score double, unlisted array<binary>"
        score_fn = partial(_score_listed, self.lexicon, self.chain)
        partial_scores = apply_in_slices(
            score_fn, utf8("text"), schema, SLICE_BYTES // 2
        )
        scored_df = repartition_small_input(documents.select("doc_id", "text")).select(
            "doc_id", partial_scores.alias("parts")
        )
        indexed_df = scratch_table(
            scored_df.select(
                monotonically_increasing_id().alias("row"), "doc_id", "parts.*"
            )
        )

        unmatched_words_df = indexed_df.select("row", explode("unlisted").alias("word"))
        log_weight = log10(coalesce("count", lit(0)) + SMOOTHING)
        corrections_df = (
            lookup_join(unmatched_words_df, self.word_counts, ["word"], "left")
            .groupBy("row")
            .agg(count("count").alias("more_known"), F.sum(log_weight).alias("weights"))
        )
        return indexed_df.join(corrections_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("more_known")).alias("n_known"),
            (col("base_score") + zeroifnull("weights")).alias("base_score"),
            (col("score") + zeroifnull("weights")).alias("score"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"], SLICE_BYTES):
            yield pa.record_batch(
                tokenize_lowercase(texts)[0].value_counts().flatten(), ["word", "count"]
            )


def _score_listed(
    lexicon: Lexicon, chain: HiddenMarkovModel, texts: pa.Array
) -> pa.Array:
    """Compute partial scores, excluding the log10 weights of the out-of-lexicon words returned in `unlisted`."""
    words, offsets = tokenize_lowercase(texts)
    ranks = lexicon.ranks(words)
    in_lexicon = ranks < len(lexicon.words)
    is_rare = ranks >= lexicon.emitted_words
    log_weights = np.append(np.log10(lexicon.counts + SMOOTHING), 0)[ranks]
    end_log_weight, rare_log_weight = np.log10(lexicon.symbol_weights[[END, RARE]])
    n_tokens = np.diff(offsets) + 1
    rare_log_probs = segment_sums((log_weights - rare_log_weight) * is_rare, offsets)
    return struct_array(
        n_tokens=n_tokens,
        n_known=segment_sums(in_lexicon, offsets) + bool(lexicon.texts),
        base_score=segment_sums(log_weights, offsets)
        + end_log_weight
        - n_tokens * np.log10(lexicon.total_weight),
        score=chain.log10_likelihoods(*lexicon.symbols(ranks, offsets))
        + rare_log_probs,
        unlisted=list_array(
            words.filter(~in_lexicon), lengths_to_offsets(~in_lexicon)[offsets]
        ),
    )
