"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Each span of words is fingerprinted by the minimum hash of its shorter n-grams. Equal spans select
the same n-gram, so a join on fingerprints finds every shared span while using only a third of all
positions. Each hit is then extended and verified word by word. Only built-in functions are used.

A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from playmart.llm.corpus import DOCUMENT_KEY, identity
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join, salted_join
from playmart.operators.partitioning import repartition_small_input
from playmart.scratch import materialize_with_metrics, scratch_table

WINDOW_WORDS = 10
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# An n-gram's position is packed into the low bits below its hash, so one minimum yields both. Any Spark array index fits.
POSITION_BITS = 28
# Spark interprets higher-order array functions, so spans are winnowed in tiles of this size as plain columns to use codegen.
TILE_SPANS = 8
# Broadcast up to this many benchmark fingerprints, at 9 bytes each. Larger sets use a shuffle join.
MAX_BROADCAST_FINGERPRINTS = 4_000_000


@dataclass(frozen=True)
class Winnowing:
    """A fingerprint selection scheme that detects every shared sequence of `span` words."""

    span: int

    @property
    def gram_words(self) -> int:
        return self.span // 2 + 1

    @property
    def grams_per_span(self) -> int:
        return self.span - self.gram_words + 1

    def fingerprints(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per `fingerprint` of its `words`, with the selected n-gram's `position`.

        Exactly one output row per input row has `is_first` set. A row with too few words is kept once,
        with a null fingerprint.
        """
        tile = col("tile")
        last_start = size("words") - self.span
        tiles = explode(sequence(lit(0), greatest(last_start, lit(0)), lit(TILE_SPANS)))
        word_hashes = {
            f"word_{offset}": xxhash64(get("words", tile + offset))
            for offset in range(TILE_SPANS + self.span - 1)
        }
        ngram_hashes = {
            f"gram_{offset}": shiftleft(xxhash64(*ngram), POSITION_BITS).bitwiseOR(
                tile + offset
            )
            for offset, ngram in enumerate(
                _sliding_windows(list(word_hashes), self.gram_words)
            )
        }
        min_hashes = array(
            *(
                least(*cols) if cols[1:] else cols[0]
                for cols in _sliding_windows(list(ngram_hashes), self.grams_per_span)
            )
        )
        span_count = greatest(least(last_start - tile + 1, lit(TILE_SPANS)), lit(0))
        selected_hashes = posexplode_outer(
            array_distinct(F.slice(min_hashes, 1, span_count))
        ).alias("choice", "minimum")
        hashed_df = (
            rows.withColumn("tile", tiles)
            .withColumns(word_hashes)
            .withColumns(ngram_hashes)
        )
        return hashed_df.select("*", selected_hashes).select(
            *rows.columns,
            shiftright("minimum", POSITION_BITS).alias("fingerprint"),
            col("minimum")
            .bitwiseAND(2**POSITION_BITS - 1)
            .cast("int")
            .alias("position"),
            (tile + zeroifnull("choice") == 0).alias("is_first"),
        )


class ContaminationScan(NamedTuple):
    """The result of scanning documents for contamination. Both tables identify documents by `DOCUMENT_KEY`.

    Attributes:
        occurrences: Each matched `phrase`, with its zero-based word range [`start`, `stop`).
        documents: One row per scanned document, with its `doc_id` and `n_words`.
    """

    occurrences: DataFrame
    documents: DataFrame


def build_benchmark_windows(
    benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Materialize the windows of a benchmark (`item_id`, `text`) as `item_id` and `phrase` (space-joined words)."""
    words = col("words")
    starts = coalesce(_window_starts(words, window_words), array(lit(0)))
    phrases = transform(
        starts, lambda start: array_join(F.slice(words, start + 1, window_words), " ")
    )
    items_df = benchmark_df.select("item_id", _tokenize("text").alias("words"))
    return scratch_table(
        items_df.select("item_id", explode(phrases).alias("phrase"))
        .filter("phrase != ''")
        .distinct()
    )


def search(documents: DataFrame, windows_df: DataFrame) -> ContaminationScan:
    """Find occurrences of the windows from `build_benchmark_windows`, counting each document's words in the same pass.

    If the benchmark is small enough to broadcast, the scan tasks output only hits and word counts.
    """
    phrases_df = windows_df.select("phrase").distinct()
    lengths = [
        length
        for (length,) in phrases_df.select(size(split("phrase", " ")))
        .distinct()
        .collect()
    ]
    tokenized_df = repartition_small_input(documents.select("doc_id", "text")).select(
        *identity(), "doc_id", _tokenize("text").alias("words")
    )
    length_groups = _group_window_lengths(lengths or [WINDOW_WORDS])
    scan_dfs = [
        scratch_table(_find_hits_and_word_counts(tokenized_df, phrases_df, group))
        for group in length_groups
    ]
    candidates_df = union_all(map(_extract_candidate_phrases, scan_dfs, length_groups))
    return ContaminationScan(
        occurrences=lookup_join(
            candidates_df, phrases_df, ["phrase"], "semi"
        ).distinct(),
        documents=scan_dfs[0]
        .filter("is_first")
        .select(*DOCUMENT_KEY, "doc_id", "n_words"),
    )


def build_contamination_report(
    documents: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words covered by matched windows) and `item_ids` for each row of `documents`.

    `item_ids` holds the sorted, distinct ids of the matched benchmark items; an item with a null id counts toward
    `n_hit` but is not listed. Null and empty texts have no hits, and an empty benchmark matches nothing.
    """
    windows_df = build_benchmark_windows(benchmark_df, window_words)
    scan = search(documents, windows_df)
    occurrences_df = scratch_table(scan.occurrences)

    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding_window)), lit(0)
    )
    hits_df = (
        occurrences_df.withColumn("new", new_hit_count)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("new").alias("n_hit"))
    )

    matched_df = lookup_join(
        occurrences_df.select(*DOCUMENT_KEY, "phrase").distinct(),
        windows_df,
        ["phrase"],
    )
    items_df = matched_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    return scan.documents.join(
        hits_df.join(items_df, list(DOCUMENT_KEY)), list(DOCUMENT_KEY), "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark window. Other rows, including null texts and duplicates, are unchanged."""
    occurrences_df = search(
        documents, build_benchmark_windows(benchmark_df, window_words)
    ).occurrences
    contaminated_df = scratch_table(occurrences_df.select(*DOCUMENT_KEY).distinct())
    keyed_df = documents.select(*identity(), struct("*").alias("row"))
    return lookup_join(keyed_df, contaminated_df, DOCUMENT_KEY, "anti").select("row.*")


def _group_window_lengths(lengths: Sequence[int]) -> list[list[int]]:
    """Group window lengths that are within a factor of two, since each group requires a scan of the documents."""
    groups: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        if groups and 2 * length >= groups[-1][0]:
            groups[-1].append(length)
        else:
            groups.append([length])
    return groups


def _find_hits_and_word_counts(
    tokenized_df: DataFrame, phrases_df: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the `words` around each fingerprint match with a window of the given `lengths`, flagged `is_hit`.

    The first row of each document is always kept to carry its `n_words`.
    """
    winnowing = Winnowing(min(lengths))
    windows_df = phrases_df.select(split("phrase", " ").alias("words")).filter(
        size("words").isin(lengths)
    )
    prefixes_df = windows_df.select(F.slice("words", 1, winnowing.span).alias("words"))
    fingerprints_df = (
        winnowing.fingerprints(prefixes_df)
        .select("fingerprint", lit(True).alias("is_hit"))
        .distinct()
    )
    lookup_df, metrics = materialize_with_metrics(
        scratch_table, fingerprints_df, fingerprints=count("*")
    )

    lookback = winnowing.grams_per_span - 1
    context_start = greatest(col("position") - lookback, lit(0))
    context_words = F.slice("words", context_start + 1, lookback + max(lengths)).alias(
        "words"
    )
    document_cols = (
        *DOCUMENT_KEY,
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        "is_first",
    )
    probe_df = winnowing.fingerprints(tokenized_df).select(
        *document_cols, "fingerprint", context_start.alias("first"), context_words
    )
    if metrics["fingerprints"] <= MAX_BROADCAST_FINGERPRINTS:
        marked = probe_df.join(broadcast(lookup_df), "fingerprint", "left")
    else:
        marked = salted_join(probe_df, lookup_df, ["fingerprint"], "left")
    return marked.filter("is_hit OR is_first").withColumn(
        "words", when(col("is_hit"), col("words"))
    )


def _extract_candidate_phrases(marked: DataFrame, lengths: list[int]) -> DataFrame:
    start = col("first") + col("offset")
    return (
        marked.filter("is_hit")
        .withColumn("length", explode(lit(lengths)))
        .withColumn("offset", explode(_window_starts(col("words"), col("length"))))
        .select(
            *DOCUMENT_KEY,
            array_join(F.slice("words", col("offset") + 1, "length"), " ").alias(
                "phrase"
            ),
            start.alias("start"),
            (start + col("length")).alias("stop"),
        )
    )


def _tokenize(text_col: str) -> Column:
    from_chars = string.ascii_uppercase + SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(SEPARATORS)
    return array_remove(
        split(translate(coalesce(text_col, lit("")), from_chars, to_chars), " "), ""
    )


def _sliding_windows(names: list[str], length: int) -> list[list[str]]:
    return [names[start : start + length] for start in range(len(names) - length + 1)]


def _window_starts(values: Column, width: int | Column) -> Column:
    """Return the zero-based start index of every window of `width` elements, or null if the array is too short."""
    return when(size(values) >= width, sequence(lit(0), size(values) - width))
