"""Near-duplicate document detection with SimHash (Charikar, 2002).

Two documents share an edge if their fingerprints are within Hamming distance `max_distance`, and each connected
component is a group. Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from playmart.functions.columns import ColumnOrName
from playmart.llm.arrays import MEGABYTE, apply_in_slices
from playmart.llm.corpus import DOCUMENT_KEY, identity, utf8
from playmart.llm.hamming_balls import find_spanning_edges
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_small_input
from playmart.operators.ranking import top_per_group
from playmart.scratch import scratch_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive words joined
    by spaces, or all words of a shorter text. Repeated shingles count each time. Null texts and texts with no
    words hash to 0.
    """
    return apply_in_slices(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        utf8(text),
        "bigint",
        4 * MEGABYTE,
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Texts with no words are grouped like any other duplicates. Duplicate rows are all returned. Rows with a
    null id still connect other rows; a group containing only null ids has a null `component_id`.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    canonical_docs = _get_canonical_documents(clusters).select(
        "group", col("doc_id").alias("component_id")
    )
    components = scratch_table(
        lookup_join(
            clusters.select("fingerprint", "group"), canonical_docs, ["group"]
        ).drop("group")
    )
    members = lookup_join(
        fingerprints.select("doc_id", "fingerprint"), components, ["fingerprint"]
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each group found by `find_near_duplicate_groups`."""
    canonical_docs = _get_canonical_documents(
        _cluster_fingerprints(
            _materialize_fingerprints(documents, shingle_words), max_distance
        )
    )
    deduped = top_per_group(
        documents.select(*identity(), struct("*").alias("row")),
        DOCUMENT_KEY,
        DOCUMENT_KEY,
        1,
    )
    return deduped.join(canonical_docs, list(DOCUMENT_KEY), "semi").select("row.*")


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    texts = repartition_small_input(documents.select("doc_id", "text"))
    return scratch_table(
        texts.select(
            *identity(),
            "doc_id",
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its `group`, identified by a member fingerprint."""
    deduped = scratch_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    components = connected_components(
        find_spanning_edges(deduped, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    group = coalesce("component", "fingerprint").alias("group")
    return scratch_table(
        deduped.join(components, "fingerprint", "left").select(
            "fingerprint", "first", group
        )
    )


def _get_canonical_documents(clusters: DataFrame) -> DataFrame:
    return (
        clusters.groupBy("group")
        .agg(F.min("first").alias("first"))
        .select("group", "first.*")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(fingerprint_bits, texts.to_pylist(), strict=True):
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        hash_bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        row_bits[:] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))
