"""Exact set membership as a column expression, using a Bloom filter cascade.

Based on Larisch et al., "CRLite" (2017). The first level holds the member keys, the second the
non-members that pass the first, the third the members that pass the second, and so on until no false
positives remain. The first level to reject a key determines its membership. Only built-in functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    forall,
    lit,
    sequence,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from playmart.scratch import materialize_with_metrics, scratch_table

# Levels are embedded in the query plan. With this many members among a trillion other keys, they take under 6 MB.
MAX_KEYS = 1_000_000
# Approximate upper bound on each level's false positive rate.
MAX_ERROR_RATE = 1 / 16
WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def build(
        cls, keys_df: DataFrame, key_count: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the `key` column, which has `key_count` rows. Bits are combined map-side before the shuffle."""
        probes = math.ceil(-math.log2(error_rate))
        word_count = math.ceil(key_count * probes / math.log(2) / WORD_BITS)
        probes_df = keys_df.select(
            "key", explode(sequence(lit(1), lit(probes))).alias("probe")
        )
        word, bit = _probe_position(col("key"), col("probe"), seed, word_count)
        words_by_index = dict(
            probes_df.groupBy(word)
            .agg(bit_or(call_function("shiftleft", expr("1L"), bit)))
            .collect()
        )
        return cls(
            seed,
            probes,
            tuple(words_by_index.get(index, 0) for index in range(word_count)),
        )

    def passes(self, key: Column) -> Column:
        # The optimizer folds this into one constant; a list would be sent to the JVM element by element.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            word, bit = _probe_position(key, probe, self.seed, len(self.words))
            return bit_get(words[word], bit) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build a cascade that distinguishes the keys in `members_df` from all other keys in `universe_df`.

        Both need a non-null `key` column, which may contain duplicates. The universe is scanned twice and
        never shuffled: the first level is sized to yield about as many false positive rows as there are members.
        """
        included_df, included_count = _materialize_and_count(
            members_df.select("key").distinct()
        )
        if included_count > MAX_KEYS:
            raise ValueError(
                f"a cascade holds up to {MAX_KEYS} keys, not {included_count}"
            )
        levels = []
        excluded_df = universe_df.select("key")
        excluded_count = universe_df.count()
        while included_count:
            error_rate = min(MAX_ERROR_RATE, included_count / max(excluded_count, 1))
            levels.append(
                BloomFilter.build(
                    included_df, included_count, error_rate, seed=len(levels)
                )
            )
            false_positives_df = (
                excluded_df.filter(levels[-1].passes(col("key")))
                .distinct()
                .join(included_df, "key", "anti")
            )
            excluded_df = included_df
            excluded_count = included_count
            included_df, included_count = _materialize_and_count(false_positives_df)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether `key` is a member. The result is exact for all members and all keys in the universe."""
        if not self.levels:
            return lit(False)
        is_member = when(~self.levels[0].passes(key), False)
        for depth, level in enumerate(self.levels[1:], 1):
            is_member = is_member.when(~level.passes(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _probe_position(
    key: Column, probe: Column, seed: int, word_count: int
) -> tuple[Column, Column]:
    """Return the word index and bit offset for one probe of a key."""
    digest = xxhash64(lit(seed), probe, key)
    return (shiftrightunsigned(digest, 6) % word_count).cast("int"), digest.bitwiseAND(
        WORD_BITS - 1
    ).cast("int")


def _materialize_and_count(keys_df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(
        scratch_table, keys_df, keys=count("*")
    )
    return materialized_df, metrics["keys"]
