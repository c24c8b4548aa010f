"""Broadcast and salted joins for large inputs with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playmart.operators.partitioning import (
    estimated_bytes,
    row_salt,
    shuffle_partitions,
)
from playmart.scratch import materialize, materialize_with_metrics

JoinType = Literal["inner", "left", "semi", "anti"]

# A hot key is salted into slices of at least this many rows, capped at the number needed to balance all partitions.
SLICE_ROWS = 1_000
MAX_SLICES_PER_PARTITION = 32
# Only this many of the hottest keys are salted, which bounds the broadcast key list (16 bytes per key).
# Any other key has less than 1/100,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Tell whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join skewed `rows` with a smaller `lookup`, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Shuffle-join, salting the hot keys of `rows` and replicating their `lookup` rows for each salt value.

    The keys of `rows` are counted eagerly in a separate job, so materialize expensive inputs first.
    The salt hashes every column, so drop unused columns first.

    Adaptive query execution could split a hot key without counting, but not when the lookup comes
    directly from an aggregation, as most do.
    """
    if rows.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"both sides need the same types in {list(on)}, or equal keys would hash differently"
        )
    key_hash = xxhash64(*on).alias("_key")
    hot_keys, metrics = materialize_with_metrics(
        materialize, _hot_keys(rows, key_hash, slice_rows), keys=count("*")
    )
    if not metrics["keys"]:
        return rows.join(lookup, list(on), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_slice_counts = df.select("*", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return with_slice_counts.select(*df.columns, salt.alias("_salt"))

    num_slices = coalesce("_slices", lit(1))
    left = add_salt(rows, pmod(row_salt(rows), num_slices))
    right = add_salt(lookup, explode(sequence(lit(0), num_slices - 1)))
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def _hot_keys(rows: DataFrame, key_hash: Column, slice_rows: int) -> DataFrame:
    max_slices = MAX_SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    return (
        rows.groupBy(key_hash)
        .count()
        .filter(col("count") >= 2 * slice_rows)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(
            "_key",
            least(floor(col("count") / slice_rows), lit(max_slices)).alias("_slices"),
        )
    )
