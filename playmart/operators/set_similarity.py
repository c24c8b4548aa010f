"""Jaccard similarity self-join: MinHash LSH generates candidate pairs, which are then verified exactly.

Two sets have the same minimum hash with a probability equal to their similarity (Broder, 1997). They
become candidates if they agree on all hashes of any one band. Sharing a popular item is not enough to
form a pair: only highly similar sets are likely to agree on a whole band.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playmart.functions.columns import ColumnOrName, as_column
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_fully
from playmart.scratch import scratch_table

HASHES_PER_BAND = 5
# Sets are hashed in slices of about this many items, so that a very large set is spread across tasks.
SLICE_ITEMS = 10_000

_PAIR_COLUMNS = ("small", "small_size", "large", "large_size")


def similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int, miss_rate: float = 0.001
) -> DataFrame:
    """Find the owner pairs `a` < `b` whose sets have a `jaccard` similarity of at least `threshold`.

    `members` has distinct (`owner`, `item`) rows and is read several times. Sets smaller than `min_size`
    are excluded. `shared` is the size of a pair's intersection. All reported values are exact. `miss_rate`
    is the false negative rate for pairs exactly at the threshold; it is much lower for more similar pairs.
    """
    band_match_prob = float(threshold) ** HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
        if threshold < 1
        else 1
    )
    candidates = scratch_table(
        _candidate_pairs(
            scratch_table(_band_keys(members, min_size, num_bands)), threshold
        )
    )
    candidate_items = lookup_join(
        members.withColumnRenamed("owner", "small"), candidates, ["small"]
    )
    intersection_size = col("shared")
    union_size = col("small_size") + col("large_size") - intersection_size
    return (
        candidate_items.join(
            members.withColumnRenamed("owner", "large"), ["large", "item"], "semi"
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold(intersection_size, threshold, union_size))
        .select(
            least("small", "large"),
            greatest("small", "large"),
            intersection_size,
            intersection_size / union_size,
        )
        .toDF("a", "b", "shared", "jaccard")
    )


def _band_keys(members: DataFrame, min_size: int, num_bands: int) -> DataFrame:
    """Return each `owner`'s set `size` and one LSH bucket `key` per band, hashed from the band's MinHash values."""
    sizes = (
        members.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    slice_id = pmod(xxhash64("item"), ceil(col("size") / SLICE_ITEMS))
    sliced = lookup_join(members, scratch_table(sizes), ["owner"]).withColumn(
        "slice", slice_id
    )
    min_hashes = [
        F.min(xxhash64("item", "band", lit(seed))) for seed in range(HASHES_PER_BAND)
    ]
    return (
        repartition_fully(sliced.withColumn("item", xxhash64("item")), "owner", "slice")
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("owner", "size", "band")
        .agg(xxhash64(*min_hashes).alias("key"))
        .select("key", "owner", "size")
    )


def _candidate_pairs(band_keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair owners that share a bucket key and have similar set sizes, with the `small` set first."""
    shared_keys = scratch_table(
        band_keys.groupBy("key").count().filter("count > 1").select("key")
    )
    collisions = scratch_table(lookup_join(band_keys, shared_keys, ["key"], "semi"))
    return (
        lookup_join(
            collisions.toDF("key", "large", "large_size"),
            collisions.toDF("key", "small", "small_size"),
            ["key"],
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(_meets_threshold("small_size", threshold, "large_size"))
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _meets_threshold(
    numerator: ColumnOrName, threshold: Fraction, denominator: ColumnOrName
) -> Column:
    """Check `numerator / denominator >= threshold` using integer arithmetic."""
    return (
        as_column(numerator) * threshold.denominator
        >= as_column(denominator) * threshold.numerator
    )
