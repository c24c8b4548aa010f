"""Exact top-k item similarity by basket co-occurrence, for baskets of any size.

A small basket is expanded into pairs within its partition, and these are pre-aggregated before the shuffle.
A large basket is split into tiles of bounded size that go to different tasks. The largest baskets have too
many pairs to shuffle and are not expanded: each is encoded as one bit in its items' bitmasks. Pairs that
co-occur only in those baskets are searched last, once each item has a score threshold for pruning, and each
task emits only its top pairs per item.

Each item is represented by a profile, a struct of `id`, number of `baskets` and `mask`, so that the
aggregated pairs need no further join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.functions.columns import explode_symmetric_pair
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_fully
from playmart.operators.ranking import top_per_group
from playmart.scratch import materialize_with_metrics, scratch_table

# Baskets with more items than this are large. A tile pairs two blocks of about this many items each.
TILE_ITEMS = 256
_MASK_BITS = 63


def most_similar_items(
    memberships: DataFrame, count: int, min_shared: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the top `count` `other` items per `item` with their `rank`, ordered by `jaccard` similarity and then id.

    `memberships` holds distinct (`basket`, `item`) pairs and is scanned several times. Only pairs with
    at least `min_shared` `shared` baskets are considered.
    """
    large_baskets, stats = materialize_with_metrics(
        scratch_table, _large_baskets(memberships, tile_items), baskets=F.count("*")
    )
    annotated = lookup_join(memberships, large_baskets, ["basket"], "left").fillna(
        {"strips": 1, "bit": 0}
    )
    item_stats = annotated.groupBy("item").agg(
        F.count("*").alias("baskets"), bit_or("bit").alias("mask")
    )
    profiles = _with_profile(
        scratch_table(item_stats.filter(col("baskets") >= min_shared))
    )
    cooccurrences = _pairs_by_tile(
        lookup_join(annotated.filter("bit = 0"), profiles, ["item"])
    ).withColumn("met", lit(1))
    if not stats["baskets"]:
        return _top_pairs_per_item(
            _score_cooccurrences(cooccurrences, min_shared), count
        )

    # Sample random pairs to seed a score threshold even for items that occur only in masked baskets.
    masked_items = profiles.filter(bit_count("mask") >= min_shared)
    hash_bucket = pmod(
        xxhash64("item"), lit(max(math.ceil(masked_items.count() / tile_items), 1))
    )
    sampled_pairs = _pairs_by_tile(
        masked_items.withColumns({"basket": hash_bucket, "strips": lit(1)})
    )
    initial_pairs = cooccurrences.unionByName(sampled_pairs.withColumn("met", lit(0)))
    initial_top_pairs = scratch_table(
        _top_pairs_per_item(_score_cooccurrences(initial_pairs, min_shared), count)
    )

    thresholds = initial_top_pairs.filter(col("rank") == count).select(
        "item", col("jaccard").alias("bar")
    )
    mask_top_pairs = _top_pairs_per_item(
        _pairs_by_mask(
            masked_items.join(thresholds, "item", "left").fillna({"bar": 0}),
            count,
            min_shared,
        ),
        count,
    )
    # If both passes find a pair, the first has its full count, so deduplicate by taking the maximum.
    merged = initial_top_pairs.unionByName(mask_top_pairs).groupBy("item", "other")
    return _top_pairs_per_item(
        merged.agg(F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard")),
        count,
    )


def _with_profile(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "profile", struct(col("item").alias("id"), "baskets", "mask")
    )


def _top_pairs_per_item(pairs: DataFrame, count: int) -> DataFrame:
    top_pairs = top_per_group(pairs, ["item"], [desc("jaccard"), "other"], count)
    return top_pairs.select("item", "rank", "other", "shared", "jaccard")


def _score_cooccurrences(cooccurrences: DataFrame, min_shared: int) -> DataFrame:
    pairs = cooccurrences.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    scored = _with_similarity(
        pairs.agg(F.sum("met").alias("met")), col("met"), min_shared
    )
    return scored.select(explode_symmetric_pair("item", "other"), "shared", "jaccard")


def _with_similarity(
    pairs: DataFrame, unmasked_count: Column, min_shared: int
) -> DataFrame:
    """Add the Jaccard similarity of profiles `a` and `b`, which share `unmasked_count` baskets outside their masks."""
    a = col("a")
    b = col("b")
    shared = col("shared")
    return (
        pairs.withColumn(
            "shared", unmasked_count + bit_count(a.mask.bitwiseAND(b.mask))
        )
        .filter(shared >= min_shared)
        .withColumns(
            {
                "item": a.id,
                "other": b.id,
                "jaccard": shared / (a.baskets + b.baskets - shared),
            }
        )
    )


def _large_baskets(memberships: DataFrame, tile_items: int) -> DataFrame:
    """Return each large basket's number of blocks (`strips`), and assign a unique mask `bit` to each of the largest."""
    large_baskets = (
        memberships.groupBy("basket").count().filter(col("count") > tile_items)
    )
    largest_baskets = large_baskets.orderBy(desc("count"), "basket").limit(_MASK_BITS)
    largest_first = sort_array(
        collect_list(struct("count", "basket")), asc=False
    ).basket
    bit_positions = largest_baskets.select(
        posexplode(largest_first).alias("place", "basket")
    )
    num_blocks = ceil(col("count") / tile_items).alias("strips")
    bit = call_function("shiftleft", lit(1).cast("bigint"), "place").alias("bit")
    return large_baskets.join(broadcast(bit_positions), "basket", "left").select(
        "basket", num_blocks, bit
    )


def _pairs_by_tile(memberships: DataFrame) -> DataFrame:
    """Generate each basket's item pairs by hashing its items into `strips` blocks.

    A tile is a pair of blocks, so every item pair belongs to exactly one tile.
    """
    tiled = (
        memberships.withColumn("strip", pmod(xxhash64("item"), "strips"))
        .withColumn("facing", explode(sequence(lit(0), col("strips") - 1)))
        .withColumns(
            {"low": least("strip", "facing"), "high": greatest("strip", "facing")}
        )
    )

    def collect_profiles(side: str) -> Column:
        return collect_list(when(col("strip") == col(side), col("profile")))

    return (
        repartition_fully(tiled, "basket", "low", "high")
        .groupBy("basket", "low", "high")
        .agg(
            collect_profiles("low").alias("lows"),
            collect_profiles("high").alias("highs"),
        )
        .withColumn("a", explode("lows"))
        .withColumn("b", explode("highs"))
        .filter("low < high OR a.id < b.id")
        .select("a", "b")
    )


def _pairs_by_mask(masked_items: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Score pairs on masked baskets only, keeping those that reach their first item's threshold (`bar`).

    Items with the same mask have the same overlap with any other item, so the least frequent of them are
    the most similar. `count` + 1 candidates are kept per mask, because an item cannot match itself.

    Prefix filtering: a pair is matched only in its smallest shared basket. To reach the threshold it must share
    that fraction of the item's baskets, which rules out the item's largest baskets and prunes most items entirely.
    """

    def explode_prefix_positions(min_overlap: Column) -> Column:
        bit_positions = sequence(lit(0), lit(_MASK_BITS - 1))
        largest_first = F.filter(
            bit_positions, lambda position: getbit("mask", position) == 1
        )
        return explode(F.slice(largest_first, min_overlap, _MASK_BITS)).alias("place")

    least_frequent = top_per_group(
        masked_items, ["mask"], ["baskets", "item"], count + 1
    )
    candidates = scratch_table(
        least_frequent.select(
            col("profile").alias("b"), explode_prefix_positions(lit(min_shared))
        )
    )
    required_overlap = least(
        greatest(floor(col("bar") * col("baskets")), lit(min_shared)),
        lit(_MASK_BITS + 1),
    )
    probes = masked_items.select(
        col("profile").alias("a"),
        "bar",
        explode_prefix_positions(required_overlap.cast("int")),
    )
    pairs = lookup_join(
        repartition_fully(scratch_table(probes), "a"), candidates, ["place"]
    ).filter("a.id != b.id")
    is_smallest_shared = (
        call_function("shiftright", col("a.mask").bitwiseAND(col("b.mask")), "place")
        == 1
    )
    return _with_similarity(
        pairs.filter(is_smallest_shared), lit(0).cast("bigint"), min_shared
    ).filter("jaccard >= bar")
