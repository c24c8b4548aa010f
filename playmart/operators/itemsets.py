"""Frequent pairs and triples, mined level by level with Apriori (Agrawal and Srikant, VLDB 1994).

MLlib's FP-growth cannot limit itemsets to three items, and a few accounts that loop one playlist would
make it enumerate every subset of that playlist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
)

from playmart.functions.columns import ColumnOrName
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_fully
from playmart.scratch import materialize, scratch_table

# Large baskets are distributed in chunks, each of which generates up to this many of the basket's suffixes.
CHUNK_ITEMS = 64


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_ITEMS
) -> DataFrame:
    """Return the itemsets `a` < `b` < `c` whose support (`baskets`) is at least `min_baskets`. `c` is null for pairs.

    `basket_items` has distinct (`basket`, `item`) rows and is read several times. Infrequent items are
    pruned first. If `min_baskets` is a fixed fraction s of all baskets, the number of frequent items is at
    most the mean basket size divided by s, regardless of the size of the data or of any one basket.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    baskets = _collect_sorted_items(
        lookup_join(basket_items, scratch_table(frequent_items), ["item"], "semi"),
        ["basket"],
        "item",
    )
    chunk_offset = explode(sequence(lit(0), size("rest") - 1, lit(chunk_size)))
    chunks = repartition_fully(
        baskets.withColumn("skipped", chunk_offset), "basket", "skipped"
    )
    chunks = chunks.withColumn(
        "rest", F.slice("rest", col("skipped") + 1, size("rest"))
    )
    singletons = _extend_itemsets(chunks, "a", F.slice("rest", 1, chunk_size)).filter(
        "size(rest) > 0"
    )
    # Merge identical suffixes, and spread each chunk's suffixes across tasks.
    suffixes = singletons.groupBy("a", "rest").agg(count("*").alias("copies"))
    suffixes = materialize(
        repartition_fully(suffixes, "a", "rest").withColumn(
            "tail", monotonically_increasing_id()
        )
    )
    candidate_pairs = _extend_itemsets(suffixes, "b").drop("rest")

    def count_frequent(itemsets: DataFrame, *item_cols: str) -> DataFrame:
        return (
            itemsets.groupBy(*item_cols)
            .agg(F.sum("copies").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )

    pairs = scratch_table(count_frequent(candidate_pairs, "a", "b"))

    def prune_infrequent(itemsets: DataFrame, *pair_cols: str) -> DataFrame:
        return lookup_join(
            itemsets, pairs.select("a", "b").toDF(*pair_cols), pair_cols, "semi"
        )

    # Prune each suffix to the items that form a frequent pair with its first item before exploding it twice more.
    pruned_suffixes = _collect_sorted_items(
        prune_infrequent(candidate_pairs, "a", "b"), ["tail", "a", "copies"], "b"
    )
    candidate_triples = _extend_itemsets(
        _extend_itemsets(pruned_suffixes, "b"), "c"
    ).drop("rest", "tail")
    triples = count_frequent(
        prune_infrequent(candidate_triples, "b", "c"), "a", "b", "c"
    )
    return triples.unionByName(pairs, allowMissingColumns=True)


def _collect_sorted_items(df: DataFrame, keys: list[str], item_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(sort_array(collect_list(item_col)).alias("rest"))


def _extend_itemsets(
    itemsets: DataFrame, item_col: str, candidates: ColumnOrName = "rest"
) -> DataFrame:
    """Extend each itemset by each of `candidates`, a prefix of the sorted `rest`. Only greater items stay in `rest`."""
    exploded = itemsets.select("*", posexplode(candidates).alias("place", item_col))
    return exploded.withColumn(
        "rest", F.slice("rest", col("place") + 2, size("rest"))
    ).drop("place")
