"""Community detection for items that share baskets, using modularity-maximizing label propagation.

Based on Barber and Clark (Phys. Rev. E 80, 2009): an item joins the community for which its affinity most
exceeds the value expected from its degree and the community's volume. This keeps a hub from absorbing everything.
Each basket gives an item one unit of edge weight, split evenly among the basket's other items. Labels propagate
from items to baskets, are counted there, and propagate back. Numeric ids are used internally to keep rows narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_fully, shuffle_partitions
from playmart.operators.ranking import number_rows
from playmart.scratch import materialize_with_metrics, scratch_table

# In each iteration one in this many items keeps its label, so that two neighbours cannot oscillate forever.
_FREEZE_MODULUS = 4
# Baskets of up to this many items are aggregated into one row. Larger ones are distributed across tasks by a join.
MAX_GATHERED_ITEMS = 1_000
# An item's baskets are stored in lists of about this length.
BASKETS_PER_LIST = 10_000
# Target number of affinities per task, so that the aggregation fits in memory.
_AFFINITIES_PER_TASK = 2_000_000


def modularity_communities(
    memberships: DataFrame, tolerance: float = 0.002, max_iterations: int = 100
) -> DataFrame:
    """Return the `community` and `degree` (number of shared baskets) of each `item` that shares a basket.

    `memberships` holds distinct (`basket`, `item`) pairs. The number of communities is not fixed, and each is connected.
    Every item starts with its own label. An iteration processes one row per membership and label in its
    basket: initially quadratic in the basket size, and far fewer once labels have merged.
    Converges when the total gain of the remaining moves is at most the fraction `tolerance` of the total
    edge weight, and raises `RuntimeError` if that takes more than `max_iterations`.
    """
    basket_sizes = (
        memberships.groupBy("basket")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    basket_sizes = scratch_table(
        basket_sizes.withColumn("number", monotonically_increasing_id())
    )
    named_memberships = lookup_join(memberships, basket_sizes, ["basket"]).selectExpr(
        "number AS basket", "item AS name", "others"
    )
    is_large = col("others") >= MAX_GATHERED_ITEMS
    aggregates = {
        "volume": count("*"),
        "large": count_if(is_large),
        "ties": F.sum(when(~is_large, col("others"))),
    }
    named_memberships, graph_stats = materialize_with_metrics(
        scratch_table, named_memberships, **aggregates
    )
    degrees = named_memberships.groupBy("name").agg(count("*").alias("degree"))
    if not graph_stats["volume"]:
        return degrees.selectExpr("name AS item", "degree", "name AS community")

    items = scratch_table(number_rows(degrees, ["name"], "item"))
    indexed_memberships = scratch_table(
        lookup_join(named_memberships, items, ["name"]).drop("name")
    )
    basket_lists = _basket_lists(indexed_memberships.filter(~is_large))
    large_memberships = indexed_memberships.filter(is_large).drop("degree")
    spark = memberships.sparkSession
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    num_partitions = max(
        (graph_stats["ties"] or 0) // _AFFINITIES_PER_TASK, parallelism
    )

    labels = items.select("item", "degree", col("item").alias("community"))
    for iteration in range(max_iterations):
        volumes = scratch_table(
            labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        )
        labels_with_volume = lookup_join(labels, volumes, ["community"])
        affinities = _small_basket_affinities(
            basket_lists, labels_with_volume, num_partitions
        )
        if graph_stats["large"]:
            affinities = affinities.unionByName(
                _large_basket_affinities(large_memberships, labels_with_volume)
            )
        community = when(_is_frozen(iteration), col("community")).otherwise(
            col("best.option")
        )
        updated = (
            _select_best_communities(affinities, graph_stats["volume"])
            .join(items, "item")
            .withColumn("community", community)
            .drop("name")
        )
        updated, metrics = materialize_with_metrics(
            scratch_table, updated, gain=F.sum(col("best.fit") - col("present_fit"))
        )
        labels = updated.select(*labels.columns)
        if metrics["gain"] <= tolerance * graph_stats["volume"]:
            return _restore_item_names(
                _split_disconnected_communities(
                    indexed_memberships.select("basket", "item"), labels
                ),
                items,
            )
    raise RuntimeError(
        f"the communities did not settle within {max_iterations} iterations"
    )


def _is_frozen(iteration: int) -> Column:
    """Return whether an item keeps its label in this iteration.

    The first iteration only allows moves to greater labels, so items with equal affinities merge immediately.
    """
    if not iteration:
        return col("best.option") < col("community")
    return xxhash64("name", lit(iteration)) % _FREEZE_MODULUS == 0


def _split_disconnected_communities(
    memberships: DataFrame, labels: DataFrame
) -> DataFrame:
    """Split each community into its connected components, since the items that linked them may have moved out."""
    group_key = ["basket", "community"]
    labelled = scratch_table(
        lookup_join(memberships, labels, ["item"]).select(
            *group_key, col("item").alias("node")
        )
    )
    min_nodes = scratch_table(
        labelled.groupBy(*group_key).agg(F.min("node").alias("other"))
    )
    components = connected_components(
        lookup_join(labelled, min_nodes, group_key)
    ).withColumnRenamed("node", "item")
    community = coalesce("component", "item")
    return (
        labels.join(components, "item", "left")
        .withColumn("community", community)
        .select(*labels.columns)
    )


def _restore_item_names(labels: DataFrame, items: DataFrame) -> DataFrame:
    named_labels = lookup_join(
        labels, items.selectExpr("item AS community", "name AS label"), ["community"]
    )
    return named_labels.join(items.drop("degree"), "item").selectExpr(
        "name AS item", "degree", "label AS community"
    )


def _list_count() -> Column:
    return ceil(col("degree") / BASKETS_PER_LIST)


def _basket_lists(memberships: DataFrame) -> DataFrame:
    """Collect each item's baskets into lists, so that its label is joined to a few rows instead of every membership."""
    salt = pmod(xxhash64("basket"), _list_count()).alias("part")
    return scratch_table(
        memberships.groupBy("item", salt).agg(
            sort_array(collect_list("basket")).alias("baskets")
        )
    )


def _small_basket_affinities(
    basket_lists: DataFrame, labels: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute affinities by aggregating each basket into one row, which shuffles its memberships only once."""
    salt = explode(sequence(lit(0), _list_count() - 1))
    labelled = basket_lists.join(labels.withColumn("part", salt), ["item", "part"])
    candidate = struct(
        col("community").alias("option"), "volume", size("items").alias("count")
    )
    return _compute_affinities(
        labelled.select(explode("baskets").alias("basket"), *labels.columns)
        .repartition(num_partitions, "basket")
        .groupBy("basket", "community", "volume")
        .agg(collect_list(struct("item", "degree", "community")).alias("items"))
        .groupBy("basket")
        .agg(
            flatten(collect_list("items")).alias("items"),
            collect_list(candidate).alias("options"),
        )
        .select((size("items") - 1).alias("others"), "options", inline("items"))
        .select("*", inline("options"))
    )


def _large_basket_affinities(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = scratch_table(lookup_join(memberships, labels, ["item"]))
    label_counts = scratch_table(
        labelled.groupBy("basket", col("community").alias("option"), "volume").count()
    )
    return _compute_affinities(
        lookup_join(
            repartition_fully(labelled.drop("volume"), "basket", "item"),
            label_counts,
            ["basket"],
        )
    )


def _compute_affinities(candidates: DataFrame) -> DataFrame:
    """Compute an item's affinity (`tie`) to each candidate community (`option`) in its basket.

    `count` is the number of the basket's items in that community, which may include the item itself.
    """
    is_current = col("option") == col("community")
    volume = col("volume") - when(is_current, col("degree")).otherwise(0)
    affinity = (col("count") - is_current.cast("int")) / col("others")
    weighted = candidates.withColumns(
        {"is_present": is_current, "pull": volume * col("degree"), "tie": affinity}
    )
    return weighted.select("item", "option", "is_present", "pull", "tie")


def _select_best_communities(affinities: DataFrame, total_volume: int) -> DataFrame:
    """Return each item's score for its current community (`present_fit`) and its `best` candidate and score.

    Ties are broken in favour of the current community.
    """
    is_current = col("is_present")
    # Round to six decimals so that the result is deterministic regardless of floating-point summation order.
    score = rint((F.sum("tie") - col("pull") / total_volume) * 1e6) / 1e6
    return (
        affinities.groupBy("item", "is_present", "option", "pull")
        .agg(score.alias("fit"))
        .groupBy("item")
        .agg(
            F.max(when(is_current, col("option"))).alias("community"),
            F.max(when(is_current, col("fit"))).alias("present_fit"),
            F.max(struct("fit", "is_present", "option")).alias("best"),
        )
    )
